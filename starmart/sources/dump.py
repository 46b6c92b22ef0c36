"""Rows from the multi-row INSERT statements of SQL dump files.

A dump lands one row per physical line, and a file can be larger than one task
should read, so no file is ever scanned from start to end in one place:

1. What a line means depends on where it starts: in code, in a string or in a
   block comment, and inside or outside a bracket.  For each of these six
   states, regular expressions tell which state the line ends in.  Joining
   those answers along the file, as one small integer for each line, gives every line its
   true state (:func:`line_states`).
2. Comments are removed, and lines that end in a string or bracket are joined
   with those that close it.  The pieces are cut at semicolons, which numbers
   the statements of the file.
3. The pieces of an INSERT statement up to ``VALUES`` name its table and
   columns; the rest holds its tuples.

Letter case and layout do not matter.  Commas, brackets, semicolons and comment
marks inside quotes belong to the string, a doubled apostrophe is one
apostrophe, bare ``NULL`` is null and the quoted text ``'NULL'`` stays text.
A string or bracket that is still open when a file ends yields nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.prefix import WALK_BLOCK, after, move, running, states
from starmart.schemas import SOURCE_TABLES, TABLES
from starmart.session import checkpoint_root
from starmart.sources.landing import DATE_OR_DATETIME, INTEGER

# Quantifiers are possessive, so that long strings need no backtracking.
STRING_BODY = r"'(?:[^']|'')*+"
COMMENT_BODY = r"/\*(?:[^*]|\*(?!/))*+"
CLOSED = rf"(?s)^(?:{STRING_BODY}'|--.*|{COMMENT_BODY}\*/|[^'/-]++|-(?!-)|/(?!\*))*+(.?)"
STRING_OR_COMMENT = rf"(?s)({STRING_BODY}(?:'|\z))|--.*|{COMMENT_BODY}(?:\*/|\z)"
LAST_MARK = r"([();])[^();]*+\z"
STATEMENT = rf"((?:{STRING_BODY}'|[^';])*+)(?:;|\z)"
STATEMENT_END = rf"(?:{STRING_BODY}'|[^';])*+;"
TO_VALUES = r"(?is)^[^']*?\bVALUES\b"
HEAD = r"(?is)^\s*INSERT\s*INTO\s*(?:[`\"\w]+\s*\.\s*)?[`\"]?(\w+)[`\"]?\s*\(([^()]*)\)\s*VALUES\b"
TUPLE = rf"\(((?:{STRING_BODY}'|[^'()])*+)\)"
VALUE_AT = rf",\s*+({STRING_BODY}'|[^,']*+)"

DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# What a line can start in, and the text that puts a scanner into that state.
# Each has two states: outside a bracket (even) and inside one (odd).
OPENERS = ("", "'", "/*")
STATES = 2 * len(OPENERS)


def dump_lines(landing: DataFrame) -> DataFrame:
    return landing.where(F.col("file_name").endswith(".sql")).select("file_name", "line_no", "line")


def _moves(line: Column) -> tuple[Column, Column]:
    """The change of state that a line makes, and per starting state the number of statements that it ends."""
    ends, semicolons = [], []
    for opener in OPENERS:
        text = F.concat(F.lit(opener), line)
        left_open = F.regexp_extract(text, CLOSED, 1)
        code = F.regexp_replace(text, STRING_OR_COMMENT, " ")
        mark = F.regexp_extract(code, LAST_MARK, 1)
        lexical = F.when(left_open == "'", 2).when(left_open == "/", 4).otherwise(0)
        for inside in (0, 1):
            ends.append(lexical + F.when(mark == "(", 1).when(mark == "", inside).otherwise(0))
            semicolons.append(F.length(code) - F.length(F.replace(code, F.lit(";"), F.lit(""))))
    return move(ends), F.array(*semicolons)


def line_states(lines: DataFrame, block_size: int = WALK_BLOCK) -> DataFrame:
    """Add to each line its state at start and end, the statements ended before it, and its piece's number.

    A piece starts on every line that starts in code outside a bracket.
    """
    checkpoint_root(lines.sparkSession)
    change, semicolons = _moves(F.col("line"))
    steps = lines.select("file_name", "line_no", change.alias("change"), semicolons.alias("semicolons")).checkpoint()
    walked = states(steps, "file_name", "line_no", "change", "state", STATES, block_size)
    ends = F.get("semicolons", F.col("state").cast("int")).cast("long")
    counted = running(walked, "file_name", "line_no", sums={"ended": ends, "piece": (F.col("state") == 0).cast("long")})
    placed = counted.select(
        "file_name", "line_no", "state", after(F.col("change"), F.col("state")).alias("end_state"), (F.col("ended") - ends).alias("ended"), "piece"
    )
    return lines.join(placed, ["file_name", "line_no"])


def _without_comments(line: Column, state: Column) -> Column:
    """The line's code and strings; a string that began on an earlier line has no opening quote here."""
    in_string, in_comment = state.between(2, 3), state >= 4
    opener = F.when(in_string, OPENERS[1]).when(in_comment, OPENERS[2]).otherwise(OPENERS[0])
    kept = F.regexp_replace(F.concat(opener, line), STRING_OR_COMMENT, "$1")
    return F.when(in_string, F.substring(kept, 2, F.length(kept))).otherwise(kept)


def statement_parts(lines: DataFrame, block_size: int = WALK_BLOCK) -> DataFrame:
    """Comment-free parts of statements: file_name, statement (its number), part (its place in the file), text.

    A part never ends inside a string or bracket.
    """
    placed = line_states(lines, block_size).select(
        "file_name", "line_no", "state", "end_state", "ended", "piece", _without_comments(F.col("line"), F.col("state")).alias("text")
    ).checkpoint()
    alone = (F.col("state") == 0) & (F.col("end_state") == 0)
    several = placed.where(~alone)
    closed = (
        several.groupBy("file_name", "piece")
        .agg(F.max(F.struct("line_no", "end_state")).alias("last"))
        .where(F.col("last.end_state") == 0)
    )
    joined = (
        several.join(closed, ["file_name", "piece"], "left_semi")
        .groupBy("file_name", "piece")
        .agg(F.min("ended").alias("ended"), F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("lines"))
        .select("file_name", "piece", "ended", F.array_join(F.col("lines.text"), "\n").alias("text"))
    )
    pieces = placed.where(alone).select("file_name", "piece", "ended", "text").unionByName(joined)
    # The text after the last semicolon, empty or not, belongs to the next statement.
    count = F.size(F.regexp_extract_all("text", F.lit(STATEMENT_END), 0)) + 1
    parts = F.slice(F.regexp_extract_all("text", F.lit(STATEMENT), 1), 1, count)
    return pieces.select("file_name", "piece", "ended", F.posexplode(parts).alias("i", "text")).select(
        "file_name",
        (F.col("ended") + F.col("i")).alias("statement"),
        (F.col("piece") + F.col("ended") + F.col("i")).alias("part"),
        "text",
    )


def _value(v: Column) -> Column:
    quoted = F.replace(F.substring(v, 2, F.length(v) - 2), F.lit("''"), F.lit("'"))
    bare = F.regexp_replace(v, r"\s+\z", "")
    return F.when(v.startswith("'"), quoted).when(F.upper(bare) == "NULL", F.lit(None)).otherwise(bare)


def dump_rows(landing: DataFrame, block_size: int = WALK_BLOCK) -> DataFrame:
    """One row per tuple: file_name, statement, table_name (lower case), row_no within the file, fields, columns."""
    parts = statement_parts(dump_lines(landing), block_size).where(F.trim("text") != "").checkpoint()
    statement = ["file_name", "statement"]
    inserts = (
        parts.groupBy(*statement)
        .agg(
            F.max(F.col("text").rlike(r"(?i)^\s*INSERT\b")).alias("inserts"),
            F.min(F.when(F.col("text").rlike(TO_VALUES), F.col("part"))).alias("values_at"),
        )
        .where(F.col("inserts") & F.col("values_at").isNotNull())
        .select(*statement, "values_at")
    )
    heads = (
        parts.join(inserts, statement)
        .where(F.col("part") <= F.col("values_at"))
        .groupBy(*statement, "values_at")
        .agg(F.array_sort(F.collect_list(F.struct("part", "text"))).alias("parts"))
        .withColumn("head", F.array_join(F.col("parts.text"), "\n"))
        .where(F.col("head").rlike(HEAD))
        .select(
            *statement,
            "values_at",
            F.lower(F.regexp_extract("head", HEAD, 1)).alias("table_name"),
            F.transform(
                F.split(F.regexp_extract("head", HEAD, 2), ","), lambda c: F.regexp_replace(c, r"[`\"\s]", "")
            ).alias("columns"),
        )
    )
    body = F.when(F.col("part") == F.col("values_at"), F.regexp_replace("text", TO_VALUES, "")).otherwise(F.col("text"))
    tuples = (
        parts.join(heads, statement)
        .where(F.col("part") >= F.col("values_at"))
        .select(*statement, "part", "table_name", "columns", F.regexp_extract_all(body, F.lit(TUPLE), 1).alias("_tuples"))
    )
    numbered = running(tuples, "file_name", "part", sums={"_seen": F.size("_tuples").cast("long")})
    exploded = numbered.select(
        *statement,
        "table_name",
        "columns",
        (F.col("_seen") - F.size("_tuples")).alias("_base"),
        F.posexplode("_tuples").alias("_pos", "_tuple"),
    )
    values = F.regexp_extract_all(F.concat(F.lit(","), F.col("_tuple")), F.lit(VALUE_AT), 1)
    return exploded.select(
        *statement,
        "table_name",
        (F.col("_base") + F.col("_pos") + 1).cast("bigint").alias("row_no"),
        F.transform(values, _value).alias("fields"),
        "columns",
    )


# ---------------------------------------------------------------- typed tables


def _dump_name(table: str) -> str:
    """A source table's name in a dump, in lower case: no underscores, and customers are simply ``customer``."""
    return table.removeprefix("store_").replace("_", "")


def _field(column: str) -> Column:
    """The tuple's value for a column, matched by the INSERT's column list; null if the list leaves it out."""
    at = F.array_position(F.transform("columns", F.lower), column.lower())
    return F.when(at > 0, F.try_element_at("fields", at.cast("int")))


def _fits(dtype: str, v: Column) -> Column:
    """True if a value is null or can be stored as ``dtype`` without loss."""
    if dtype == "string":
        return F.lit(True)
    if dtype.startswith("decimal"):
        fits = v.rlike(DECIMAL) & (v.try_cast(dtype) == v.try_cast("decimal(38,18)"))
    elif dtype in ("date", "timestamp_ntz"):
        fits = v.rlike(DATE_OR_DATETIME) & v.try_cast("timestamp_ntz").isNotNull()
    else:
        fits = v.rlike(INTEGER) & v.try_cast(dtype).isNotNull()
    return v.isNull() | F.coalesce(fits, F.lit(False))


def failed_statements(rows: DataFrame) -> DataFrame:
    """INSERTs into source tables that must not load: file_name, statement, table_name, bad_tuples.

    A tuple is bad if it has more or fewer values than the statement has
    columns, or a value that its column cannot store.  A statement that names
    a column twice, or one that its table lacks, has only bad tuples.
    """
    good = F.lit(None).cast("boolean")
    for table in SOURCE_TABLES:
        spec = TABLES[table]
        names = F.array(*[F.lit(c.name.lower()) for c in spec.columns])
        listed = F.transform("columns", F.lower)
        fits = (
            (F.size("fields") == F.size("columns"))
            & (F.size(F.array_distinct(listed)) == F.size("columns"))
            & (F.size(F.array_except(listed, names)) == 0)
        )
        for c in spec.columns:
            fits = fits & _fits(c.dtype, _field(c.name))
        good = F.when(_is_table(table), fits).otherwise(good)
    bad = rows.select("file_name", "statement", "table_name", good.alias("good")).where(~F.col("good"))
    return bad.groupBy("file_name", "statement", "table_name").agg(F.count(F.lit(1)).alias("bad_tuples"))


def _is_table(table: str) -> Column:
    return F.replace(F.col("table_name"), F.lit("_"), F.lit("")).isin(_dump_name(table), table.replace("_", ""))


def typed_dump_rows(rows: DataFrame, table: str) -> DataFrame:
    """Tuples of one source table with its declared columns and types; a value that does not fit is null."""
    cols = []
    for c in TABLES[table].columns:
        value = _field(c.name)
        if c.dtype == "date":
            value = value.try_cast("timestamp_ntz")
        cols.append((value if c.dtype == "string" else value.try_cast(c.dtype)).alias(c.name))
    return rows.where(_is_table(table)).select("file_name", "row_no", *cols)
