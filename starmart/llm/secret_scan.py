"""Secrets in text, judged by who else has them.

Patterns find assigned passwords and keys, access key ids and long hexadecimal
strings.  A wider pattern proposes further key-like tokens.  Each distinct
value is then looked up in the whole corpus: one that many owners share, or
several owners in many texts or repositories, is a copied example; one that stays with its owner looks live.  Only
proposals that look live are reported beside the pattern finds; copied ones are found for redaction too.

All steps are Spark SQL functions.  Positions follow from the lengths of the
matches and of the text between them, in characters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import join_hot
from starmart.session import checkpoint_root

#: Values shared by more owners than this, or by more repositories and not all of one owner, count as copied examples.
MOST_OWNERS = 2
MOST_REPOSITORIES = 8


@dataclass(frozen=True)
class Kind:
    """A kind of secret: its pattern, the group that holds the secret itself, that group's shortest length, and the pattern of that group if it is another."""

    name: str
    pattern: str
    value_group: int = 0
    shortest: int = 1
    value_pattern: str | None = None


ASSIGN = Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8)
ACCESS = Kind("access", r"AKIA[A-Z0-9]{12,}")
HEX = Kind("hex", r"[0-9a-f]{32,}+")
#: Proposals: tokens with a known prefix.
TOKEN = Kind(
    "token",
    r"\b(?:gh[pousr]_[A-Za-z0-9]{30,}|xox[abeprs]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{30,}"
    r"|eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})",
)
#: Proposals: private keys from their first line up to the last, whose value is the body; a key cut short ends with its last full line.
PRIVATE_KEY = Kind(
    "private_key",
    r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----(?:\\[nr]|\s)*+"
    r"((?:[^-]++(?:-{1,4}+[^-]++)*+(?=-----END [A-Z ]{0,24}PRIVATE KEY))|(?:[A-Za-z0-9+/=]{16,}+(?:\\[nr]|\s){0,4}+)++)",
    1,
    value_pattern=r"(?s)KEY(?: BLOCK)?-----(?:\\[nr]|\s)*+(.+)",
)
BASE = (ASSIGN, ACCESS, HEX)
KINDS = (*BASE, TOKEN, PRIVATE_KEY)

#: Matches that are worked through together.  Arrays grow by copying, so one that grew by each match of a long text would take too long.
PORTION = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _walk(items: Column, kind: str, step: Callable[[Column, Column, Column], Column], text: Column | None = None) -> Column:
    """What ``step`` finds along ``items``, as an array of ``kind``.

    ``step`` gets the state, a struct of the place ``at`` in the text and what is ``found`` in this portion, then an item, and
    the portion's text as a struct of the place ``from`` and the ``part`` from there up to the last item's end; it returns the next state.
    """
    states = F.expr(f"cast(array() as array<struct<at: int, found: array<{kind}>>>)")
    nothing = F.expr(f"cast(array() as array<{kind}>)").alias("found")

    def portions(items: Column) -> Column:
        def portion(done: Column, k: Column) -> Column:
            at = F.coalesce(F.try_element_at(done, F.lit(-1))["at"], F.lit(0))
            some = F.slice(items, k * PORTION + 1, F.lit(PORTION))
            length = F.coalesce(F.array_max(F.transform(some, lambda s: s["end"])) - at, F.lit(0)) if text is not None else None
            part = F.substring(text, at + 1, F.greatest(length, F.lit(0))) if text is not None else F.lit("")
            cut = F.struct(at.alias("from"), part.alias("part"))
            walked = _let(cut, lambda cut: F.aggregate(some, F.struct(cut["from"].alias("at"), nothing), lambda done, item: step(done, item, cut)))
            return F.concat(done, F.array(walked))

        last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / PORTION).cast("int")
        return F.flatten(F.transform(F.aggregate(F.sequence(F.lit(0), last), states, portion), lambda done: done["found"]))

    return _let(items, portions)


def _spans(text: Column, kind: Kind, place: int) -> Column:
    """array<struct<start, place, end, kind, value>> of the leftmost, non-overlapping matches."""
    pattern = F.lit(kind.pattern)
    between = F.transform(F.split(text, kind.pattern, -1), F.length)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))

    def step(done: Column, pair: Column, _: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        value = F.regexp_extract(pair["match"], kind.value_pattern or kind.pattern, kind.value_group)
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind.name).alias("kind"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    pairs = F.arrays_zip(between.alias("gap"), matches.alias("match"))
    span = "struct<start: int, place: int, end: int, kind: string, value: string>"
    walked = _walk(F.filter(pairs, lambda p: p["match"].isNotNull()), span, step)
    found = F.filter(walked, lambda s: F.length(s["value"]) >= kind.shortest)
    return F.when(text.rlike(kind.pattern), found).otherwise(F.expr(f"cast(array() as array<{span}>)"))


def find_candidates(text: Column) -> Column:
    """All spans of all kinds in order of start, then kind."""
    return F.array_sort(F.concat(*[_spans(text, kind, place) for place, kind in enumerate(KINDS)]))


def copied_values(uses: DataFrame) -> DataFrame:
    """(value) of ``uses`` (value, owner, repository) that too many owners share, or too many repositories of more than one owner.

    Repeats within an owner or repository are dropped before values are counted,
    so a value that is copied everywhere is summed in parts.
    """

    def counted(by: str) -> DataFrame:
        return uses.select("value", by).distinct().groupBy("value").agg(F.count(by).alias("n"))

    owners, repositories = counted("owner"), counted("repository").filter(F.col("n") > MOST_REPOSITORIES)
    spread = repositories.join(owners.filter("n = 1"), "value", "left_anti")
    return owners.filter(F.col("n") > MOST_OWNERS).select("value").union(spread.select("value")).distinct()


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repository_col: str | None = None
) -> DataFrame:
    """(id, n_assign, n_access, n_hex, n_copied, base_spans, spans, found) for every row of ``docs``.

    ``found`` lists all spans to redact with kind, position, length of the secret
    itself, and whether its value is ``copied``.  Copied proposals stand only there.  ``base_spans`` and ``spans`` give the pattern
    finds and all reported spans as ``kind:start:end`` text.  Positions count
    characters; ends are excluded.  Null and empty texts have no spans.  A null
    owner or repository does not count as one.  Without ``repository_col`` each distinct text counts as a repository.  Repeated rows give repeated
    results; other columns are ignored.

    Documents are read once.  After that only ids, spans and hashes of values travel.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    repository = F.xxhash64(text) if repository_col is None else F.col(repository_col)
    spans = F.transform(
        find_candidates(text),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.length(s["value"]).alias("size"), F.xxhash64(s["value"]).alias("value")),
    )
    read = docs.select(
        F.col(id_col).alias("id"), F.col(owner_col).cast("string").alias("owner"), repository.cast("string").alias("repository"), spans.alias("c")
    ).checkpoint()
    uses = read.filter(F.size("c") > 0).select("id", "owner", "repository", F.explode(F.array_distinct("c.value")).alias("value"))
    copied = join_hot(uses, copied_values(uses), "value").groupBy("id").agg(F.collect_set("value").alias("copied"))
    judged = F.transform(
        "c",
        lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["size"].alias("size"),
            F.coalesce(F.array_contains("copied", s["value"]), F.lit(False)).alias("copied"),
        ),
    )
    base = [k.name for k in BASE]
    reported = F.filter("found", lambda s: s["kind"].isin(base) | ~s["copied"])
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return (
        read.join(copied, "id", "left")
        .select("id", judged.alias("found"))
        .select("id", "found", reported.alias("reported"))
        .select(
            F.col("id").alias(id_col), *[count(k) for k in base], F.size(F.filter("reported", lambda s: s["copied"])).cast("long").alias("n_copied"),
            _joined(F.filter("found", lambda s: s["kind"].isin(base))).alias("base_spans"), _joined("reported").alias("spans"), "found",
        )
    )


def redact(text: Column, found: Column, live: str = "[secret]", copied: str = "[example]") -> Column:
    """The text with each secret of ``found`` replaced by a mark; what names the secret, such as ``password=``, stays."""

    def step(done: Column, s: Column, cut: Column) -> Column:
        start = s["end"] - s["size"]
        mark = F.when(s["copied"], F.lit(copied)).otherwise(F.lit(live))
        before = F.substring(cut["part"], done["at"] - cut["from"] + 1, F.greatest(start - done["at"], F.lit(0)))
        kept = F.when(s["end"] <= done["at"], done["found"]).otherwise(F.concat(done["found"], F.array(F.concat(before, mark))))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), kept.alias("found"))

    pieces = _walk(found, "string", step, text)
    last = F.array_max(F.transform(found, lambda s: s["end"]))
    return F.when(F.coalesce(F.size(found), F.lit(0)) <= 0, text).otherwise(
        F.concat(F.array_join(pieces, ""), F.substring(text, last + 1, F.length(text)))
    )
