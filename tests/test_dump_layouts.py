"""SQL dumps in awkward layouts, against answers worked out by hand and a one-pass scanner."""

import random
import re

from starmart.sources import dump


def landed(spark, text, name="d/made_up.sql"):
    rows = [(name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def found(spark, text, block_size=3):
    rows = dump.dump_rows(landed(spark, text), block_size).orderBy("row_no").collect()
    assert [r["row_no"] for r in rows] == list(range(1, len(rows) + 1))
    return [(r["table_name"], r["fields"]) for r in rows]


def test_layouts(spark):
    # A made-up dump: every statement is laid out differently.
    text = """-- don't load (9, 9)
/* INSERT INTO Genre (GenreId, Name) VALUES (0, 'old');
   isn't loaded */ insert into Genre
  (GenreId,
   Name)
values
  (1, 'a'), -- old (9, 9)
  (2,
   'two
lines; -- kept /* too */'
  ); INSERT INTO `Artist` (ArtistId, Name) VALUES (,'it''s'), (3, NULL); CREATE TABLE t (a VARCHAR(20), b INT);
UPDATE Genre SET Name = 'VALUES (8, 8)';
INSERT INTO Album (AlbumId) VALUES (4)"""
    assert found(spark, text) == [
        ("genre", ["1", "a"]),
        ("genre", ["2", "two\nlines; -- kept /* too */"]),
        ("artist", ["", "it's"]),
        ("artist", ["3", None]),
        ("album", ["4"]),
    ]


def test_long_strings_and_open_ends(spark):
    long = "x''" * 50_000
    text = f"INSERT INTO Genre (GenreId, Name) VALUES (1, '{long}');\nINSERT INTO Genre (GenreId, Name) VALUES (2, 'never closed\n(3, 4)"
    assert found(spark, text) == [("genre", ["1", "x'" * 50_000])]


def scan(text):
    """Tuples of all INSERTs, by one pass over the text's tokens."""
    out, table, tuple_, after_values = [], None, None, False
    for m in re.finditer(r"'(?:[^']|'')*'|--[^\n]*|/\*.*?\*/|\w+|[(),;]", text, re.S):
        token = m.group()
        if token.startswith(("--", "/*")):
            continue
        if token == ";":
            table, after_values = None, False
        elif token == "(" and after_values:
            tuple_ = []
        elif token == ")" and after_values:
            out.append((table, tuple_))
            tuple_ = None
        elif tuple_ is not None and token != ",":
            tuple_.append(token[1:-1].replace("''", "'") if token[0] == "'" else token)
        elif token == "VALUES":
            after_values = True
        elif table is None and token not in ("INSERT", "INTO"):
            table = token.lower()
    return out


def test_random_layouts_match_a_one_pass_scan(spark):
    # Made-up statements whose gaps hold random white space and comments.
    rng = random.Random(5)
    gap = lambda: rng.choice([" ", "\n", "\n\n", " /* it's; (1) */ ", " -- don't (2);\n", "\n/* a\n'b */\n"])
    string = lambda: "'" + "".join(rng.choice(["a", "''", "\n", ";", "(", ")", ",", "--", "/*", "*/", " "]) for _ in range(rng.randint(0, 7))) + "'"
    text = ""
    for _ in range(120):
        tuples = [gap() + "(" + gap() + str(rng.randint(0, 99)) + gap() + "," + gap() + string() + gap() + ")" for _ in range(rng.randint(1, 4))]
        text += "INSERT" + gap() + "INTO" + gap() + rng.choice(["Genre", "Artist"]) + gap() + "(Id," + gap() + "Name)" + gap() + "VALUES" + ",".join(tuples) + gap() + ";" + gap()
    assert found(spark, text, block_size=16) == scan(text)
