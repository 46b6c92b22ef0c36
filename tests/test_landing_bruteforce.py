"""Landed-file jobs over the whole landing table, against Python's csv module and a plain tokenizer."""

import csv
import datetime
import io
import re
from collections import defaultdict

import pytest

from starmart import jobs
from starmart.schemas import LANDING_FILES, TABLES
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def files(duck):
    out = defaultdict(list)
    for name, line in duck.execute("SELECT file_name, line FROM landing_line ORDER BY file_name, line_no").fetchall():
        out[name].append(line)
    return {k: "\n".join(v) for k, v in out.items()}


def fits(dtype, v):
    if v is None:
        return True
    if dtype in ("bigint", "int"):
        bits = 63 if dtype == "bigint" else 31
        return re.fullmatch(r"[+-]?[0-9]+", v) is not None and -(2**bits) <= int(v) < 2**bits
    if dtype.startswith("decimal"):
        return re.fullmatch(r"[0-9]{1,8}(\.[0-9]{1,2})?", v) is not None
    if dtype in ("date", "timestamp_ntz"):
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
            try:
                if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", v):
                    datetime.datetime.strptime(v, fmt)
                    return True
            except ValueError:
                pass
        return False
    return True


def parse(text, spec):
    records = list(csv.reader(io.StringIO(text), delimiter=",", quotechar='"', doublequote=True, strict=True))[1:]
    tokens = {""} | set(spec.null_tokens)
    return [[None if f in tokens else f for f in r] for r in records]


def test_load_summary_and_type_counts(spark, files):
    summary = {r["file_name"]: (r["target_table"], r["records"], r["rows_loaded"]) for r in jobs.landing_load_all(spark, data_dir("sf0.01")).collect()}
    bad = {(r["file_name"], r["column_name"]): r["bad_count"] for r in jobs.check_types(spark, data_dir("sf0.01")).collect()}
    want_bad = {}
    for name, text in files.items():
        table = LANDING_FILES.get(name.rsplit("/", 1)[-1])
        if table is None:
            assert name not in summary
            continue
        spec = TABLES[table]
        rows = parse(text, spec)
        ok = all(len(r) == len(spec.columns) and all(fits(c.dtype, v) for c, v in zip(spec.columns, r)) for r in rows)
        assert summary[name] == (table, len(rows), len(rows) if ok else 0)
        for c_i, c in enumerate(spec.columns):
            if c.dtype != "string":
                want_bad[(name, c.name)] = sum(1 for r in rows if len(r) == len(spec.columns) and not fits(c.dtype, r[c_i]))
    assert bad == want_bad


def test_artist_rows(spark, files):
    got = sorted((r["file_name"], r["ArtistId"], r["Name"]) for r in jobs.csv_load_artist(spark, data_dir("sf0.01")).collect())
    want = []
    for name, text in files.items():
        if name.endswith("/Artist.csv"):
            want += [(name, int(r[0]), r[1]) for r in parse(text, TABLES["artist"])]
    assert got == sorted(want)


def dump_tuples(text):
    """A plain tokenizer: statements split on ';' outside quotes, tuples after VALUES of INSERT statements."""
    out, stmt, quoted = [], [], False
    for ch in text:
        if ch == "'":
            quoted = not quoted
        if ch == ";" and not quoted:
            out.append("".join(stmt))
            stmt = []
        else:
            stmt.append(ch)
    rows = []
    for s in out:
        m = re.match(r"\s*(?:--[^\n]*\n\s*)*INSERT\s+INTO\s+(\w+)\s*\([^)]*\)\s*VALUES(.*)$", s, re.S | re.I)
        if not m:
            continue
        table, body = m.group(1).lower(), m.group(2)
        i = 0
        while i < len(body):
            if body[i] == "(":
                fields, cur, j, q, was_quoted = [], "", i + 1, False, False
                while True:
                    ch = body[j]
                    if q:
                        if ch == "'" and j + 1 < len(body) and body[j + 1] == "'":
                            cur += "'"
                            j += 1
                        elif ch == "'":
                            q = False
                        else:
                            cur += ch
                    elif ch == "'":
                        q, was_quoted, cur = True, True, ""
                    elif ch in ",)":
                        v = cur if was_quoted else cur.strip()
                        fields.append(None if (not was_quoted and v.upper() == "NULL") else v)
                        cur, was_quoted = "", False
                        if ch == ")":
                            break
                    else:
                        cur += ch
                    j += 1
                rows.append((table, fields))
                i = j + 1
            else:
                i += 1
    return rows


def test_dump_rows_against_tokenizer(spark, files):
    got = sorted((r["file_name"], r["table_name"], r["row_no"], tuple(r["fields"])) for r in jobs.sql_dump_rows(spark, data_dir("sf0.01")).collect())
    want = []
    for name, text in files.items():
        if name.endswith(".sql"):
            want += [(name, t, i + 1, tuple(f)) for i, (t, f) in enumerate(dump_tuples(text))]
    assert got == sorted(want) and len(got) > 0
