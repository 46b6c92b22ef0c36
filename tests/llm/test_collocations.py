"""Phrase mining on small texts built here, against plain counting of every phrase."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from starmart.llm import collocations as phrase_counts
from starmart.llm.collocations import collocations, frequent_phrases

SHAPE = "doc_id long, lang string, text string, phrase string, count string"
LOW = {i: i + 32 for i in range(65, 91)}


def plain(rows, threshold, absorbed, most):
    counts, total = Counter(), Counter()
    for _, lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOW)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                counts.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    frequent = {p: c for p, c in counts.items() if c >= threshold}
    kept = []
    for (lang, *p), a in frequent.items():
        inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        if len(p) < 2 or any(g == lang and len(q) > len(p) and 100 * c >= absorbed * a and inside(q) for (g, *q), c in frequent.items()):
            continue
        cuts = [(1000 * a * total[lang] // (counts[lang, *p[:k]] * counts[lang, *p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        kept.append((lang, -score, -a, " ".join(p).encode(), counts[lang, *p[:k]], counts[lang, *p[k:]], total[lang]))
    found = []
    for lang in sorted(total):
        best = sorted(k for k in kept if k[0] == lang)[:most]
        found += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (_, score, a, p, left, right, n) in enumerate(best, 1)]
    return found


def texts():
    rng = random.Random(5)
    sayings = ["New York City", "once upon a time there was", "na na na na na na", "čo bolo, to bolo", "ab\tab  ab"]
    rows = []
    for i in range(240):
        words = [rng.choice("abcdefgh") for _ in range(rng.randint(0, 12))]
        for _ in range(rng.randint(0, 3)):
            words.insert(rng.randint(0, len(words)), rng.choice(sayings))
        rows.append((i, rng.choice(["en", "fr", None, "und"]), "".join(w + rng.choice([" ", "  ", " ", "\t", ". ", ",", "\n", "\r\n", "\x0b"]) for w in words)))
    return rows + [(900, None, None), (901, "de", ""), (902, "de", " .\n"), (903, "en", "long way " * 9000), (904, "en", "z" * 70_000), (904, "en", "New York")]


@pytest.mark.parametrize(("threshold", "shards", "absorbed", "table"), [(6, 4, 100, 24), (3, 3, 60, 12), (9, 1, 100, 9), (6, 4, 100, 7)])
def test_collocations_equal_plain_counts(spark, threshold, shards, absorbed, table):
    rows = texts()
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SHAPE).repartition(5)
    found = collocations(frequent_phrases(docs, threshold=threshold, shards=shards, table=table), 40, absorbed)
    assert sorted(map(tuple, found.collect())) == plain(rows, threshold, absorbed, 40)


@pytest.mark.parametrize("open_share", [0.0, 0.3, 1.0])
def test_phrases_not_counted_in_full_by_the_scans_are_found(spark, open_share):
    rows = texts()
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SHAPE).repartition(5)
    found = collocations(frequent_phrases(docs, threshold=6, open_share=open_share), 40)
    assert sorted(map(tuple, found.collect())) == plain(rows, 6, 100, 40)


@pytest.mark.parametrize(("held", "most_rows"), [(1000, 7), (8, 60)])
def test_counts_of_a_phrase_are_added_up_before_they_are_shuffled(monkeypatch, held, most_rows):
    monkeypatch.setattr(phrase_counts, "HELD_COUNTS", held)
    rows = [("en", 2, f"a {i % 7}", i) for i in range(70)]
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[k : k + 5], strict=True)], ["lang", "words", "phrase", "count"]) for k in range(0, 70, 5)]
    found = [tuple(r.values()) for batch in phrase_counts._add_counts(iter(batches)) for r in batch.to_pylist()]
    sums = Counter()
    for *phrase, count in found:
        sums[tuple(phrase)] += count
    assert len(found) <= most_rows and sums == {("en", 2, f"a {k}"): sum(range(k, 70, 7)) for k in range(7)}


def test_large_counts_score_exactly(spark):
    a, n = 10**13 + 7, 9 * 10**14 + 11
    rows = [("en", 0, "", n), ("en", 1, "x", a + 3), ("en", 1, "y", a + 1), ("en", 2, "x y", a)]
    (found,) = collocations(spark.createDataFrame(rows, "lang string, words int, phrase string, count long"), 5).collect()
    assert found["score"] == 1000 * a * n // ((a + 3) * (a + 1))


def test_no_texts_give_no_phrases(spark):
    assert collocations(frequent_phrases(spark.createDataFrame([], SHAPE)), 5).collect() == []
