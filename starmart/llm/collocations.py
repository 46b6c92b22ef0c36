"""Phrases whose words occur together far more often than their parts suggest, by dynamic itemset counting.

Texts are dealt into a few shards, which are scanned in a circle.  Words are
counted from the first scan on.  A longer phrase is counted as soon as both phrases that it
consists of, without its last and without its first word, have reached
the threshold, and until all shards have been scanned once since then.  So phrases of all lengths are
counted in the same scans.  When few phrases still begin, the scans end, and the last pass counts those that were not yet counted in full.

These counts are kept in a table that grows with the texts, with a place for each hash.  Phrases that share
a place share its count, which is therefore never too low: every frequent
phrase is found.  A last pass counts just the phrases whose place, or for the longest whose parts' places,
reached the threshold, each by its own words, and then the single words of the frequent ones, so the results are exact
whatever the size of the table.
If the words of a corpus are very many times the places, the last pass counts more phrases than it need.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import textscan
from starmart.llm.joins import join_small
from starmart.operators.components import join_hot
from starmart.session import checkpoint_root

MOST_WORDS = 5
THRESHOLD = 100
SHARDS = 4
#: Fewest and most places in the table of counts, and places in each part of it that is added up alone, as powers of two.
FEWEST_PLACES, MOST_PLACES, PART = 24, 27, 16
#: Bytes of text for each place.
PLACE_BYTES = 16
#: The scans end when at most this share of the reached places has longer phrases that are not counted in full.
OPEN_SHARE = 0.05
SLICE_BYTES = 8 << 20
#: In the last pass: bytes of text for each task and each of its slices, and most counts that a task holds back to add them up.
TASK_BYTES, PART_BYTES, HELD_COUNTS = 128 << 20, 2 << 20, 1 << 18

COUNTS = "lang string, words int, phrase string, count bigint"

#: Lower-case text with blanks between words and line feeds between pieces.
_PLAIN = bytes(10 if b in b"\n\v\f\r.,;:!?" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


class _Slice:
    """Words of some texts, and the phrases among them whose parts have reached the threshold."""

    def __init__(self, texts: pa.Array, salts: np.ndarray) -> None:
        data, offsets = textscan.utf8(texts)
        self.data = np.frombuffer(data.tobytes().translate(_PLAIN), np.uint8)
        plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(self.data))
        self.words = textscan.scan_words(plain, fold_case=False)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.words.first))
        self.salts = salts[self.text_of]
        self.piece = np.concatenate([[0], np.cumsum(self.data == 10)])[self.words.starts] + self.text_of

    def phrases(self, reached: np.ndarray, longest: int, most_words: int, open_from: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each size: the phrases' first words, their places, and the scan from which they are counted.

        Places are even for phrases that longer ones wait for, and odd for those of the last two sizes up to ``most_words``.
        Phrases counted from scan ``open_from`` on, if given, may be frequent whatever their place says.
        """
        shift = np.uint64(65 - len(reached).bit_length())
        hashes, factors = self.words.hashes, textscan.numbers(most_words, 2)
        with np.errstate(over="ignore"):
            at, total, since = np.arange(len(hashes)), hashes * factors[0], np.zeros(len(hashes), np.uint8)
            for size in range(1, longest + 1):
                places = (textscan.mix(total ^ self.salts[at]) >> shift).astype(np.uint32) & ~np.uint32(1) | np.uint32(size >= most_words - 1)
                yield size, at, places, since
                if size == longest:
                    return
                begun = reached[places]
                if open_from:
                    begun = np.where((begun == 0) & (since >= open_from), np.uint8(open_from), begun)
                both = (begun[:-1] > 0) & (begun[1:] > 0) & (at[1:] == at[:-1] + 1)
                both[both] = self.piece[at[:-1][both]] == self.piece[at[:-1][both] + size]
                since = np.maximum(begun, since)  # others may have filled a phrase's place before it was counted itself
                since = np.maximum(since[:-1], since[1:])[both]
                at, total = at[:-1][both], total[:-1][both]
                if not len(at):
                    return
                total = total + hashes[at + size] * factors[size]

    def text(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The phrases from the first to the last word, with single blanks."""
        begins, ends = self.words.starts[first], self.words.ends[last]
        offsets = np.concatenate([[0], np.cumsum(ends - begins)])
        held = self.data[np.repeat(begins - offsets[:-1], ends - begins) + np.arange(offsets[-1])]
        found = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(held))
        return pc.replace_substring_regex(found, "  +", " ").cast(pa.string())


def _slices(batches: Iterator[pa.RecordBatch], most_bytes: int = SLICE_BYTES) -> Iterator[tuple[_Slice, pa.Array]]:
    """Slices of bounded size with the languages of their texts, which are told apart by a number of their own."""
    for batch in batches:
        names = batch["lang"].to_pylist()
        known = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in set(names)}
        salts = np.array([known[name] for name in names], np.uint64)
        for lo, hi in textscan.slices(batch["text"], most_bytes):
            yield _Slice(batch["text"].slice(lo, hi - lo), salts[lo:hi]), batch["lang"].slice(lo, hi - lo)


def _count_places(batches: Iterator[pa.RecordBatch], packed: bytes, scan: int, shards: int, most_words: int, threshold: int) -> Iterator[pa.RecordBatch]:
    """How often each place was met by phrases that are to be counted in this scan, in parts of the table."""
    reached = np.frombuffer(zlib.decompress(packed), np.uint8)
    for held, _ in _slices(batches):
        phrases = held.phrases(reached, most_words - 1, most_words)
        met = [p[(since <= scan) & (scan < since.astype(int) + shards) & (reached[p] == 0)] for _, _, p, since in phrases]
        places, counts = np.unique(np.concatenate(met or [np.zeros(0, np.uint32)]), return_counts=True)
        cuts = np.searchsorted(places, np.arange(0, len(reached) + (1 << PART), 1 << PART))
        parts = [k for k in range(len(cuts) - 1) if cuts[k] < cuts[k + 1]]
        within, counts = places.astype(np.uint16), np.minimum(counts, threshold).astype(np.min_scalar_type(threshold))
        columns = [[c[cuts[k] : cuts[k + 1]].tobytes() for k in parts] for c in (within, counts)]
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["part", "places", "counts"])


def _add_parts(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """The sums of each part of the table, no higher than the threshold."""
    sums: dict[int, np.ndarray] = {}
    kind = np.min_scalar_type(threshold)
    for batch in batches:
        for part, places, counts in zip(*(batch[c].to_pylist() for c in ("part", "places", "counts")), strict=True):
            table = sums.setdefault(part, np.zeros(1 << PART, np.int64))
            places = np.frombuffer(places, np.uint16)
            table[places] = np.minimum(table[places] + np.frombuffer(counts, kind), threshold)
    packed = [zlib.compress(table.astype(kind), 1) for table in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(packed, pa.binary())], ["part", "sums"])


def _count_phrases(batches: Iterator[pa.RecordBatch], packed: bytes, most_words: int, single: bool, open_from: int) -> Iterator[pa.RecordBatch]:
    """How often phrases occur that may be frequent: single words at the given places, or longer phrases and, as the empty one, all words."""
    reached = np.frombuffer(zlib.decompress(packed), np.uint8)
    for held, langs in _slices(batches, PART_BYTES):
        if not single:
            yield _counts(langs, 0, pa.array([""] * len(langs)), np.bincount(held.text_of, minlength=len(langs)))
        for size, at, places, since in held.phrases(reached, 1 if single else most_words, most_words, open_from):
            if size == 1 and not single:
                continue
            if size < most_words:
                at = at[(reached[places] > 0) | (since >= open_from if open_from else False)]
            # Two independent hashes tell phrases apart; their text is taken from one occurrence.
            runs = np.stack([sum(held.words.hashes[at + k] * f for k, f in enumerate(textscan.numbers(size, seed))) for seed in (2, 4)])
            runs[0] ^= held.salts[at]
            order = np.lexsort(runs)
            begins = np.flatnonzero(np.concatenate([np.ones(min(len(at), 1), bool), (runs[:, order[1:]] != runs[:, order[:-1]]).any(axis=0)]))
            first = at[order[begins]]
            yield _counts(langs.take(pa.array(held.text_of[first])), size, held.text(first, first + size - 1), np.diff(np.append(begins, len(at))))


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same counts with those of a phrase added up, as far as they fit into bounded memory together."""
    held: list[pa.RecordBatch] = []

    def added() -> list[pa.RecordBatch]:
        keys = ["lang", "words", "phrase"]
        sums = pa.Table.from_batches(held).group_by(keys, use_threads=False).aggregate([("count", "sum")])
        return sums.select([*keys, "count_sum"]).rename_columns([*keys, "count"]).combine_chunks().to_batches()

    rows = 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows > HELD_COUNTS:
            held = added()
            rows = sum(map(len, held))
            if rows > HELD_COUNTS * 3 // 4:
                yield from held
                held, rows = [], 0
    if held:
        yield from added()


def _word_places(batches: Iterator[pa.RecordBatch], table: int, most_words: int) -> Iterator[pa.RecordBatch]:
    """The places of all single words of some texts."""
    nothing = np.zeros(1 << table, np.uint8)
    for held, _ in _slices(batches):
        for _, _, places, _ in held.phrases(nothing, 1, most_words):
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(places).astype(np.int32))], ["place"])


def _counts(langs: pa.Array, size: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    columns = [langs, pa.array(np.full(len(langs), size, np.int32)), phrases, pa.array(counts.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "count"])


def frequent_phrases(
    texts: DataFrame, lang_col: str = "lang", text_col: str = "text", threshold: int = THRESHOLD, most_words: int = MOST_WORDS,
    shards: int = SHARDS, table: int | None = None, open_share: float = OPEN_SHARE,
) -> DataFrame:
    """(lang, words, phrase, count) of every phrase of two to ``most_words`` words that occurs ``threshold`` times or more in its language.

    The single words of these phrases are listed too.
    Pieces of text end at any of ``.,;:!?`` and at line ends; words are separated by
    blanks and tabs, and A-Z count as a-z.  All occurrences within pieces count,
    overlapping ones too.  The empty phrase has 0 words, and its count is the number
    of all words.  A null language is ``und``; null, empty and blank texts hold nothing.
    ``shards``, ``open_share`` and ``table``, the places of the table of counts as a power of two, change no result.
    """
    spark = texts.sparkSession
    folder = f"{checkpoint_root(spark)}/phrases-{uuid.uuid4().hex}"
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang")
    dealt = texts.select(lang, F.col(text_col).cast("string").alias("text"), F.pmod(F.monotonically_increasing_id(), F.lit(shards)).alias("shard"))
    dealt.filter("text is not null").write.partitionBy("shard").parquet(folder)
    read = spark.read.schema("lang string, text string, shard int").parquet(folder)

    size = read.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = spark.sparkContext.defaultParallelism
    tasks = cores * max(1, -(-size // (cores * TASK_BYTES)))
    if table is None:
        table = min(max((size // PLACE_BYTES).bit_length(), FEWEST_PLACES), MOST_PLACES)

    kind = np.min_scalar_type(2 * threshold)
    counts, reached = np.zeros(1 << table, kind), np.zeros(1 << table, np.uint8)
    begun = [0]  # how many places that longer phrases wait for were reached in each scan
    scan = 0
    while scan < shards or sum(begun[-shards:]) > open_share * sum(begun):
        packed = zlib.compress(reached, 1)
        shard = read.filter(F.col("shard") == scan % shards).select("lang", "text")
        met = shard.mapInArrow(lambda batches: _count_places(batches, packed, scan, shards, most_words, threshold), "part int, places binary, counts binary")
        added = met.repartition("part").mapInArrow(lambda batches: _add_parts(batches, threshold), "part int, sums binary")
        scan += 1
        begun.append(0)
        for row in added.collect():
            part = slice(row["part"] << PART, (row["part"] + 1) << PART)
            sums = np.frombuffer(zlib.decompress(row["sums"]), np.min_scalar_type(threshold))[: len(counts)]
            counts[part] = np.minimum(counts[part] + sums.astype(kind), threshold)
            new = (counts[part] >= threshold) & (reached[part] == 0)
            reached[part][new] = scan
            begun[-1] += int(np.count_nonzero(new[::2]))

    def exact(table: np.ndarray, single: bool, open_from: int = 0) -> DataFrame:
        packed = zlib.compress(table, 1)
        wide = read.select("lang", "text").coalesce(tasks)  # the more text a task has, the fewer counts of a phrase are shuffled
        found = wide.mapInArrow(lambda batches: _add_counts(_count_phrases(batches, packed, most_words, single, open_from)), COUNTS)
        sums = found.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
        return sums.filter((F.col("words") == 0) | (F.col("count") >= threshold)).checkpoint()

    longer = exact(reached, single=False, open_from=scan - shards + 1)
    texts_of = longer.filter("words > 0").select("lang", F.col("phrase").alias("text"))
    places = texts_of.mapInArrow(lambda batches: _word_places(batches, table, most_words), "place int").distinct()
    needed = np.zeros(1 << table, np.uint8)
    needed[places.toArrow()["place"].to_numpy()] = 1  # no more than the table has
    return longer.unionByName(exact(needed, single=True))


def collocations(phrases: DataFrame, most: int, absorbed_percent: int = 100) -> DataFrame:
    """The ``most`` best phrases of each language among those of :func:`frequent_phrases`: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs ``a`` times is cut in two wherever it can be; ``l`` and ``r`` are the counts of the parts,
    and the cut with the lowest ``1000 * a * n / (l * r)``, rounded down, gives the score; of equal ones the first.
    A phrase is left out if a longer one that holds it occurs at least ``absorbed_percent`` percent as often.  Ties are
    ordered by count, then by phrase.
    """
    phrases = phrases.select("lang", "words", "phrase", "count", F.struct("lang", "phrase").alias("key"))
    counts = phrases.select("key", "count")
    longer = phrases.filter("words > 1")
    part = lambda words: F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)

    # What a longer phrase holds is held by a phrase one word longer, too, which occurs at least as often.
    within = longer.filter("words > 2").select("lang", "count", F.explode(F.array(part(F.col("words") - 1), part(1 - F.col("words")))).alias("phrase"))
    within = within.groupBy(F.struct("lang", "phrase").alias("key")).agg(F.max("count").alias("longest"))
    free = join_hot(longer, within, "key", "left").filter(F.coalesce(100 * F.col("longest") < absorbed_percent * F.col("count"), F.lit(True)))

    cuts = free.select("lang", "words", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    for name, words in (("l", F.col("k")), ("r", F.col("k") - F.col("words"))):
        cuts = join_hot(cuts.withColumn("key", F.struct("lang", part(words).alias("phrase"))), counts.withColumnRenamed("count", name), "key").drop("key")
    totals = phrases.filter("words = 0").select("lang", F.col("count").alias("n"))
    cuts = join_small(cuts, totals, ["lang"])
    whole = lambda name, digits: F.col(name).cast(f"decimal({digits},0)")
    products = cuts.select("*", (1000 * whole("a", 15) * whole("n", 18)).alias("over"), (whole("l", 18) * whole("r", 18)).alias("under"))
    best = products.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("c")).select("lang", "phrase", "c.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
