"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document is the set of its distinct five-word shingles.  Documents with
equal sets fall into one class, and one representative per class goes on.  The
forest is a number of sorted orders: each order sorts the representatives by
the same signature read in another sequence, so that neighbours are the
documents with the longest common prefix.  Candidates are drawn from blocks of
neighbours that share at least the first value.  Where few documents share it a
block spans all of them; in a dense region the same number of rows spans only
documents that agree much deeper, so depth adapts to the region.  Candidates
are confirmed on whole shingle sets, and confirmed links are joined into groups.

The forest finds most links, but not all: blocks cut long runs, and each document
proposes only some neighbours.  An exact join finds every link that is left between
two groups.  Put all shingles in one fixed order, rare ones first: two sets that
are similar enough then share some among little more than the first quarter of each.  Links within a
group change nothing, so large groups of copies cost the join little.  Where very many documents of several groups share a
shingle, they are compared in strips, by bitmaps that tell how many shingles two sets differ in at
least, and only pairs that may be similar enough go on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import textscan
from starmart.llm.joins import may_be_among
from starmart.operators.components import connected_components, join_hot
from starmart.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
SIGNATURE = 128
ORDERS = 10
PREFIX = 8
BLOCK = 512
#: Estimated similarity from which a pair is worth confirming; five standard errors under the threshold.
ESTIMATE = 0.55
#: Estimated similarity to a hub from which no other candidate is needed.
SURE = 0.92

#: Documents in the sample that tells common shingles, and how many of them hold a common one.
SAMPLE = 10_000
COMMON = 2
#: Leading shingles that two documents must share to be compared; each set shows as many more.
SHARED = 8
#: Documents that share a leading shingle and are paired as they are; more are compared by their bitmaps, in strips.
RUN, STRIP = 16, 1024
#: Bits of a bitmap for each shingle, at least, and bits of the smallest one.
BITS, LEAST_BITS = 8, 256

_FACTORS = textscan.numbers(SIGNATURE, 3)
_SEQUENCES = np.stack([np.random.RandomState(k).permutation(SIGNATURE)[:PREFIX] for k in range(ORDERS)])
_SEQUENCES[:, 0] = np.arange(ORDERS)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than a shingle count as one shingle."""
    for lo, hi in textscan.slices(texts):
        words = textscan.scan_words(texts.slice(lo, hi - lo))
        runs = textscan.run_hashes(words.hashes, SHINGLE_WORDS)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(runs[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                yield textscan.run_hashes(words.hashes[a:b], int(b - a))
            else:
                yield words.hashes[:0]


def _signature(shingles: np.ndarray) -> np.ndarray:
    low = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    with np.errstate(over="ignore"):
        for at in range(0, len(shingles), 4096):
            np.minimum(low, (shingles[at : at + 4096] * _FACTORS[:, None]).min(axis=1), out=low)
        return textscan.mix(low)


PROFILE = "struct<n_shingles: bigint, digest: binary, signature: binary, bits: binary, places: array<binary>>"


def _bits(shingles: np.ndarray) -> bytes:
    """A bitmap with a bit for each shingle; its length is a power of two and follows the size of the set."""
    held = np.zeros(max(LEAST_BITS, 1 << (BITS * len(shingles) - 1).bit_length()), bool)
    held[shingles & np.uint64(len(held) - 1)] = True
    return np.packbits(held).tobytes()


def _profile(texts: pa.Array) -> pa.Array:
    """Set size, set digest, one byte per signature value, bitmap, and the place in each order."""
    sizes, digests, signatures, bits, places = [], [], [], [], []
    for shingles in _shingle_sets(texts):
        sizes.append(len(shingles))
        if not len(shingles):
            digests.append(None)
            signatures.append(None)
            bits.append(None)
            places.append(None)
            continue
        values = _signature(shingles)
        short = values.astype(np.uint8)
        heads = (values[:ORDERS] >> np.uint64(32)).astype(">u4").tobytes()
        rest = short[_SEQUENCES[:, 1:]].tobytes()
        digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
        signatures.append(short.tobytes())
        bits.append(_bits(shingles))
        places.append(
            [bytes([k]) + heads[4 * k : 4 * k + 4] + rest[(PREFIX - 1) * k : (PREFIX - 1) * (k + 1)] for k in range(ORDERS)]
        )
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()), pa.array(bits, pa.binary()), pa.array(places, pa.list_(pa.binary()))],
        ["n_shingles", "digest", "signature", "bits", "places"],
    )


def _shingles(texts: pa.Array) -> pa.Array:
    sets = list(_shingle_sets(texts))
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    values = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _block_pairs(ids: np.ndarray, signatures: np.ndarray) -> list[np.ndarray]:
    """Candidate pairs among neighbours: for each document its hub, or its hubs and most similar neighbours."""
    size = len(ids)
    agree = np.zeros((size, size), np.int16)
    for k in range(SIGNATURE):
        agree += signatures[:, k, None] == signatures[None, :, k]
    np.fill_diagonal(agree, 0)
    near = agree >= ESTIMATE * SIGNATURE
    if not near.any():
        return []
    rows = np.arange(size)
    hubs = np.argsort(-(agree * near).sum(axis=1, dtype=np.int64), kind="stable")[:2]
    sure = agree[:, hubs[0]] >= SURE * SIGNATURE
    chosen = [(rows[sure], np.full(sure.sum(), hubs[0]))]
    rest = rows[~sure]
    best = np.argsort(-agree[rest], axis=1, kind="stable")[:, :3]
    for others in (*best.T, *(np.full(len(rest), h) for h in hubs)):
        kept = near[rest, others]
        chosen.append((rest[kept], others[kept]))
    return [np.stack([ids[a], ids[b]]) for a, b in chosen if len(a)]


def _neighbour_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs within a sorted run of (place, id, signature) rows, in blocks of bounded size."""
    heads, ids, signatures = np.zeros(0, "S6"), np.zeros(0, np.int64), np.zeros((0, SIGNATURE), np.uint8)

    def emit(found: list[np.ndarray]) -> pa.RecordBatch:
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        pairs = np.unique(np.sort(pairs, axis=0), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    def cut(last: bool) -> list[np.ndarray]:
        nonlocal heads, ids, signatures
        found = []
        edges = np.flatnonzero(heads[1:] != heads[:-1]) + 1
        begins, ends = np.r_[0, edges], np.r_[edges, len(ids)]
        if not last:  # the run at the end may go on in the next batch
            keep = int(begins[-1])
            whole = (len(ids) - keep) // BLOCK * BLOCK
            begins, ends = (begins, np.r_[ends[:-1], keep + whole])
        twos = begins[ends - begins == 2]
        if len(twos):
            near = (signatures[twos] == signatures[twos + 1]).sum(axis=1) >= ESTIMATE * SIGNATURE
            found.append(np.stack([ids[twos[near]], ids[twos[near] + 1]]))
        for lo, hi in zip(begins, ends, strict=True):
            if hi - lo > 2:
                for at in range(lo, hi, BLOCK):
                    if min(hi, at + BLOCK) - at > 1:
                        found += _block_pairs(ids[at : min(hi, at + BLOCK)], signatures[at : min(hi, at + BLOCK)])
        done = int(ends[-1])
        heads, ids, signatures = heads[done:], ids[done:], signatures[done:]
        return found

    for batch in batches:
        if not batch.num_rows:
            continue
        place = np.frombuffer(b"".join(x[:5] + b"." for x in batch["place"].to_pylist()), "S6")
        heads = np.concatenate([heads, place])
        ids = np.concatenate([ids, batch["id"].to_numpy(zero_copy_only=False)])
        new = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE)
        signatures = np.concatenate([signatures, new])
        yield emit(cut(last=False))
    if len(ids):
        yield emit(cut(last=True))


def _leading(common: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """Function for the set size and leading shingles of each text, as short hashes: those outside ``common`` first, then by hash."""

    def lead(texts: pa.Array) -> pa.Array:
        found, sizes = [], []
        for shingles in _shingle_sets(texts):
            size = len(shingles)
            sizes.append(size)
            most = size - -(-SIMILARITY_PERCENT * size // 100) + SHARED
            if len(common) and size:
                late = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
                shingles = np.concatenate([shingles[~late][:most], shingles[late][:most]])
            found.append(shingles[:most].astype(np.uint32).view(np.int32))
        ends = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
        keys = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else np.zeros(0, np.int32)))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), keys], ["size", "keys"])

    return lead


#: A pair of documents that share a leading shingle; or, if ``run`` is set, document ``a`` in strip ``b`` of a long run.
BRIDGE = "a bigint, b bigint, part_a bigint, part_b bigint, least bigint, run bigint, minor boolean"


def _bridges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of different groups that share a leading shingle, from rows (key, id, part, size, at) sorted by key.

    Up to ``RUN`` documents are paired, a row for each shared shingle; ``least`` is the number of such rows that every
    linked pair has if it shares no longer run.  A row is left out if the shingles from
    the shared one on are too few for it to be among the first ``SHARED`` of a linked pair.
    Longer runs are cut into strips.  Documents outside the run's largest group are ``minor`` and stand in every strip.
    """
    names = ["key", "id", "part", "size", "at"]
    share = SIMILARITY_PERCENT / (100 + SIMILARITY_PERCENT) - 1e-9

    def paired(ids: np.ndarray, part: np.ndarray, size: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        left, need = size - at, share * (size[:, None] + size[None, :])
        a, b = np.nonzero((part[:, None] < part[None, :]) & (np.minimum(left[:, None], left[None, :]) + SHARED > need))
        nothing = np.full(len(a), -1)
        return [ids[a], ids[b], part[a], part[b], np.minimum(SHARED, np.ceil(need[a, b]).astype(np.int64)), nothing, nothing]

    def cut(key: int, ids: np.ndarray, part: np.ndarray) -> list[np.ndarray]:
        parts, counts = np.unique(part, return_counts=True)
        minor = np.flatnonzero(part != parts[np.argmax(counts)])
        strips = -(-len(ids) // STRIP)
        major = np.setdiff1d(np.arange(len(ids)), minor)
        who = np.concatenate([major, np.tile(minor, strips)])
        strip = np.concatenate([major // STRIP, np.repeat(np.arange(strips), len(minor))])
        nothing = np.full(len(who), -1)
        return [ids[who], strip, part[who], nothing, nothing, np.full(len(who), key & 0xFFFFFFFF), np.arange(len(who)) >= len(major)]

    def runs(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.flatnonzero(np.diff(rows[0])) + 1
        begins, ends = np.r_[0, edges], np.r_[edges, rows.shape[1]]
        mixed = np.minimum.reduceat(rows[2], begins) != np.maximum.reduceat(rows[2], begins)
        found, waiting = [], 0
        for lo, hi in zip(begins[mixed], ends[mixed], strict=True):
            key, ids, part, size, at = rows[:, lo:hi]
            found.append(np.stack(paired(ids, part, size, at) if hi - lo <= RUN else cut(int(key[0]), ids, part)))
            waiting += found[-1].shape[1]
            if waiting > 100_000:
                yield emit(found)
                found, waiting = [], 0
        if waiting:
            yield emit(found)

    def emit(found: list[np.ndarray]) -> pa.RecordBatch:
        columns = np.concatenate(found, axis=1)
        pairs = columns[5] < 0
        held = [*map(pa.array, columns[:5]), pa.array(columns[5], mask=pairs), pa.array(columns[6] > 0, mask=pairs)]
        return pa.RecordBatch.from_arrays(held, [c.split()[0] for c in BRIDGE.split(", ")])

    waiting = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch[n].to_numpy(zero_copy_only=False).astype(np.int64) for n in names])
        last = int(np.searchsorted(rows[0], rows[0, -1]))
        if last or (waiting and waiting[0][0, 0] != rows[0, 0]):
            yield from runs(np.concatenate([*waiting, rows[:, :last]], axis=1))
            waiting = []
        waiting.append(rows[:, last:])
    if waiting:
        yield from runs(np.concatenate(waiting, axis=1))


def _close_pairs(strip: pa.Table) -> pa.Table:
    """Pairs of a minor document and any of the strip whose sets may be similar enough, as their bitmaps tell for sure."""
    ids, part, size, minor = (strip[c].to_numpy() for c in ("a", "part_a", "n_shingles", "minor"))
    maps = strip["bits"].to_pylist()
    length = np.array([len(m) for m in maps])
    found = [np.zeros((4, 0), np.int64)]
    for bits in np.unique(length):
        # Sets of similar size have bitmaps of one length, or of two neighbouring ones: the longer is folded.
        held = {n: np.flatnonzero(length == n) for n in (bits, 2 * bits)}
        folded = {n: np.frombuffer(b"".join(maps[i] for i in at), np.uint8).reshape(len(at), n // bits, bits) for n, at in held.items()}
        words = {n: np.bitwise_or.reduce(m, axis=1).view(np.uint64) for n, m in folded.items()}
        for one, other in ((bits, bits), (bits, 2 * bits), (2 * bits, bits)):
            rows = minor[held[one]]
            a, b, x, y = held[one][rows], held[other], words[one][rows], words[other]
            step = max(1, (1 << 21) // max(1, y.size))
            for at in range(0, len(a), step):
                some = a[at : at + step]
                differ = np.bitwise_count(x[at : at + step, None] ^ y[None]).sum(axis=2, dtype=np.int64)
                most = (size[some][:, None] + size[b][None]) * (100 - SIMILARITY_PERCENT)
                i, j = np.nonzero((differ * (100 + SIMILARITY_PERCENT) <= most) & (part[some][:, None] != part[b][None]))
                pairs = np.stack([ids[some[i]], ids[b[j]], part[some[i]], part[b[j]]])
                found.append(np.where(pairs[0] < pairs[1], pairs, pairs[[1, 0, 3, 2]]))
    return pa.table(dict(zip(("a", "b", "part_a", "part_b"), np.unique(np.concatenate(found, axis=1), axis=1), strict=True)))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Words are runs of characters other than white space, with A-Z folded to
    a-z.  Two documents are linked if their shingle sets share at least
    ``SIMILARITY_PERCENT`` percent of their union.  ``component_id`` is the smallest id
    reachable over links, the document's own included; ``kept`` marks that
    document.  A text shorter than a shingle counts as one shingle.  A null,
    empty or blank text has no shingles, is linked with nothing and is kept.  Repeated
    rows give repeated results.  A row without an id takes the component of
    equal texts, and is kept only if there is none.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    profile, shingles = F.arrow_udf(_profile, PROFILE), F.arrow_udf(_shingles, "array<bigint>")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    profiles = texts.select("id", profile("text").alias("p")).select("id", "p.*").checkpoint()
    classes = profiles.filter("digest is not null").groupBy("digest").agg(F.min("id").alias("rep"))

    # One row of each class carries the signature: the one whose id is the smallest.
    heads = (
        profiles.filter("digest is not null and id is not null")
        .join(classes.select(F.col("rep").alias("id")), "id", "left_semi")
        .select("id", "signature", F.explode("places").alias("place"))
    )
    ordered = heads.repartitionByRange("place", "id").sortWithinPartitions("place", "id").select("place", "id", "signature")
    pairs = ordered.mapInArrow(_neighbour_pairs, "a bigint, b bigint").filter("a <> b").distinct().checkpoint()

    def confirmed(pairs: DataFrame) -> DataFrame:
        involved = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct().checkpoint()
        sets = texts.filter(may_be_among("id", involved)).join(involved, "id", "left_semi").dropDuplicates(["id"]).select("id", shingles("text").alias("s"))
        return (
            pairs.join(sets.select(F.col("id").alias("a"), F.col("s").alias("s_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("s").alias("s_b")), "b")
            .withColumn("both", F.size(F.array_intersect("s_a", "s_b")))
            .filter(F.expr(f"100 * both >= {SIMILARITY_PERCENT} * (size(s_a) + size(s_b) - both)"))
            .select(*pairs.columns)
        )

    groups = connected_components(confirmed(pairs))
    parts = classes.join(groups, classes["rep"] == groups["node"], "left").select("digest", "rep", F.coalesce("component", "rep").alias("part")).checkpoint()

    # Links that the forest missed between its groups.
    one_in = max(1, profiles.count() // SAMPLE)
    sample = texts.filter(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0).select(F.explode(shingles("text")).alias("s"))
    common = sample.groupBy("s").count().filter(F.col("count") >= COMMON).select("s").toArrow()["s"].to_numpy()
    lead = F.arrow_udf(_leading(np.sort(common.astype(np.int64).view(np.uint64))), "struct<size: int, keys: array<int>>")
    leading = (
        texts.select("id", lead("text").alias("l"))
        .join(parts.select(F.col("rep").alias("id"), "part").distinct(), "id")
        .select("id", "part", "l.size", F.posexplode("l.keys").alias("at", "key"))
    )
    shared = leading.repartition("key").sortWithinPartitions("key").mapInArrow(_bridges, BRIDGE).checkpoint()
    links = ["a", "b", "part_a", "part_b"]
    bridges = shared.filter("run is null").groupBy(*links).agg(F.count("*").alias("n"), F.min("least").alias("least")).filter("n >= least").select(links)
    strips = shared.filter("run is not null").select("run", F.col("b").alias("strip"), F.col("a"), "part_a", "minor")
    strips = strips.join(profiles.select(F.col("id").alias("a"), "n_shingles", "bits").dropDuplicates(["a"]), "a")
    close = strips.groupBy("run", "strip").applyInArrow(_close_pairs, "a bigint, b bigint, part_a bigint, part_b bigint")
    joined = connected_components(confirmed(bridges.union(close).distinct().checkpoint()).select(F.col("part_a").alias("a"), F.col("part_b").alias("b")))
    named = parts.join(joined, parts["part"] == joined["node"], "left").select("digest", F.coalesce("component", "part").alias("shared_component"))
    component = F.coalesce("shared_component", "id")
    return join_hot(profiles, named, "digest", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )
