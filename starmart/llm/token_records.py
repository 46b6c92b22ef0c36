"""Token ids of documents in binary record files, with an index for reading them in any order.

A record is the length of its data in bytes (8 bytes), the masked CRC-32C of
that length (4), the data, and the masked CRC-32C of the data (4), all little-endian, so
readers of length-delimited record files can use them.  The data are a
document's ids as unsigned integers of 2 bytes, or of 4 if the vocabulary has
more than 65,536 tokens.  Documents lie in ascending order of their ids.

Tasks write the files themselves, under names that no other attempt of the task
uses.  The index, a Parquet table beside them, is written last and only names
files of tasks that succeeded; what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import textscan
from starmart.llm.checksums import masked_crc32c

FILE_BYTES = 256 << 20
READ_BYTES = 4 << 20
#: Bytes around the data of a record: length and checksum before, checksum behind.
HEAD, TAIL = 12, 4
#: Words, and pieces of words, whose ids a worker keeps at hand.
KNOWN = 600_000
#: Characters below this one are letters to every version of Unicode or to none.
SETTLED = "\u0250"

INDEX = "file string, offset bigint, bytes bigint, id_bytes int, before bigint"

#: How byte-level tokenizers of this kind cut a text into pieces, which are encoded one by one.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES, _GAP = regex.compile(PIECES), regex.compile(r"\s\s")

#: Their vocabularies write each byte as a character: visible ones as themselves, the others from number 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_ALPHABET = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


class _Known(dict):
    """Remembers results of ``find`` for the first keys it meets, which include the frequent ones."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        self.find = find

    def __missing__(self, key: str) -> bytes:
        found = self.find(key)
        if len(self) < KNOWN:
            self[key] = found
        return found


class _Encoder:
    """Encodes texts to little-endian ids, each frequent word once."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        self.model = tokenizer.model
        self.kind = "H" if tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.pieces = _Known(self._piece)
        self.words = _Known(self._word)

    def _piece(self, piece: str) -> bytes:
        letters = piece.encode("utf-8", "replace").decode("latin-1").translate(_ALPHABET)
        return array(self.kind, [token.id for token in self.model.tokenize(letters)]).tobytes()

    def _word(self, word: str) -> bytes:
        if word[:-1].isalpha() and max(word) < SETTLED:
            if word[-1].isalpha():
                return self._piece(" " + word)  # letters alone are one piece
            if word[-1] in ".,":
                return self.words[word[:-1]] + self.pieces[word[-1]]
        return self._text(" " + word)

    def _text(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, _PIECES.findall(text)))

    def ids(self, text: str) -> bytes:
        if _GAP.search(text):
            return self._text(text)
        return self.pieces["\n"].join(map(self._line, text.split("\n")))  # a single line end is a piece

    def _line(self, line: str) -> bytes:
        first, *words = line.split(" ")  # a piece always begins at a single blank
        return self._text(first) + b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(path: str, changed: float) -> _Encoder:
    """One encoder for all tasks of a worker, so that later tasks know the frequent words from the start."""
    return _Encoder(path)


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _write_records(batches: Iterator[pa.RecordBatch], path: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, (store, folder) = _encoder(tokenizer, os.path.getmtime(tokenizer)), _place(path)
    store.create_dir(folder, recursive=True)
    part, number, file, at, before = TaskContext.get().partitionId(), 0, None, 0, 0
    end, width = array(encoder.kind, [end_id]).tobytes(), array(encoder.kind).itemsize
    for batch in batches:
        for lo, hi in textscan.slices(batch["text"]):
            data = [encoder.ids(text or "") + end for text in batch["text"][lo:hi].to_pylist()]
            if file is None or at > FILE_BYTES:
                if file:
                    file.close()
                number, at, before = number + 1, 0, 0
                name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.records"
                file = store.open_output_stream(f"{folder}/{name}")
            sizes = np.array([len(d) for d in data], "<u8")
            heads = masked_crc32c(list(sizes.view("<u2").reshape(-1, 4))).astype("<u4")
            tails = masked_crc32c([np.frombuffer(d, "<u2") for d in data]).astype("<u4")
            file.write(b"".join(x for row in zip(sizes, heads, data, tails, strict=True) for x in row))
            sizes = sizes.astype(np.int64)
            offsets, counts = at + np.cumsum(sizes + HEAD + TAIL), before + np.cumsum(sizes // width)
            columns = [[name] * (hi - lo), offsets - sizes - HEAD - TAIL, sizes, np.full(hi - lo, width, np.int32), counts - sizes // width]
            names = [c.split()[0] for c in INDEX.split(", ")]
            yield pa.RecordBatch.from_arrays([batch["id"][lo:hi], *map(pa.array, columns)], ["id", *names])
            at, before = int(offsets[-1]), int(counts[-1])
    if file:
        file.close()


def write_token_records(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text with a byte-level tokenizer, append ``end_id``, and write record files and their index under ``path``.

    ``path`` is a new folder in storage that all executors share.  ``tokenizer`` is the path of a tokenizer's
    JSON file on every machine.  Names of special tokens in a text are ordinary text.  Null texts count as
    empty and are just ``end_id``.  Ids are whole numbers; documents without one come first, and repeated rows are records of their own.
    Other columns are ignored.  No documents give an empty index.
    """
    order = F.col("id").asc_nulls_first()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = texts.repartitionByRange(order).sortWithinPartitions(order)
    index = ordered.mapInArrow(lambda batches: _write_records(batches, path, tokenizer, end_id), f"id bigint, {INDEX}")
    index.write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """(id, file, offset, bytes, id_bytes, start) of every record under ``path``; ``start`` counts the token ids of all records before it."""
    index = spark.read.parquet(f"{path}/index")
    files = index.groupBy("file").agg(F.sum(F.expr("bytes div id_bytes")).alias("all"))  # one row for each file; names sort by part and number
    earlier = F.sum("all").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(earlier, F.lit(0)).alias("base"))
    return index.join(files, "file").select("id", "file", "offset", "bytes", "id_bytes", (F.col("base") + F.col("before")).alias("start"))


def _read_records(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    store, folder = _place(path)
    name = file = None
    for batch in batches:
        names, offsets, sizes = batch["file"].to_pylist(), batch["offset"].to_numpy(), batch["bytes"].to_numpy()
        ends = offsets + sizes + HEAD + TAIL
        first = 0
        while first < len(names):
            last = first + 1  # records that lie one behind the other are read at once
            while last < len(names) and names[last] == names[first] and offsets[last] == ends[last - 1] and ends[last] - offsets[first] < READ_BYTES:
                last += 1
            if names[first] != name:
                name = names[first]
                file = store.open_input_file(f"{folder}/{name}")
            held = file.read_at(int(ends[last - 1] - offsets[first]), int(offsets[first]))
            begins = (offsets[first:last] - offsets[first]).tolist()
            heads = [np.frombuffer(held, "<u2", HEAD // 2, at) for at in begins]
            data = [np.frombuffer(held, "<u2", size // 2, at + HEAD) for at, size in zip(begins, sizes[first:last].tolist(), strict=True)]
            tails = [np.frombuffer(held, "<u4", 1, at - TAIL)[0] for at in (ends[first:last] - offsets[first]).tolist()]
            sound = masked_crc32c([h[:4] for h in heads]) == [h[4:].view("<u4")[0] for h in heads]
            sound &= [h[:4].view("<u8")[0] == size for h, size in zip(heads, sizes[first:last], strict=True)]
            sound &= masked_crc32c(data) == tails
            if not sound.all():
                raise ValueError(f"damaged record in {path}/{name} at byte {offsets[first + int(np.argmin(sound))]}")
            widths = batch["id_bytes"][first:last].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch["id"][first:last], batch["start"][first:last], pa.array([d.view(f"<u{w}").astype("<u4").tobytes() for d, w in zip(data, widths, strict=True)], pa.binary())],
                ["id", "start", "ids"],
            )
            first = last


def read_token_records(index: DataFrame, path: str) -> DataFrame:
    """(id, start, ids) of the records that ``index`` names, in its order; ``ids`` are little-endian unsigned 32-bit integers.

    Pass all of :func:`read_index`, a sample of it, or its rows in random order.  A record whose length or checksum is
    wrong fails the job.
    """
    return index.select("id", "file", "offset", "bytes", "id_bytes", "start").mapInArrow(lambda batches: _read_records(batches, path), "id bigint, start bigint, ids binary")


def in_file_order(index: DataFrame, task_bytes: int = 64 << 20) -> DataFrame:
    """The index dealt out so that each task reads about ``task_bytes`` of neighbouring records."""
    total = index.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, total // task_bytes)
    return index.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
