"""Token record files: checksums against published values, and exact round trips."""

import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import token_records
from starmart.llm.checksums import MASK, masked_crc32c

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "One  two\n\n three,four  \t five six \n", None, "", " ", "<|endoftext|> isn't special", "žluťoučký kůň 🎵🎶 12345 ½", "\x1c a\x85 b  c   d\r\n  e",
    "long " * 30_000, "x" * 200_000, "again", "again",
]


def test_checksums_have_their_published_values():
    for data, crc in ((bytes(32), 0x8A9136AA), (b"\xff" * 32, 0x62A8AB43), (bytes(range(32)), 0x46DD794E)):
        (masked,) = masked_crc32c([np.frombuffer(data, "<u2")]).tolist()
        rotated = (masked - MASK) % (1 << 32)
        assert (rotated >> 17 | rotated << 15) % (1 << 32) == crc
    many = [np.arange(n, dtype=np.uint16) for n in (1, 2, 3, 7, 8, 9, 100)]
    assert masked_crc32c(many).tolist() == [int(masked_crc32c([a])[0]) for a in many]


@pytest.fixture(scope="module")
def written(spark, scratch):
    rows = [(i * 7 % 11 if i else None, text, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(3)
    path = f"{scratch}/token-records"
    token_records.write_token_records(docs, path, TOKENIZER, end_id=0)
    return rows, path


def expected(rows):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    start = 0
    for doc, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        yield doc, start, ids
        start += len(ids)


def test_records_read_back_equal_whole_encodings(spark, written):
    rows, path = written
    index = token_records.read_index(spark, path)
    for order in (token_records.in_file_order(index), index.orderBy(F.rand(3))):
        got = token_records.read_token_records(order, path).collect()
        assert sorted((r["start"], r["id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got) == [(s, d, ids) for d, s, ids in expected(rows)]


def test_files_hold_plain_frames(spark, written):
    rows, path = written
    found = []
    for name in sorted(n for n in os.listdir(path) if n.endswith(".records")):
        data, at = open(f"{path}/{name}", "rb").read(), 0
        while at < len(data):
            (size,) = struct.unpack_from("<Q", data, at)
            found.append(list(struct.unpack_from(f"<{size // 2}H", data, at + 12)))
            at += size + 16
    assert found == [ids for _, _, ids in expected(rows)]


def test_damaged_records_fail_and_no_documents_give_none(spark, scratch):
    path = f"{scratch}/token-records-damaged"
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    token_records.write_token_records(docs, path, TOKENIZER, end_id=0)
    (name,) = (n for n in os.listdir(path) if n.endswith(".records"))
    with open(f"{path}/{name}", "r+b") as file:  # deliberately damaged for the test
        file.seek(13)
        file.write(b"\xff")
    with pytest.raises(Exception, match="damaged record"):
        token_records.read_token_records(token_records.read_index(spark, path), path).collect()
    token_records.write_token_records(docs.limit(0), f"{path}-none", TOKENIZER, end_id=0)
    index = token_records.read_index(spark, f"{path}-none")
    assert token_records.read_token_records(token_records.in_file_order(index), f"{path}-none").count() == 0


def test_words_are_encoded_as_in_whole_texts():
    rng, encoder, tokenizer = random.Random(3), token_records._Encoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    parts = ["the", "don't", "I'LL", "x's", "é", "ß1", "²½", "٣", "日本", "ä", "...", "'", "\x00", "\x1f", "🎵", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "\x85", "\u200b"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        assert np.frombuffer(encoder.ids(text), "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_tasks_of_a_worker_share_known_words_and_plain_words_are_one_piece(tmp_path):
    held = tmp_path / "tokenizer.json"
    held.symlink_to(TOKENIZER)
    encoder, whole = token_records._encoder(str(held), 1.0), Tokenizer.from_file(TOKENIZER)
    text = "Häuser, quequeñ. ªº µ a, a. é. .. ,. ɐb ǅx l'été, x1, end."
    assert np.frombuffer(encoder.ids(text), "<u2").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert " quequeñ" not in encoder.pieces and "quequeñ" in encoder.words
    assert token_records._encoder(str(held), 1.0) is encoder
    assert token_records._encoder(str(held), 2.0) is not encoder
