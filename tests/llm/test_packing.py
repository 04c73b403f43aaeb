"""Packing against the tokenizer itself, on small texts made up for the test."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from placelens.llm import packing, queries

SCHEMA = "doc_id long, text string, start int, ids string, n int, part int"
TEXTS = [None, "", " \t\n ", "One", "one two, three's 4567!", "é日本 é 😀  x\x1c y", "<|endoftext|>a <|startoftext|>",
         "word " * 9000, "x" * 3000, "ΑΣ ΑΣ. İ", "one two, three's 4567!"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ.get("TOKENIZER_DIR") or pytest.skip("set TOKENIZER_DIR"), "word_bpe_49k.json")


def test_sequences_hold_every_token_once_and_in_order(spark, tokenizer):
    rows = [(i, t, 1, "a", 2, 3) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    plain, pieces, filled = Tokenizer.from_file(tokenizer), defaultdict(list), defaultdict(int)
    got = packing.pack(docs, tokenizer, length=64).collect()
    for r in sorted(got, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(pieces[r["doc_id"]]) and r["length"] > 0
        pieces[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert pieces == {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}
    assert all(r["doc_tokens"] == len(pieces[r["doc_id"]]) for r in got)
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert sorted(filled) == list(range(len(filled)))
    assert {filled[s] for s in range(len(filled) - 1)} == {64} and 0 < filled[len(filled) - 1] <= 64


def test_repeated_rows_and_empty_tables(spark, tokenizer):
    twice = spark.createDataFrame([(7, "same text"), (7, "same text"), (None, "no key")], "doc_id long, text string")
    got = packing.pack(twice, tokenizer).collect()
    assert sorted(str(r["doc_id"]) for r in got) == ["7", "7", "None"] and len({r["offset"] for r in got}) == 3
    assert packing.pack(twice.limit(0), tokenizer).count() == 0


def test_checksums_are_those_of_the_ids(spark, tokenizer, scratch):
    spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    ids = Tokenizer.from_file(tokenizer).encode("one two", add_special_tokens=False).ids + [1]
    got = {r["doc_id"]: r["ids_crc32"] for r in queries.packed_sequences(spark, scratch).collect()}
    assert got == {1: zlib.crc32(np.array(ids, "<u4").tobytes()), 2: zlib.crc32(np.array([1], "<u4").tobytes())}
