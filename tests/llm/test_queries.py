"""The jobs over whole tables and the corpus pipeline, on small made-up documents."""

from __future__ import annotations

import hashlib
import os

import pytest

from placelens.llm import pieces, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(k, n):
    """``n`` different made-up words, the same for equal ``k``."""
    return [f"w{k}x{i}" for i in range(n)]


FIRST, OTHER, THIRD = words(1, 120), words(2, 100), words(3, 120)
NEAR = [*FIRST[:60], "changed", *FIRST[61:]]
#: Documents 1 and 2 repeat the first: nearly whole, and in a passage of 40 words.
TEXTS = [" ".join(FIRST), " ".join(NEAR), " ".join(OTHER + FIRST[10:50]), "\n".join(THIRD), None, "", "too short"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    os.environ.get("TOKENIZER_DIR") or pytest.skip("set TOKENIZER_DIR")
    at = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, None if i == 3 else "en", None if i == 2 else "web", None) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{at}/documents.parquet")
    return at


def test_repeated_passages(spark, folder):
    kept = [FIRST, ["changed"], OTHER, THIRD, [], [], ["too", "short"]]
    want = {(i, len((t or "").split()), len((t or "").split()) - len(k), hashlib.sha256(" ".join(k).encode()).hexdigest())
            for i, (t, k) in enumerate(zip(TEXTS, kept))}
    assert {tuple(r) for r in queries.repeated_passages(spark, folder).collect()} == want


def test_document_tokens(spark, folder):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    got = queries.document_tokens(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    counts = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    assert {tuple(r) for r in got} == {(i, len((t or "").encode()), n, n > 512) for i, (t, n) in enumerate(zip(TEXTS, counts))}


def test_quality_and_mix(spark, folder):
    good = {r["doc_id"]: r["kept"] for r in queries.document_quality(spark, folder).collect()}
    assert good == {i: i < 4 for i in range(len(TEXTS))}
    mix = {r["doc_id"]: r for r in queries.source_mix(spark, folder).collect()}
    assert {i: r["size"] for i, r in mix.items()} == {i: len((t or "").split()) for i, t in enumerate(TEXTS)}
    assert all(r["taken"] <= 3 * r["size"] for r in mix.values())


def test_pipeline(spark, folder):
    import corpus_pipeline
    encoded = corpus_pipeline.run(spark, folder)
    texts = {tuple(r["text"].split()) for r in pieces.decode(encoded, queries.tokenizer_file("piece_bpe_32k.model")).collect()}
    assert texts and texts <= {tuple(t) for t in (FIRST, NEAR, OTHER, THIRD)}
    assert not {tuple(FIRST), tuple(NEAR)} <= texts


def test_pipeline_without_documents(spark, folder, tmp_path):
    import corpus_pipeline
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
