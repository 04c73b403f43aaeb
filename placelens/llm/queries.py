"""The operators of this package, each over a whole table of a data folder.

Every function takes ``(spark, data_dir)``.  Tokenizer files are read from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm import (fingerprints, jaccard, licenses, manifest, mixing, packing, pages, pieces, placement, quality,
                           repeats, token_counts, whitening)
from placelens.sources.tables import read_table

#: The context length that texts are measured against.
TOKEN_LIMIT = 512
SHARDS = [f"shard-{i:03d}" for i in range(256)]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sampled segmentation of every document into SentencePiece ids, and whether they decode to the very text."""
    encoded = pieces.encode(_documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"), checked=True)
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "exact")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return pages.main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document has, and whether it exceeds the context length."""
    return token_counts.count(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), TOKEN_LIMIT)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in documents."""
    return licenses.scan(_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard that holds each document."""
    return placement.place(_documents(spark, data_dir).select("doc_id"), SHARDS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    judged = quality.judge(_documents(spark, data_dir), ["doc_id"])
    return judged.select("doc.doc_id", *(f"measures.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mixing.plan_mix(_documents(spark, data_dir)).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard.components(_documents(spark, data_dir))


def fingerprint_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint against that of an edited version and of its neighbour."""
    return fingerprints.compare_in_turn(_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the rest."""
    cut = repeats.remove_repeats(_documents(spark, data_dir).select("doc_id", "text"))
    kept = F.array_join(quality.words(F.col("text")), " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies in training sequences of 2,048 tokens, with a checksum of each piece's ids."""
    return packing.pack(_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four main directions of all embeddings, each scaled to variance one."""
    x = whitening.rounded(read_table(spark, data_dir, "embeddings"))
    w = whitening.fit_whitener(x)
    share = F.element_at(F.array(*(F.lit(float(e)) for e in w.explained), F.lit(0.0)), F.col("component"))
    return whitening.whiten(x, w).select(
        "vec_id", "component", F.lit(w.n).cast("long").alias("n"), "deviation", "whitened", share.alias("explained"),
        F.lit(w.error).alias("identity_error"))


def checked_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether it still leads to the root.

    Half of the documents, by a checksum of their id, are checked as if their line feeds had been lost.
    """
    docs, columns = _documents(spark, data_dir), ["doc_id", "source", "lang", "n_chars", "text"]
    lost = [F.replace("text", F.lit("\n"), F.lit("")) if c == "text" else F.col(c) for c in columns]
    half = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    checked = manifest.climb(manifest.build(docs, columns, now=F.when(half, manifest.digest(lost))))
    return checked.select(
        F.col("entry.key").alias("doc_id"), F.lower(F.hex("entry.leaf")).alias("leaf"), "subroot", "root",
        F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
