"""Copied reviews: equal or nearly equal texts by different reviewers.

Two texts are compared by their distinct runs of three tokens.  Comparing all
texts with each other would be a nested loop; instead texts meet when they agree
in one of ``BANDS`` groups of MinHashes.  Texts with equal runs always do, and a
pair at the least similarity is missed with a probability of about 0.002.

Most texts that meet only share common phrases.  These part at once, by marks of
128 bits: two texts have at least as many different runs as their marks have
different bits, so no similar pair is lost.  The similarity of the others is
computed exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.text import tokens
from placelens.session import run_folder

BANDS, ROWS = 12, 4


def _triples() -> F.Column:
    """Hashes of the distinct runs of three neighbours in the array ``tokens``."""
    toks = F.col("tokens")
    starts = F.when(F.size(toks) >= 3, F.sequence(F.lit(0), F.size(toks) - 3)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(
        starts, lambda i: F.xxhash64(F.get(toks, i), F.get(toks, i + 1), F.get(toks, i + 2))))


def _bands() -> F.Column:
    """One key per band: a hash of the least values of ``triples`` under its hash functions."""
    def least(salt) -> F.Column:
        return F.array_min(F.transform("triples", lambda t: F.xxhash64(t, salt)))

    return F.array(*[F.xxhash64(F.lit(b), *[least(F.lit(b * ROWS + r)) for r in range(ROWS)]) for b in range(BANDS)])


def _marks() -> list[F.Column]:
    """Two words of 64 bits; each of ``triples`` turns over one bit of one word."""
    return [F.expr(f"aggregate(filter(triples, t -> (t & 64) = {word}), 0L, (m, t) -> m ^ shiftleft(1L, int(t & 63)))")
            for word in (0, 64)]


def with_bands(texts: DataFrame) -> DataFrame:
    """``texts`` with their ``triples``, the ``bands`` that they meet on, and their marks ``low`` and ``high``."""
    return (texts.withColumn("tokens", tokens("text")).withColumn("triples", _triples()).drop("tokens")
            .withColumn("bands", _bands()).withColumns(dict(zip(("low", "high"), _marks()))))


def texts_that_meet(texts: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of ids whose texts agree in a band and may have a similarity of 0.8.

    At that similarity at most a ninth of both texts' runs together are in one of them only.
    """
    keys = texts.select("id", F.size("triples").alias("n"), "low", "high", F.explode("bands").alias("band"))
    off = F.expr("bit_count(a.low ^ b.low) + bit_count(a.high ^ b.high)")
    alike = 9 * F.greatest(off, F.abs(F.col("a.n") - F.col("b.n"))) <= F.col("a.n") + F.col("b.n")
    return (keys.alias("a").join(keys.alias("b"), F.col("a.band") == F.col("b.band"))
            .where((F.col("a.id") < F.col("b.id")) & alike)
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def copied_texts(reviews: DataFrame) -> DataFrame:
    """Pairs of texts with a similarity of 0.8 or more that two or more reviewers
    posted, a text being paired with itself too; with the reviewers and places
    that have either text.

    Texts of fewer than three tokens are left out.  A text is one row however
    often it was posted.
    """
    spark, at = reviews.sparkSession, run_folder(reviews.sparkSession, "copied_reviews")
    posted = reviews.where(F.col("text").isNotNull()).withColumn("id", F.md5(F.col("text").cast("binary")))
    with_bands(posted.select("id", "text").distinct()).write.parquet(at)
    texts = spark.read.parquet(at).where(F.size("triples") > 0)

    sides = [texts.select(F.col("id").alias(s), F.col("text").alias(f"text_{s}"), F.col("triples").alias(f"triples_{s}"))
             for s in ("a", "b")]
    both = texts_that_meet(texts).join(sides[0], "a").join(sides[1], "b").withColumn(
        "shared", F.size(F.array_intersect("triples_a", "triples_b"))).withColumn(
        "either", F.size("triples_a") + F.size("triples_b") - F.col("shared"))
    alike = both.where(5 * F.col("shared") >= 4 * F.col("either")).select(
        "a", "b", F.least("text_a", "text_b").alias("text_a"), F.greatest("text_a", "text_b").alias("text_b"),
        (F.col("shared") / F.col("either")).alias("similarity"))

    who = posted.select("id", "author_name", "place_id").distinct()
    counts = [F.count_distinct("author_name").alias("authors"), F.count_distinct("place_id").alias("places")]
    by_pair = alike.select("a", "b", F.explode(F.array("a", "b")).alias("id")).join(who, "id").groupBy("a", "b").agg(*counts)
    alone = who.groupBy("id").agg(*counts).where("authors >= 2").join(texts, "id").select(
        F.col("text").alias("text_a"), F.col("text").alias("text_b"), F.lit(1.0).alias("similarity"), "authors", "places")
    return alone.unionByName(alike.join(by_pair.where("authors >= 2"), ["a", "b"]).drop("a", "b"))
