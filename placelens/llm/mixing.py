"""Mixes sources to target word counts by repeating and leaving out documents.

Sources get shares of all words by weight, but none more than ``MOST`` times
its own.  Entropy balancing then finds how often to take each document: the
rates that reach every source's target and otherwise stay as close to one as
they can.  They tilt exponentially, ``exp(tilt * lean)``, with one tilt per
source, found by Newton steps over the corpus's counts of sizes, and stop at
``MOST``.  ``lean`` is the square root of a document's size over its source's
mean: sources short of words draw somewhat more on long documents, others
somewhat less.

Whole copies follow the running sum of the rates, from the longest document to
the shortest, so each source misses its target by about half its longest
document at most; single documents then close most of that gap.  Nothing is
drawn at random: a rerun takes the same words.

A NULL text has no words and is taken once.  NULL is a source like others.
Equal rows count one by one; which of them has the extra copy doesn't matter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.session import run_folder

MOST = 3
WEIGHTS = (1, 2, 3)
_ONE = 1 << 20  # rates are whole numbers of this part
_PARTS = 64  # a source's documents of one size are ranked in so many parts
_WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS) -> dict[str | None, float]:
    """Each source's share of all words.  Sources take the weights in turn, by
    code point, None last.  What a source can't take goes to the others by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out, left, total = {}, set(order), float(sum(sizes.values()))
    while left:
        level = total / sum(weight[s] for s in left)
        full = {s for s in left if level * weight[s] >= MOST * sizes[s]}
        for s in full or left:
            out[s] = float(MOST * sizes[s]) if full else level * weight[s]
        total -= sum(out[s] for s in full)
        left = left - full if full else set()
    return out


def _lean(size: str, mean: str) -> str:
    return f"sqrt({size} / {mean})"


def _tilts(spark: SparkSession, counts: DataFrame, sources: list[dict], rounds: int = 40) -> list[float]:
    """Newton steps on every source's dual at once; each is one pass over ``counts``.

    A step that leaves the range known to hold the answer is halved into it.
    """
    tilt = np.zeros(len(sources))
    low, high = np.full(len(sources), -64.0), np.full(len(sources), 64.0)
    goal = np.array([s["target"] for s in sources])
    open_ = np.array([0 < s["target"] < MOST * s["words"] for s in sources])
    for _ in range(rounds if open_.any() else 0):
        now = spark.createDataFrame([(i, float(t)) for i, t in enumerate(tilt)], "s int, tilt double")
        lean = F.expr(_lean("size", "mean"))
        rate = F.least(F.exp(F.col("tilt") * lean), F.lit(float(MOST)))
        got = counts.join(F.broadcast(now), "s").groupBy("s").agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("words"),
            F.sum(F.when(rate < MOST, F.col("n") * F.col("size") * rate * lean).otherwise(0.0)).alias("slope"))
        words, slope = np.zeros(len(sources)), np.zeros(len(sources))
        for r in got.collect():
            words[r["s"]], slope[r["s"]] = r["words"], r["slope"]
        off = np.where(open_, words - goal, 0.0)
        if np.all(np.abs(off) <= 1e-6 * goal + 0.01):
            break
        low, high = np.where(off < 0, tilt, low), np.where(off > 0, tilt, high)
        step = tilt - off / np.maximum(slope, 1e-9)
        tilt = np.where(off == 0, tilt, np.where((step > low) & (step < high), step, (low + high) / 2))
    return tilt.tolist()


def plan_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per row: ``key``, ``mark`` (a hash of the text), ``size`` in words, ``source_size``,
    ``target`` (both of its source) and ``copies``, from 0 to ``MOST``.

    The driver holds a few numbers for each source.
    """
    spark, at = docs.sparkSession, run_folder(docs.sparkSession, "mix")
    docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("mark"), docs[source].alias("source"),
                F.coalesce(F.regexp_count(docs[text], F.lit(_WORD)), F.lit(0)).cast("long").alias("size")
                ).write.parquet(f"{at}/sizes")
    sizes = spark.read.parquet(f"{at}/sizes")
    totals = {r["source"]: r for r in sizes.groupBy("source").agg(
        F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).collect()}
    goals = targets({s: r["words"] for s, r in totals.items()})
    sources = [{"source": s, "words": r["words"], "target": goals[s], "mean": max(r["words"] / r["n"], 1e-9)}
               for s, r in totals.items()]
    known = spark.createDataFrame(
        [(i, s["source"], s["words"], s["target"], s["mean"]) for i, s in enumerate(sources)],
        "s int, of string, source_size long, target double, mean double")
    part = F.pmod(F.xxhash64("key", "mark"), F.lit(_PARTS)).alias("part")
    placed = sizes.join(known, F.col("source").eqNullSafe(F.col("of"))).select(
        "s", "key", "mark", "size", "source_size", "target", part)
    parts = placed.groupBy("s", "size", "part").agg(F.count(F.lit(1)).alias("n"))
    parts.join(known.select("s", "mean"), "s").write.parquet(f"{at}/counts")
    parts = spark.read.parquet(f"{at}/counts")
    counts = parts.groupBy("s", "size", "mean").agg(F.sum("n").alias("n"))
    tilts = spark.createDataFrame(
        [(i, float(t), s["target"] >= MOST * s["words"]) for i, (t, s) in enumerate(zip(_tilts(spark, counts, sources), sources))],
        "s int, tilt double, full boolean")
    rate = F.when(F.col("size") == 0, F.lit(1.0)).when(F.col("full"), F.lit(float(MOST))).otherwise(
        F.least(F.exp(F.col("tilt") * F.expr(_lean("size", "mean"))), F.lit(float(MOST))))
    before = Window.partitionBy("s").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    rates = (counts.join(tilts, "s").select("s", "size", "n", F.round(rate * _ONE).cast("long").alias("rate"))
             .withColumn("sum_before", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(before), F.lit(0))))
    within = Window.partitionBy("s", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("s", "size", "part", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("ahead"))
    turn = F.row_number().over(Window.partitionBy("s", "size", "part").orderBy("key", "mark")) - 1
    whole = lambda x: F.floor((x + _ONE // 2) / _ONE)
    reached = F.col("sum_before") + (F.col("ahead") + F.col("turn")) * F.col("rate")
    taken = (placed.withColumn("turn", turn).join(starts, ["s", "size", "part"])
             .join(rates.select("s", "size", "rate", "sum_before"), ["s", "size"])
             .withColumn("copies", (whole(reached + F.col("rate")) - whole(reached)).cast("int"))
             .select("s", "key", "mark", "size", "source_size", "target", "copies"))
    taken.write.parquet(f"{at}/rounded")
    return _closer(_closer(spark.read.parquet(f"{at}/rounded"))).drop("s")


def _closer(taken: DataFrame) -> DataFrame:
    """Changes one document of each source by one copy if that brings it nearer its target.

    Both broadcast sides have one row per source, as the table of targets that the
    driver holds; joined by a shuffle, a large source would be one task.
    """
    gap = taken.groupBy("s").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
    can = F.when(F.col("gap") > 0, F.col("copies") < MOST).otherwise(F.col("copies") > 0)
    choice = (taken.join(F.broadcast(gap), "s").where(can & (F.col("size") > 0) & (F.col("size") < 2 * F.abs("gap")))
              .groupBy("s").agg(F.min(F.struct(F.abs(F.abs("gap") - F.col("size")).alias("left"), "key", "mark",
                                               F.signum("gap").cast("int").alias("by"))).alias("c"))
              .select(F.col("s").alias("s2"), F.col("c.key").alias("k2"), F.col("c.mark").alias("m2"), "c.by"))
    same = (F.col("s") == F.col("s2")) & F.col("key").eqNullSafe(F.col("k2")) & (F.col("mark") == F.col("m2"))
    return taken.join(F.broadcast(choice), same, "left").withColumn(
        "copies", F.greatest(F.lit(0), F.least(F.lit(MOST), F.col("copies") + F.coalesce("by", F.lit(0))))).drop("s2", "k2", "m2", "by")


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: each document as many times as it is taken."""
    plan = plan_mix(docs, key, text, source).groupBy(F.col("key").alias("k"), F.col("mark").alias("m")).agg(
        F.max("copies").alias("copies"))
    marked = docs.select(F.struct("*").alias("row"), docs[key].alias("key"), F.xxhash64(docs[text]).alias("mark"))
    rows = marked.join(plan.where("copies > 0"), F.col("key").eqNullSafe(F.col("k")) & (F.col("mark") == F.col("m")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")
