"""Analyses over the review lake.

The lake is append-only and holds one row per sighting of a review, so most
measures first reduce it to distinct reviews.  Aggregations are written so
Spark combines inside each map task before shuffling; a place or author that
holds a large share of the rows then costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.places import primary_type
from placelens.functions.time import utc_month
from placelens.functions.wire import FLAG_COLUMNS
from placelens.operators.ordering import top_k_by_order


def filter_city(reviews: DataFrame, city: str) -> DataFrame:
    """Rows of one city, compared exactly; NULL never matches."""
    return reviews.where(F.col("city") == F.lit(city))


def preview(reviews: DataFrame, n: int = 30) -> DataFrame:
    """The first ``n`` rows by place, time and author (NULLs last)."""
    return reviews.orderBy(F.asc_nulls_last("place_id"), F.asc_nulls_last("time"),
                           F.asc_nulls_last("author_name")).limit(n)


def newest_reviews(reviews: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest distinct reviews of each place, ranked from 1."""
    distinct = reviews.select("place_id", "time", "author_name", "rating", "text").distinct()
    order = [F.desc_nulls_last("time"), F.asc_nulls_last("author_name"),
             F.asc_nulls_last("rating"), F.asc_nulls_last("text")]
    return top_k_by_order(distinct, ["place_id"], order, k).select(
        "place_id", F.col("rank").cast("int").alias("rank"), "time", "author_name", "rating", "text")


def review_repeats(reviews: DataFrame) -> DataFrame:
    """Per place: rows, distinct reviews (author, time), exact copies and the
    rows-per-review ratio.

    Three nested aggregations: distinct rows with their multiplicity, then
    reviews, then places; each level is combined before its shuffle.
    """
    cols = reviews.columns
    rows = reviews.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_review = rows.groupBy("place_id", "author_name", "time").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_rows"))
    per_place = per_review.groupBy("place_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("reviews"),
        F.sum("distinct_rows").alias("distinct_rows"))
    return per_place.select(
        "place_id", "rows", "reviews",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
        (F.col("rows") / F.col("reviews")).alias("repeat_ratio"))


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Per place and rating: distinct reviews and their share of the place."""
    distinct = (reviews.where(F.col("rating").isNotNull())
                .select("place_id", "author_name", "time", "rating").distinct())
    counts = distinct.groupBy("place_id", "rating").agg(F.count(F.lit(1)).alias("reviews"))
    # At most a handful of ratings per place, so this window is small.
    total = F.sum("reviews").over(Window.partitionBy("place_id"))
    return counts.select("place_id", "rating", "reviews", (F.col("reviews") / total).alias("share"))


def monthly_sentiment_trend(reviews: DataFrame) -> DataFrame:
    """Per place and UTC month of review time: distinct reviews, mean rating and
    mean stored polarity."""
    distinct = reviews.select("place_id", "author_name", "time", "rating", "polarity").distinct()
    return distinct.groupBy("place_id", utc_month("time").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("rating_mean"),
        F.avg("polarity").alias("polarity_mean"))


def author_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: places, distinct reviews, first and last review time, and
    mean rating over distinct (place, time, rating).

    The distinct counts nest (author > place > time > rating), so they are
    computed as a chain of aggregations instead of several DISTINCT aggregates,
    which Spark would run by copying every row once per aggregate.
    """
    rows = (reviews.where(F.col("author_name").isNotNull())
            .select("author_name", "place_id", "time", "rating").distinct())
    per_review = rows.groupBy("author_name", "place_id", "time").agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_n"))
    per_place = per_review.groupBy("author_name", "place_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.min("time").alias("first_time"),
        F.max("time").alias("last_time"), F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_n").alias("rating_n"))
    per_author = per_place.groupBy("author_name").agg(
        F.count(F.lit(1)).alias("places"), F.sum("reviews").alias("reviews"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.sum("rating_sum").alias("rating_sum"), F.sum("rating_n").alias("rating_n"))
    return per_author.select(
        "author_name", "places", "reviews", "first_time", "last_time",
        F.when(F.col("rating_n") > 0, F.col("rating_sum") / F.col("rating_n")).alias("rating_mean"))


def city_type_rollup(reviews: DataFrame) -> DataFrame:
    """Distinct reviews and mean rating by (city, primary category), by city, and
    overall; ``level`` tells subtotals from NULL groups."""
    distinct = (reviews.select("city", "types", "place_id", "author_name", "time", "rating").distinct()
                .select("city", primary_type("types").alias("primary_type"), "rating"))
    rolled = distinct.rollup("city", "primary_type").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("rating_mean"),
        F.grouping_id().alias("gid"))
    level = (F.lit(2) - F.col("gid").bitwiseAND(1) - F.shiftright("gid", 1).bitwiseAND(1)).cast("int")
    return rolled.select(level.alias("level"), "city", "primary_type", "reviews", "rating_mean")


def amenity_rating_effect(reviews: DataFrame) -> DataFrame:
    """Rows and mean rating for each amenity flag and value (true, false, NULL).

    One pass with conditional sums, then a small unpivot of the 21 results,
    instead of copying every row once per flag.
    """
    rated = reviews.where(F.col("rating").isNotNull())
    aggs, cells = [], []
    for f in FLAG_COLUMNS:
        for label, cond in (("t", F.col(f)), ("f", ~F.col(f)), ("n", F.col(f).isNull())):
            hit = F.coalesce(cond, F.lit(False))
            aggs += [F.count_if(hit).alias(f"{f}_{label}_n"),
                     F.sum(F.when(hit, F.col("rating"))).alias(f"{f}_{label}_s")]
            value = {"t": "true", "f": "false", "n": "CAST(NULL AS BOOLEAN)"}[label]
            cells.append(f"'{f[len('serves_'):]}', {value}, `{f}_{label}_n`, `{f}_{label}_s`")
    wide = rated.agg(*aggs)
    stacked = wide.selectExpr(f"stack({len(cells)}, {', '.join(cells)}) AS (flag, value, rows, rating_sum)")
    return stacked.where(F.col("rows") > 0).select(
        "flag", "value", "rows", (F.col("rating_sum") / F.col("rows")).alias("rating_mean"))


def stratified_sample(reviews: DataFrame, fraction: float = 0.01, seed: int = 17,
                      key: str = "place_id", sigmas: float = 4.0) -> DataFrame:
    """A ``fraction`` sample drawn within each ``key`` group.

    Every row gets a uniform draw and is kept when the draw is below
    ``fraction``: an independent Bernoulli trial with the same probability in
    every group.  A group whose kept count then lies outside
    ``fraction * n +- (sigmas * sqrt(fraction * (1 - fraction) * n) + 1)`` -- a
    rare event -- is trimmed or topped up to the nearest bound with its smallest
    draws, so every group and the whole sample stay within those bounds.

    The draws repeat when a task is retried (seeded per input split).  Only the
    corrected groups are ranked, and only over their rows with the smallest
    draws, so no task holds a whole large group.
    """
    drawn = reviews.withColumn("_draw", F.rand(seed))
    n = F.col("n")
    spread = F.lit(sigmas) * F.sqrt(F.lit(fraction * (1 - fraction)) * n) + F.lit(1.0)
    low = F.greatest(F.ceil(F.lit(fraction) * n - spread), F.lit(0))
    high = F.floor(F.lit(fraction) * n + spread)
    counts = drawn.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                    F.count_if(F.col("_draw") < fraction).alias("k"))
    fix = counts.select(key, F.when(F.col("k") > high, high).when(F.col("k") < low, low).alias("target")).where(
        F.col("target").isNotNull())
    kept = drawn.where(F.col("_draw") < fraction).join(fix, key, "left_anti")
    window = Window.partitionBy(key).orderBy("_draw")
    pool = min(1.0, 3 * fraction + 0.01)
    topped = (drawn.where(F.col("_draw") < pool).join(fix, key)
              .withColumn("_rank", F.row_number().over(window))
              .where(F.col("_rank") <= F.col("target")).drop("_rank", "target"))
    return kept.unionByName(topped).drop("_draw")


def project(reviews: DataFrame, keep=None, drop=()) -> DataFrame:
    """Keeps the ``keep`` columns (all by default), then drops ``drop``; dropping
    a column that is not there does nothing."""
    out = reviews.select(*keep) if keep else reviews
    return out.drop(*drop)


def rating_drift(reviews: DataFrame) -> DataFrame:
    """Per place and UTC month with rated, dated reviews: distinct reviews, mean rating,
    and the change from the place's previous month with rated reviews.

    The window runs over one place's months, so its size is bounded by the
    calendar, not by the number of reviews.
    """
    distinct = (reviews.where(F.col("rating").isNotNull() & F.col("time").isNotNull())
                .select("place_id", "author_name", "time", "rating").distinct())
    monthly = distinct.groupBy("place_id", utc_month("time").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("rating_mean"))
    w = Window.partitionBy("place_id").orderBy("month")
    return monthly.select(
        "place_id", "month", "reviews", "rating_mean", F.lag("month").over(w).alias("prev_month"),
        (F.col("rating_mean") - F.lag("rating_mean").over(w)).alias("rating_change"))
