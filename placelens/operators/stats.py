"""Statistics over reviews: correlation, least squares, quantiles, distinct
estimates and an exact median that never gathers a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.session import run_folder


def pearson(x: str, y: str) -> Column:
    """Population Pearson correlation over rows where both are non-null; NULL
    when either side is constant or fewer than two rows remain."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    return F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))


def rating_sentiment_correlation(reviews: DataFrame, by=("city",)) -> DataFrame:
    """Per group: rows with rating and polarity, and the Pearson correlation of rating with
    polarity and with subjectivity."""
    rated = reviews.where(F.col("rating").isNotNull())
    return rated.groupBy(*by).agg(
        F.count_if(F.col("polarity").isNotNull()).alias("n"),
        pearson("rating", "polarity").alias("r_rating_polarity"),
        pearson("rating", "subjectivity").alias("r_rating_subjectivity"))


def least_squares(reviews: DataFrame, x: str = "polarity", y: str = "rating", by=("city",)) -> DataFrame:
    """Per group: the line ``y = intercept + slope * x`` with its r squared."""
    rows = reviews.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"))
    fit = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(fit, F.col("cxy") / F.col("vx"))
    r2 = F.when(fit & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return agg.select(*by, "n", slope.alias("slope"),
                      F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"),
                      r2.alias("r2"))


def approx_quantiles(reviews: DataFrame, value: str = "polarity", by=("city",),
                     accuracy: int = 1000) -> DataFrame:
    """Per group: exact row count with approximate median and 90th percentile.

    ``percentile_approx`` keeps a mergeable sketch, combined per task before the
    shuffle; rank error is at most ``1 / accuracy`` of the group size (0.1% by
    default, a tenth of the 1% a quick look needs), and the sketch's memory
    grows with ``accuracy``, not with the group.
    """
    rows = reviews.where(F.col(value).isNotNull())
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        *by, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_distinct(reviews: DataFrame, key: str, value: str, out: str, rsd: float = 0.02) -> DataFrame:
    """Per key, a HyperLogLog++ estimate of distinct non-null values."""
    return reviews.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias(out))


def lower_median(values: DataFrame, key: str, value: str, bucket_width: float = 1.0) -> DataFrame:
    """Per key, the smallest value with at least half of the values at or below it.

    Exact, in two passes of counting: values are first counted in buckets of
    ``bucket_width`` to find the bucket holding the median rank, then only that
    bucket's distinct values are counted to find the value.  No step holds more
    than the distinct buckets of a key, or the distinct values of one bucket.
    """
    v = values.select(key, F.col(value).alias("v")).where(F.col("v").isNotNull())
    v = v.withColumn("b", F.floor(F.col("v") / bucket_width))
    hist = v.groupBy(key, "b").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(key).orderBy("b")
    hist = (hist.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("total", F.sum("c").over(Window.partitionBy(key))))
    target = F.ceil(F.col("total") / 2)
    hit = hist.where((F.col("cum") >= target) & (F.col("cum") - F.col("c") < target)).select(
        key, "b", (target - (F.col("cum") - F.col("c"))).alias("need"))
    inside = v.join(hit, [key, "b"]).groupBy(key, "v", "need").agg(F.count(F.lit(1)).alias("c"))
    w2 = Window.partitionBy(key).orderBy("v")
    inside = inside.withColumn("cum", F.sum("c").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return inside.where((F.col("cum") >= F.col("need")) & (F.col("cum") - F.col("c") < F.col("need"))).select(
        key, F.col("v").alias(value))


def _rows_below(counts: DataFrame) -> DataFrame:
    """Adds ``below``: the rows with a smaller ``value`` in the same group ``g``, for one row per group and value.

    Values are dealt over tasks by range.  A running sum within each task and
    one over the tasks' totals give the whole, so no group is sorted in one task.
    """
    spark, at = counts.sparkSession, run_folder(counts.sparkSession, "ranks")
    counts.repartitionByRange("g", "value").withColumn("part", F.spark_partition_id()).write.parquet(at)
    rows = spark.read.parquet(at)
    earlier = (Window.unboundedPreceding, -1)
    parts = rows.groupBy("g", "part").agg(F.sum("n").alias("rows")).select(
        "g", "part", F.sum("rows").over(Window.partitionBy("g").orderBy("part").rowsBetween(*earlier)).alias("before"))
    within = F.sum("n").over(Window.partitionBy("g", "part").orderBy("value").rowsBetween(*earlier))
    return rows.withColumn("within", within).join(parts, ["g", "part"]).select(
        "g", "value", "n", (F.coalesce("within", F.lit(0)) + F.coalesce("before", F.lit(0))).alias("below"))


def _slice_sums(reviews: DataFrame) -> DataFrame:
    """Sums over the rows of each group ``g``, slice of the polarities and rating: their number ``n``, and ``off`` and
    ``off_squared`` of how far each row's rank by polarity is from the middle rank of its group's rows in the slice.

    Only a slice is sorted in one task, and what leaves it are these few sums.
    """
    whole = F.struct(F.lit(0).alias("level"), F.lit(None).cast("string").alias("city"))
    groups = F.array(whole, F.struct(F.lit(1).alias("level"), F.col("city").alias("city")))
    spark, at = reviews.sparkSession, run_folder(reviews.sparkSession, "ranks")
    (reviews.where("rating is not null and polarity is not null").groupBy("city", "rating", "polarity")
     .agg(F.count(F.lit(1)).alias("n")).write.parquet(at))
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))  # given, so that small ones aren't merged before they are sorted
    sliced = spark.read.parquet(at).repartitionByRange(slices, "polarity").withColumn("slice", F.spark_partition_id())
    by_group = sliced.repartition(slices, "slice").select(F.explode(groups).alias("g"), "slice", "rating", "polarity", "n")

    first, here, last = Window.unboundedPreceding, Window.currentRow, Window.unboundedFollowing
    in_order = Window.partitionBy("slice", "g").orderBy("polarity")

    def rows(start: int, end: int) -> Column:  # equal polarities count as one place in the order
        return F.sum("n").over(in_order.rangeBetween(start, end))

    off = rows(first, here) - (rows(here, here) + rows(first, last)) / 2
    return by_group.withColumn("off", off).groupBy("slice", "g", "rating").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("off")).alias("off"),
        F.sum(F.col("n") * F.col("off") * F.col("off")).alias("off_squared"))


def rank_correlation(reviews: DataFrame) -> DataFrame:
    """How far stars and stored polarity agree by order alone, for the whole lake (level 0) and each city (level 1).

    Equal values share the mean of their ranks.  ``r_rank`` is NULL for a
    single row and where either measure is constant.
    """
    spark, at = reviews.sparkSession, run_folder(reviews.sparkSession, "ranks")
    _slice_sums(reviews).write.parquet(at)
    sums = spark.read.parquet(at)

    def middle_ranks(key: str) -> DataFrame:
        below = _rows_below(sums.groupBy("g", F.col(key).alias("value")).agg(F.sum("n").alias("n")))
        return below.select("g", F.col("value").alias(key), (F.col("below") + (F.col("n") + 1) / 2).alias(f"{key}_rank"))

    totals = sums.groupBy("g").agg(F.sum("n").alias("total"))
    # Ranks are counted from the group's middle.  A row's rank by polarity is its slice's middle rank and what it is off that.
    x, y = (F.col(c) - (F.col("total") + 1) / 2 for c in ("rating_rank", "slice_rank"))
    n, off = F.col("n"), F.col("off")
    found = (sums.join(middle_ranks("rating"), ["g", "rating"]).join(middle_ranks("slice"), ["g", "slice"]).join(totals, "g")
             .groupBy("g.level", "g.city").agg(
        F.sum("n").alias("n"), F.sum(x * (n * y + off)).alias("xy"), F.sum(n * x * x).alias("xx"),
        F.sum(n * y * y + 2 * y * off + F.col("off_squared")).alias("yy")))
    always = spark.range(1).select(F.lit(0).alias("level"))
    return found.join(always, "level", "full").select(
        "level", "city", F.coalesce("n", F.lit(0)).alias("n"),
        F.when((F.col("xx") > 0) & (F.col("yy") > 0), F.col("xy") / F.sqrt(F.col("xx") * F.col("yy"))).alias("r_rank"))
