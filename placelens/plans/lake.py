"""Jobs over the review lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.functions.time import utc_date
from placelens.operators import lake as L
from placelens.operators import stats as S
from placelens.operators import summary as SM
from placelens.session import run_folder
from placelens.sources.tables import read_table

# The flagship's example query and the city used by the city filter.
DEFAULT_QUERY = "Olive Tree"
DEFAULT_CITY = "Esterhaven"


def _lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_lake")


def place_summary(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Mean rating, mean polarity and review count of places whose name contains
    ``query``, each reviewer counted once across the matched places."""
    return SM.place_summary(_lake(spark, data_dir), query)


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place summary for every ``review`` chat request."""
    return SM.summary_report(read_table(spark, data_dir, "chat_requests"), _lake(spark, data_dir))


def unanswered_requests_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: review requests, those not found, and their share."""
    report = summary_report(spark, data_dir)
    sent = read_table(spark, data_dir, "chat_requests").select("request_id", "sent_at")
    daily = report.join(sent, "request_id").groupBy(utc_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("found")).alias("not_found"))
    return daily.select("day", "requests", "not_found", (F.col("not_found") / F.col("requests")).alias("share"))


def place_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship's measures for every place at once, each reviewer counted once per place."""
    return SM.place_scoreboard(_lake(spark, data_dir)).select(
        "place_id", "reviewers", "reviews_count", "rating_mean_score", "polarity_mean_score")


def dedup_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review per author across the whole lake, chosen by a fixed order so the choice
    repeats from run to run."""
    return SM.dedup_by_author(_lake(spark, data_dir)).select(
        "author_name", "place_id", "time", "rating", "polarity", "text")


def filter_name_contains(spark: SparkSession, data_dir: str, query: str = " Olive Tree ") -> DataFrame:
    """Lake rows whose place name contains the stripped query, as the flagship sees them before
    counting each reviewer once."""
    return SM.name_contains(_lake(spark, data_dir), query).select(
        "place_id", "name", "author_name", "time", "rating", "polarity")


def filter_city(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Lake rows of one city, compared exactly."""
    return L.filter_city(_lake(spark, data_dir), city).select(
        "place_id", "name", "author_name", "time", "rating")


def newest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest distinct reviews of each place, ranked."""
    return L.newest_reviews(_lake(spark, data_dir), 5)


def preview_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 30 lake rows by place, time and author, for a quick look at the data."""
    return L.preview(_lake(spark, data_dir).select(
        "place_id", "time", "author_name", "name", "rating", "text"), 30)


def lake_review_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place: how many lake rows, distinct reviews and exact copies the append-only lake
    holds."""
    return L.review_repeats(_lake(spark, data_dir))


def lake_distinct_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes each distinct lake row once as a new snapshot and returns it."""
    target = run_folder(spark, "lake_snapshots")
    compact_lake(_lake(spark, data_dir), target)
    return spark.read.parquet(target)


def compact_lake(lake: DataFrame, target: str) -> None:
    """Writes the distinct rows of ``lake`` to the new folder ``target``.

    The snapshot goes to a folder of its own, never over the one being read;
    the file commit makes it appear whole or not at all.  Rows are sorted by
    place and time inside each file, so Parquet row-group statistics let later
    per-place or time-range reads skip most of the snapshot; the distinct step
    stays hash-partitioned on whole rows, which spreads a hot place's rows over
    many tasks (range partitioning by place would put them in one).
    """
    lake.distinct().sortWithinPartitions("place_id", "time").write.mode("errorifexists").parquet(target)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place: the distribution of star ratings over distinct reviews."""
    return L.rating_histogram(_lake(spark, data_dir))


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place and UTC month of review time: distinct reviews, mean rating and mean stored
    polarity."""
    return L.monthly_sentiment_trend(_lake(spark, data_dir))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: places and distinct reviews written, the time span, and the mean rating."""
    return L.author_activity(_lake(spark, data_dir))


def city_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews and mean rating by city and primary category, with city subtotals and a
    grand total."""
    return L.city_type_rollup(_lake(spark, data_dir))


def amenity_rating_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating by amenity flag and value, to see whether serving beer, brunch or wine goes
    with better ratings."""
    return L.amenity_rating_effect(_lake(spark, data_dir))


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% Bernoulli sample of lake rows, the same probability in every place, for quick
    exploration."""
    return L.stratified_sample(_lake(spark, data_dir)).select(
        "place_id", "author_name", "time", "rating", "text")


def rating_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: how strongly star ratings follow the stored polarity and subjectivity of the
    text."""
    return S.rating_sentiment_correlation(_lake(spark, data_dir))


def rating_sentiment_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether reviews with more stars are also the more positive ones, by order alone: for the whole
    lake and each city."""
    return S.rank_correlation(_lake(spark, data_dir))


def rating_on_sentiment_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: the least-squares line predicting rating from stored polarity, with its r
    squared."""
    return S.least_squares(_lake(spark, data_dir))


def approx_polarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: approximate median and 90th percentile of stored polarity, with the exact row
    count."""
    return S.approx_quantiles(_lake(spark, data_dir))


def approx_reviewers_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place: a HyperLogLog estimate of distinct reviewers, cheap enough for the whole
    lake."""
    return S.approx_distinct(_lake(spark, data_dir), "place_id", "author_name", "reviewers_estimate")


def place_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each place's mean rating, to flag places
    whose reviews are getting worse."""
    return L.rating_drift(_lake(spark, data_dir))
