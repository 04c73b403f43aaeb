"""Streaming jobs run over a whole topic dump.

Each job streams its topic table with ``availableNow`` (everything present,
then stop), writes to a fresh folder under the work root, and returns the
final result read back from its sinks.  ``placelens.streaming.jobs`` has the
same queries for continuous runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators.overdue import overdue
from placelens.operators.registry import current_registry
from placelens.operators.summary import SUMMARY_PAYLOAD, scores
from placelens.plans.text import lexicon
from placelens.session import run_folder
from placelens.sources.tables import read_table, read_table_stream
from placelens.streaming import jobs as J
from placelens.streaming.sinks import await_all, read_changelog


def _run(spark: SparkSession, name: str) -> J.StreamRun:
    return J.StreamRun(run_folder(spark, name))


def enrich_review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the raw topic through decoding and scoring into the lake, the enriched topic and
    the quarantine; returns the lake rows written."""
    run = _run(spark, "enrich_review_stream")
    src = read_table_stream(spark, data_dir, "review_messages")
    await_all(J.start_enrich(src, lexicon(spark, data_dir), run))
    return spark.read.parquet(run.out("lake")).select(*J.ENRICHED_COLUMNS)


def refresh_as_responses_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the landed responses and publishes the reviews of tracked places in the direct dialect; returns the
    rows published."""
    run = _run(spark, "refresh_as_responses_land")
    await_all(J.start_refresh(read_table_stream(spark, data_dir, "place_responses"),
                              current_registry(read_table(spark, data_dir, "tracked_places")), run))
    return spark.read.parquet(run.out("reviews"))


def serve_enriched_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the enriched topic into search documents, with rejects and malformed messages
    kept aside; returns the documents written."""
    run = _run(spark, "serve_enriched_stream")
    await_all(J.start_serve(read_table_stream(spark, data_dir, "enriched_messages"), run))
    return J.read_documents(spark, run.out("documents"))


def stream_place_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A running per-place summary of the raw topic: records, distinct authors, mean rating and
    mean scored polarity."""
    run = _run(spark, "stream_place_summary")
    totals, authors = J.place_summary_updates(read_table_stream(spark, data_dir, "review_messages"),
                                              lexicon(spark, data_dir))
    await_all([run.changelog(totals, "totals"), run.files(authors, "parquet", "authors")])
    cur = read_changelog(spark, run.out("totals"), ["place_id"],
                         ["records", "rating_sum", "rating_n", "polarity_sum", "polarity_n"])
    n_auth = spark.read.parquet(run.out("authors")).groupBy("place_id").agg(F.count(F.lit(1)).alias("authors"))
    return cur.join(n_auth, "place_id", "left").select(
        "place_id", "records", F.coalesce("authors", F.lit(0)).alias("authors"),
        F.when(F.col("rating_n") > 0, F.col("rating_sum") / F.col("rating_n")).alias("rating_mean"),
        F.when(F.col("polarity_n") > 0, F.col("polarity_sum") / F.col("polarity_n")).alias("polarity_mean"))


def stream_unique_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming de-duplication of republished reviews: each review once, with its first
    sighting, sightings and first rating."""
    run = _run(spark, "stream_unique_reviews")
    await_all([run.changelog(J.unique_review_updates(read_table_stream(spark, data_dir, "review_messages")),
                             "reviews")])
    cur = read_changelog(spark, run.out("reviews"), ["place_id", "author_name", "time"],
                         ["first_seen", "sightings", "first"])
    return cur.select("place_id", "author_name", "time", "first_seen", "sightings",
                      F.col("first.rating").alias("rating"))


def stream_arrivals_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly arrival counts on the raw topic: messages, decoded records and malformed
    messages."""
    run = _run(spark, "stream_arrivals_hourly")
    await_all([run.changelog(J.arrivals_updates(read_table_stream(spark, data_dir, "review_messages")),
                             "hours")])
    cur = read_changelog(spark, run.out("hours"), ["window"], ["messages", "records", "malformed"])
    return cur.select(F.col("window.start").alias("window_start"), "messages", "records", "malformed")


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of enriched records that cannot be served, by reason, plus malformed
    messages."""
    run = _run(spark, "stream_reject_counts")
    await_all([run.changelog(J.reject_count_updates(read_table_stream(spark, data_dir, "enriched_messages")),
                             "reasons")])
    return read_changelog(spark, run.out("reasons"), ["reason"], ["records"])


def approx_distinct_reviews_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming estimate of distinct reviews per place, keeping a fixed-size sketch per place
    instead of every review."""
    run = _run(spark, "approx_distinct_reviews_stream")
    await_all([run.changelog(J.distinct_review_estimates(read_table_stream(spark, data_dir, "review_messages")),
                             "estimates")])
    return read_changelog(spark, run.out("estimates"), ["place_id"], ["reviews_estimate"])


def live_place_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """A running scoreboard of places over the raw topic: a reviewer's newer review replaces the
    older one, as in the scoreboard of the lake."""
    run = _run(spark, "live_place_scoreboard")
    await_all([run.changelog(J.counted_row_updates(read_table_stream(spark, data_dir, "review_messages"),
                                                   lexicon(spark, data_dir)), "counted")])
    return scores(read_changelog(spark, run.out("counted"), ["place_id", "author_name"], SUMMARY_PAYLOAD))


def overdue_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review records whose enriched record came more than a day later, or never."""
    run = _run(spark, "overdue_enrichment")
    await_all([J.start_sightings(read_table_stream(spark, data_dir, table), run, table)
               for table in ("review_messages", "enriched_messages")])
    return overdue_records(spark, run)


def overdue_records(spark: SparkSession, run: J.StreamRun) -> DataFrame:
    """The same from the sightings that ``run`` has noted so far."""
    raw = spark.read.parquet(run.out("review_messages")).dropDuplicates(["partition", "offset", "item"])
    late = overdue(raw, spark.read.parquet(run.out("enriched_messages")), J.SIGHTING_KEY)
    return late.select("partition", "offset", "item", "place_id", F.col("timestamp").alias("sent_at"), "status", "delay_hours")
