"""Jobs over the registry of tracked places."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.functions.time import seconds_to_timestamp
from placelens.operators import registry as RG
from placelens.operators import resolve as R
from placelens.operators.dialect import direct_messages, printed_reviews
from placelens.operators.summary import place_scoreboard
from placelens.session import run_folder, work_root
from placelens.sources.tables import read_table
from placelens.sources.topics import TopicSink, publish


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.current_registry(read_table(spark, data_dir, "tracked_places"))


def current_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current registry: the last write for each exact typed name in the write log."""
    return _current(spark, data_dir).select("place", "place_id", "seq")


def list_tracked_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list of tracked names shown to chat users: every current name, sorted, in one
    string."""
    return RG.list_places(_current(spark, data_dir))


def shared_place_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place ids tracked under more than one current name, with those names."""
    return RG.shared_place_ids(_current(spark, data_dir))


def registry_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current names whose place is missing from the catalog or was never fetched successfully."""
    return RG.orphans(_current(spark, data_dir), read_table(spark, data_dir, "places"),
                      read_table(spark, data_dir, "place_responses"))


def refresh_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked place id: fetches, successful fetches, and the latest status and times."""
    return RG.refresh_health(_current(spark, data_dir), read_table(spark, data_dir, "place_responses"))


def registry_at_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each successful fetch, the typed names that tracked its place at that moment, or NULL if
    none did: why the fetch was made."""
    return RG.names_at_fetch(read_table(spark, data_dir, "tracked_places"), read_table(spark, data_dir, "place_responses"))


def _tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.tracked_reviews(_current(spark, data_dir), read_table(spark, data_dir, "place_responses"))


def tracked_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of each current name's place, from its latest successful details response."""
    return _tracked(spark, data_dir).select(
        "place", "place_id", "response_id", "review_index", "author_name",
        seconds_to_timestamp(F.col("epoch_time")).alias("time"), "rating", "text")


def refresh_tracked_reviews(spark: SparkSession, data_dir: str, sink: TopicSink | None = None,
                            run_id: str | None = None) -> DataFrame:
    """One refresh pass: republishes the current reviews of every tracked place
    in the direct dialect and returns the rows.

    Every call is a run of its own.  To restart a stopped one without
    publishing twice, pass the same ``run_id`` again.
    """
    run_id = run_id or f"refresh-{uuid.uuid4().hex}"
    at = run_folder(spark, "refreshed_reviews")
    printed_reviews(_tracked(spark, data_dir)).drop("response_id").write.parquet(at)
    rows = spark.read.parquet(at)
    if sink is None:
        sink = TopicSink(f"{work_root(spark)}/topics/reviews")
    publish(direct_messages(rows), sink, run_id)
    return rows


def resolved_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ``add`` request with its place, resolved once and kept for all steps of a run."""
    at = run_folder(spark, "resolved_places")
    R.resolve_requests(read_table(spark, data_dir, "chat_requests"),
                       read_table(spark, data_dir, "places"), ("add",)).write.parquet(at)
    return spark.read.parquet(at)


def add_tracked_places(spark: SparkSession, data_dir: str, resolved: DataFrame | None = None) -> DataFrame:
    """Resolves each ``add`` request, applies the resolved ones after the log,
    writes the new registry as a new snapshot, and returns it.

    The snapshot holds seq, place, place_id, written_at and source, so it can
    be read back as the write log of the next run; applying the same requests
    to it again changes no name's place id.  A run that has its ``resolved_adds``
    already passes them.
    """
    log = read_table(spark, data_dir, "tracked_places")
    resolved = resolved_adds(spark, data_dir) if resolved is None else resolved
    writes = resolved.where("place_exists").select(
        F.col("query").alias("place"), "place_id", F.col("sent_at").alias("written_at"),
        F.struct(F.unix_micros("sent_at").alias("a"), F.col("request_id").alias("b")).alias("write_order"))
    snapshot = RG.registry_snapshot(RG.apply_writes(log, writes), log)
    target = run_folder(spark, "registry_snapshots")
    snapshot.write.mode("errorifexists").parquet(target)
    # Requests that found no place, for another try.
    resolved.where("not place_exists").write.parquet(run_folder(spark, "unresolved_places"))
    return spark.read.parquet(target).select("place", "place_id", "source")


def tracked_place_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current registry name with its place's scoreboard: reviewers, rated
    reviews, mean rating and mean polarity, each reviewer counted once; names
    whose place has no lake rows get 0 and NULLs."""
    board = place_scoreboard(read_table(spark, data_dir, "review_lake"))
    return _current(spark, data_dir).join(board, "place_id", "left").select(
        "place", "place_id", F.coalesce("reviewers", F.lit(0)).alias("reviewers"),
        F.coalesce("reviews_count", F.lit(0)).alias("reviews_count"),
        "rating_mean_score", "polarity_mean_score")
