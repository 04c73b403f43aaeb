"""The whole way of an added place: registered, then its reviews and those around it published."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.functions.wire import FLAG_COLUMNS
from placelens.operators import flatten as FL
from placelens.operators import history as H
from placelens.operators import messages as M
from placelens.operators import spatial as SP
from placelens.operators.dialect import direct_messages, printed_direct
from placelens.plans.catalog import PAGE_SIZE, RADIUS_M
from placelens.plans.registry import add_tracked_places, resolved_adds
from placelens.plans.text import lexicon
from placelens.session import run_folder, work_root
from placelens.sources.tables import read_table
from placelens.sources.topics import TopicSink, TopicSource, publish, read_topic
from placelens.streaming import jobs as J
from placelens.streaming.sinks import await_all


def _rows(spark: SparkSession, data_dir: str, resolved: DataFrame) -> DataFrame:
    places = read_table(spark, data_dir, "places")
    asked = resolved.where("place_exists").select("request_id", F.col("place_id").alias("anchor_id"))
    anchors = SP.points(places.join(asked.select(F.col("anchor_id").alias("place_id")).distinct(), "place_id"))
    page = SP.top_nearby(SP.nearby_places(places, RADIUS_M, anchors=anchors), PAGE_SIZE)
    latest = H.latest_ok_response(read_table(spark, data_dir, "place_responses"), ["status", "producer", "result"])
    own = asked.select("request_id", F.lit(0).alias("rank"), F.col("anchor_id").alias("place_id"))
    around = asked.join(page, "anchor_id").select("request_id", "rank", "place_id")
    feeds = [ids.join(FL.flatten_records(latest, profile), "place_id").withColumn("profile", F.lit(profile))
             for ids, profile in ((own, "direct"), (around, "nearby"))]
    return feeds[0].unionByName(feeds[1]).select(
        "request_id", "rank", "review_index", "profile", "city", "place_id", "name", "types", "user_ratings_total",
        "lat", "lon", *FLAG_COLUMNS, "time", "author_name", "author_url", "text", "rating")


def onboard_added_places(spark: SparkSession, data_dir: str, sink: TopicSink | None = None,
                         run_id: str | None = None) -> DataFrame:
    """For every add request: registers the place, then publishes its own reviews
    (rank 0) and those of the 20 nearest restaurants within 1,500 m.

    Messages have the dialect of their profile.  Returns the published rows.  To
    restart a stopped run without publishing twice, pass the same ``run_id``.
    """
    resolved = resolved_adds(spark, data_dir)
    add_tracked_places(spark, data_dir, resolved)
    at = run_folder(spark, "onboarded_reviews")
    _rows(spark, data_dir, resolved).write.parquet(at)
    rows = spark.read.parquet(at)
    messages = direct_messages(printed_direct(rows.where("profile = 'direct'"))).unionByName(
        M.encode_records(rows.where("profile = 'nearby'")))
    publish(messages, sink or TopicSink(f"{work_root(spark)}/topics/reviews"), run_id or f"onboard-{uuid.uuid4().hex}")
    return rows


def index_added_places(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Add requests in, search documents out: onboards the places, scores their reviews into the lake and the enriched
    topic, and serves these as documents, which are returned.

    Everything lies under ``out_root``.  A stopped run started again with the same folder goes on where it stopped.
    """
    root = out_root or run_folder(spark, "index_added_places")
    raw = f"{root}/raw_topic"
    onboard_added_places(spark, data_dir, TopicSink(raw), "added")
    stages = [J.StreamRun(f"{root}/{stage}") for stage in ("enriched", "served")]
    await_all(J.start_enrich(read_topic(spark, TopicSource(raw, "text"), streaming=True), lexicon(spark, data_dir), stages[0], dedupe=False))
    enriched = TopicSource(stages[0].out("enriched_topic"), "text")
    await_all(J.start_serve(read_topic(spark, enriched, streaming=True), stages[1], dedupe=False))
    return J.read_documents(spark, stages[1].out("documents")).drop("partition", "offset", "item")
