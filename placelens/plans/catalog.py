"""Jobs over the place catalog: cities, categories, neighbours, resolution."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.functions import places as P
from placelens.functions.wire import FLAG_COLUMNS, flag_word
from placelens.operators import flatten as FL
from placelens.operators import history as H
from placelens.operators import messages as M
from placelens.operators import resolve as R
from placelens.operators import spatial as SP
from placelens.operators.ordering import top_k_by_order
from placelens.operators.summary import place_scoreboard
from placelens.session import run_folder, work_root
from placelens.sources.tables import read_table
from placelens.sources.topics import TopicSink, publish

RADIUS_M = 1500.0
PAGE_SIZE = 20


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places")


def place_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog place: its city under both producer rules, its printed address and primary
    category, to compare how the two producers would label the same place."""
    return _places(spark, data_dir).select(
        "place_id", P.city_from_components("address_components").alias("city_direct"),
        P.city_from_address_html("adr_address").alias("city_nearby"),
        P.format_address("address_components").alias("address"),
        P.primary_type("types").alias("primary_type"))


def filter_place_type(spark: SparkSession, data_dir: str, category: str = "restaurant") -> DataFrame:
    """Catalog places whose categories include ``category`` exactly (restaurants by default)."""
    return _places(spark, data_dir).where(P.has_type("types", category)).select("place_id", "name")


def nearby_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (place, restaurant) pair within 1,500 m, with the great-circle distance; the
    radius join behind the nearby command."""
    return SP.nearby_places(_places(spark, data_dir), RADIUS_M)


def top_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest restaurants within 1,500 m of each place, ranked: one result page per
    anchor."""
    return SP.top_nearby(nearby_places(spark, data_dir), PAGE_SIZE)


def nearby_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant: how many other restaurants lie within 1,500 m and how its catalog rating
    compares with theirs."""
    places = _places(spark, data_dir)
    return SP.competition(places, SP.nearby_places(places, RADIUS_M))


def nearby_place_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhoods: connected components of places linked within 1,500 m, each labelled by
    its least place id."""
    return SP.clusters(_places(spark, data_dir), RADIUS_M)


def resolve_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each add or nearby chat request resolved to one catalog place (or marked as not found),
    with the place's address and coordinates."""
    resolved = R.resolve_requests(read_table(spark, data_dir, "chat_requests"), _places(spark, data_dir))
    return resolved.select("request_id", "query", "place_exists", "place_id", "name", "address", "lat", "lng")


def nearby_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of the nearest restaurants of each resolved ``nearby`` request,
    flattened under the nearby rules from each neighbour's latest response."""
    places = _places(spark, data_dir)
    responses = read_table(spark, data_dir, "place_responses")
    req = (R.resolve_requests(read_table(spark, data_dir, "chat_requests"), places, ("nearby",))
           .where("place_exists").select("request_id", F.col("place_id").alias("anchor_id")))
    anchors = SP.points(places.join(req.select(F.col("anchor_id").alias("place_id")).distinct(), "place_id"))
    page = SP.top_nearby(SP.nearby_places(places, RADIUS_M, anchors=anchors), PAGE_SIZE)
    latest = H.latest_ok_response(responses).select("response_id")
    records = FL.flatten_records(responses.join(latest, "response_id", "left_semi"), "nearby")
    rows = (req.join(page, "anchor_id").join(records, "place_id"))
    return rows.select(
        "request_id", "rank", "review_index", "place_id", "city", "name", "types",
        "user_ratings_total", "lat", "lon", *[flag_word(f).alias(f) for f in FLAG_COLUMNS],
        F.unix_seconds("time").alias("time"), "author_name", "author_url", "text", "rating")


def publish_nearby_reviews(spark: SparkSession, data_dir: str, sink: TopicSink | None = None,
                           run_id: str | None = None) -> DataFrame:
    """Publishes the nearby reviews as array-wrapped messages and returns the rows.

    Every call is a run of its own.  To restart a stopped one without
    publishing twice, pass the same ``run_id`` again.
    """
    run_id = run_id or f"nearby-{uuid.uuid4().hex}"
    at = run_folder(spark, "nearby_reviews")
    nearby_review_rows(spark, data_dir).write.parquet(at)
    rows = spark.read.parquet(at)
    if sink is None:
        sink = TopicSink(f"{work_root(spark)}/topics/reviews")
    typed = rows.withColumns({
        "time": F.timestamp_seconds("time"),
        **{f: F.when(F.col(f) == "True", True).when(F.col(f) == "False", False) for f in FLAG_COLUMNS}})
    publish(M.encode_records(typed, wrap_array=True), sink, run_id)
    return rows


def nearby_sentiment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's mean review polarity (one row per reviewer, as the
    scoreboard counts) against the restaurants within 1,500 m."""
    places = _places(spark, data_dir)
    scores = place_scoreboard(read_table(spark, data_dir, "review_lake"))
    return SP.sentiment_comparison(places, SP.nearby_places(places, RADIUS_M), scores)


def nearby_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Answers every ``nearby`` request with the ``k`` best-rated restaurants within
    1,500 m of the place asked for.

    Each place asked for is answered once, however many requests name it.
    """
    places = _places(spark, data_dir)
    asked = (R.resolve_requests(read_table(spark, data_dir, "chat_requests"), places, ("nearby",))
             .where("place_exists").select("request_id", F.col("place_id").alias("anchor_id")))
    anchors = SP.points(places.join(asked.select(F.col("anchor_id").alias("place_id")).distinct(), "place_id"))
    rated = (place_scoreboard(read_table(spark, data_dir, "review_lake")).where("rating_mean_score is not null")
             .select("place_id", "rating_mean_score", "polarity_mean_score", "reviews_count"))
    pairs = SP.nearby_places(places, RADIUS_M, anchors=anchors).where("anchor_id != place_id").join(rated, "place_id")
    best = top_k_by_order(pairs, ["anchor_id"], [F.desc("rating_mean_score"), F.desc("reviews_count"), F.asc("place_id")], k)
    return asked.join(best, "anchor_id").join(places.select("place_id", "name"), "place_id").select(
        "request_id", F.col("rank").cast("int").alias("rank"), "place_id", "name", "distance_m",
        "rating_mean_score", "polarity_mean_score", "reviews_count")
