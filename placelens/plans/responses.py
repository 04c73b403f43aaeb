"""Jobs over landed place-details responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelens.operators import flatten as FL
from placelens.operators import history as H
from placelens.operators.resolve import followed_places
from placelens.operators import messages as M
from placelens.session import run_folder
from placelens.sources.tables import read_table


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_responses")


def read_place_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed place row per successful details response, with its review count."""
    return FL.read_place_responses(_responses(spark, data_dir))


def explode_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review of each successful response, with the place id and name repeated."""
    return FL.explode_reviews(_responses(spark, data_dir)).select(
        "response_id", "review_index", "place_id", "name", "time", "author_name",
        "author_url", "text", "rating")


def flatten_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review records of direct and refresh responses under the direct producer's rules."""
    return FL.flatten_direct(_responses(spark, data_dir))


def flatten_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review records of nearby responses under the nearby producer's rules."""
    return FL.flatten_nearby(_responses(spark, data_dir))


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All producers' review records in one table, each under its own producer's rules."""
    return FL.union_feeds(_responses(spark, data_dir))


def encode_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearby review records as array-wrapped JSON messages."""
    return M.encode_records(flatten_nearby(spark, data_dir), wrap_array=True,
                            keys=("response_id", "review_index"))


def new_reviews_per_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per successful fetch: its distinct reviews and how many no earlier fetch of the place
    had shown."""
    return H.new_reviews_per_fetch(_responses(spark, data_dir))


def review_publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer: new reviews and the hours from writing to landing (exact lower median and
    maximum)."""
    return H.publication_lag(_responses(spark, data_dir))


def place_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowly changing history of each place's name, rating total, rating and categories across
    its responses."""
    return H.attribute_history(_responses(spark, data_dir))


def upsert_place_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the newest successful responses into the catalog and writes the
    result as a new catalog snapshot; returns that snapshot."""
    merged = H.upsert_catalog(read_table(spark, data_dir, "places"), _responses(spark, data_dir))
    target = run_folder(spark, "catalog_snapshots")
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def new_review_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily notice for every chat: the new reviews of the places it added."""
    follows = followed_places(read_table(spark, data_dir, "chat_requests"), read_table(spark, data_dir, "places"))
    return H.news_digest(follows, _responses(spark, data_dir))
