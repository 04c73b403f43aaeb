"""Flattening landed place-details responses into review records.

A response is one nested document per place holding up to five reviews.  Two
producer profiles turn it into flat records under different rules:

* ``direct`` (on-demand and hourly refresh): city is the third address
  component; absent amenity flags are false; NULL text prints as ``None``.
* ``nearby``: city comes from the ``locality`` span of the address HTML;
  absent flags stay unknown (NULL); NULL or blank text becomes ``NA``.

Both delete line feeds from the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.time import seconds_to_timestamp
from placelens.functions import places as P
from placelens.functions import text as TX
from placelens.functions.wire import FLAG_COLUMNS

DIRECT_PRODUCERS = ("direct", "refresh")
NEARBY_PRODUCERS = ("nearby",)

RECORD_COLUMNS = (
    "city", "place_id", "name", "types", "user_ratings_total", "lat", "lon",
    *FLAG_COLUMNS, "time", "author_name", "author_url", "text", "rating",
)


def successful(responses: DataFrame) -> DataFrame:
    """Responses with status OK and a result."""
    return responses.where((F.col("status") == "OK") & F.col("result").isNotNull())


def read_place_responses(responses: DataFrame) -> DataFrame:
    """One typed place row per successful response."""
    r = F.col("result")
    reviews = r["reviews"]
    return successful(responses).select(
        "response_id", "fetched_at", "producer",
        r["place_id"].alias("place_id"), r["name"].alias("name"),
        r["geometry"]["location"]["lat"].alias("lat"), r["geometry"]["location"]["lng"].alias("lng"),
        r["user_ratings_total"].alias("user_ratings_total"),
        F.when(reviews.isNull(), F.lit(0)).otherwise(F.size(reviews)).alias("n_reviews"),
    )


def explode_reviews(responses: DataFrame, keep_result: bool = False) -> DataFrame:
    """One row per review of each successful response, ``review_index`` from 0.

    With ``keep_result`` the whole ``result`` struct rides along for flattening.
    """
    ok = successful(responses)
    extra = ["result"] if keep_result else []
    exploded = ok.select(
        "response_id", "producer", "fetched_at", *extra,
        F.col("result.place_id").alias("place_id"), F.col("result.name").alias("name"),
        F.posexplode(F.col("result.reviews")).alias("review_index", "review"),
    )
    return exploded.select(
        "response_id", "producer", "fetched_at", *extra,
        F.col("review_index").cast("int").alias("review_index"), "place_id", "name",
        F.col("review.time").alias("time"), F.col("review.author_name").alias("author_name"),
        F.col("review.author_url").alias("author_url"), F.col("review.text").alias("text"),
        F.col("review.rating").alias("rating"),
    )


def _record(profile: str) -> list:
    r = F.col("result")
    if profile == "direct":
        city = P.city_from_components(r["address_components"])
        flags = [F.coalesce(r[f], F.lit(False)).alias(f) for f in FLAG_COLUMNS]
        text = F.coalesce(TX.strip_newlines("text"), F.lit("None"))
    else:
        city = P.city_from_address_html(r["adr_address"])
        flags = [r[f].alias(f) for f in FLAG_COLUMNS]
        text = F.when(TX.is_blank("text"), F.lit("NA")).otherwise(TX.strip_newlines("text"))
    loc = r["geometry"]["location"]
    return [
        city.alias("city"), F.col("place_id"), F.col("name"),
        r["types"].alias("types"), r["user_ratings_total"].alias("user_ratings_total"),
        loc["lat"].alias("lat"), loc["lng"].alias("lon"), *flags,
        seconds_to_timestamp(F.col("time")).alias("time"),
        F.col("author_name"), F.col("author_url"), text.alias("text"), F.col("rating"),
    ]


def flatten(responses: DataFrame, profile: str, producers=None) -> DataFrame:
    """Review records of successful responses under one profile's rules.

    ``producers`` limits the responses; by default those of the profile.
    """
    if producers is None:
        producers = DIRECT_PRODUCERS if profile == "direct" else NEARBY_PRODUCERS
    return flatten_records(responses.where(F.col("producer").isin(*producers)), profile)


def flatten_records(responses: DataFrame, profile: str) -> DataFrame:
    """Review records of every successful response given, under ``profile``."""
    exploded = explode_reviews(responses, keep_result=True)
    return exploded.select("response_id", "review_index", *_record(profile))


def flatten_direct(responses: DataFrame) -> DataFrame:
    """Records of direct and refresh responses under the direct rules."""
    return flatten(responses, "direct")


def flatten_nearby(responses: DataFrame) -> DataFrame:
    """Records of nearby responses under the nearby rules."""
    return flatten(responses, "nearby")


def union_feeds(responses: DataFrame) -> DataFrame:
    """All producers' records, each under its own rules, as one table."""
    return (flatten_direct(responses).withColumn("profile", F.lit("direct"))
            .unionByName(flatten_nearby(responses).withColumn("profile", F.lit("nearby"))))
