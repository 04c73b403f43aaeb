"""How places and their reviews change across successive details responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.time import utc_date
from placelens.operators.flatten import explode_reviews, successful
from placelens.operators.ordering import first_by_order
from placelens.operators.stats import lower_median


def _sightings(responses: DataFrame) -> DataFrame:
    """Distinct review identities (author, time) per response, with the place and
    fetch time."""
    return (explode_reviews(responses)
            .select("place_id", "response_id", "fetched_at", "producer", "author_name", "time")
            .distinct())


def new_reviews_per_fetch(responses: DataFrame) -> DataFrame:
    """Per successful response: its distinct reviews and how many of them no
    earlier response of the same place held.

    A review is new in the response where it is first sighted, so one
    aggregation finds each review's first response (by fetch time, then id) and
    a count per response follows; no response is compared with all earlier ones.
    """
    seen = _sightings(responses)
    first = (seen.groupBy("place_id", "author_name", "time")
             .agg(F.min(F.struct("fetched_at", "response_id")).alias("first"))
             .groupBy(F.col("first.response_id").alias("response_id"))
             .agg(F.count(F.lit(1)).alias("new_reviews")))
    per_response = seen.groupBy("response_id").agg(F.count(F.lit(1)).alias("reviews"))
    ok = successful(responses).select(
        "response_id", F.col("result.place_id").alias("place_id"), "fetched_at")
    return (ok.join(per_response, "response_id", "left").join(first, "response_id", "left")
            .select("response_id", "place_id", "fetched_at",
                    F.coalesce("reviews", F.lit(0)).alias("reviews"),
                    F.coalesce("new_reviews", F.lit(0)).alias("new_reviews")))


def first_sightings(responses: DataFrame) -> DataFrame:
    """Each review at its first sighting: the producer, fetch time and review time."""
    seen = _sightings(responses)
    return seen.groupBy("place_id", "author_name", "time").agg(
        F.min(F.struct("fetched_at", "response_id", "producer")).alias("first")).select(
        "place_id", "author_name", "time",
        F.col("first.fetched_at").alias("fetched_at"), F.col("first.producer").alias("producer"))


def news_digest(follows: DataFrame, responses: DataFrame) -> DataFrame:
    """Per chat, place and day: the reviews first seen that day and written since the chat began to follow the place.

    ``follows`` has chat_id, place_id and since, one row per chat and place.  A review counts once, as its first
    sighting rates it.

    Joining followers with reviews would make the product of both for a popular place.  Instead a follower meets each
    day's latest review, which tells whether the day has news for them.  Running totals over the day's reviews, from
    the latest back to the start of following, then give the numbers.
    """
    first = first_by_order(explode_reviews(responses), ["place_id", "author_name", "time"],
                           [("fetched_at", True), ("response_id", True), ("review_index", True)], ["fetched_at", "rating"])
    seen = first.where(F.col("time").isNotNull()).select(
        "place_id", utc_date("fetched_at").alias("day"), F.col("time").alias("at"), "rating")
    days = seen.groupBy("place_id", "day").agg(F.max("at").alias("latest"))
    since = F.unix_seconds("since")
    readers = follows.join(days, "place_id").where(F.col("latest") > since).select(
        "place_id", "day", since.alias("at"), "chat_id", F.lit(True).alias("reader"))
    # A review written in the very second that the following began is no news: readers come before it.
    later = Window.partitionBy("place_id", "day").orderBy(F.desc("at"), F.desc("reader")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    both = readers.unionByName(seen.withColumn("reader", F.lit(False)), allowMissingColumns=True)
    return (both.withColumns({"reviews": F.count_if(~F.col("reader")).over(later), "rating_mean": F.avg("rating").over(later)})
            .where("reader").select("chat_id", "place_id", "day", "reviews", "rating_mean"))


def publication_lag(responses: DataFrame) -> DataFrame:
    """Per producer: new reviews, and the lower median and maximum of the hours
    from writing a review to landing it."""
    first = first_sightings(responses)
    lag = ((F.unix_micros("fetched_at") - F.col("time") * 1_000_000) / 3_600_000_000.0)
    lags = first.select("producer", lag.alias("lag_hours"))
    stats = lags.groupBy("producer").agg(
        F.count(F.lit(1)).alias("new_reviews"), F.max("lag_hours").alias("max_lag_hours"))
    median = lower_median(lags, "producer", "lag_hours", bucket_width=1.0).withColumnRenamed(
        "lag_hours", "median_lag_hours")
    return stats.join(median, "producer", "left").select(
        "producer", "new_reviews", "median_lag_hours", "max_lag_hours")


ATTRIBUTES = ("name", "user_ratings_total", "rating", "types")


def attribute_history(responses: DataFrame) -> DataFrame:
    """Versions of each place's attributes across its successful responses.

    A version starts at a place's first response and wherever the attributes
    differ from the response before (arrays by value, NULL equal to NULL).
    One window per place orders its responses; a place's response count grows
    with how often it is fetched, not with the size of the table.
    """
    r = F.col("result")
    ok = successful(responses).select(
        r["place_id"].alias("place_id"), "fetched_at", "response_id",
        *[r[a].alias(a) for a in ATTRIBUTES])
    w = Window.partitionBy("place_id").orderBy("fetched_at", "response_id")
    changed = F.lit(False)
    for a in ATTRIBUTES:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(w))
    starts = F.when(F.row_number().over(w) == 1, F.lit(True)).otherwise(changed)
    marked = ok.withColumn("starts", starts)
    versioned = marked.withColumn(
        "version", F.sum(F.col("starts").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = versioned.groupBy("place_id", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("responses"),
        F.min(F.struct("fetched_at", "response_id", *ATTRIBUTES)).alias("first"))
    nxt = F.lead("valid_from").over(Window.partitionBy("place_id").orderBy("version"))
    return versions.select(
        "place_id", F.col("version").cast("int").alias("version"), "valid_from",
        nxt.alias("valid_to"), *[F.col(f"first.{a}").alias(a) for a in ATTRIBUTES], "responses")


def latest_ok_response(responses: DataFrame, columns=()) -> DataFrame:
    """Per ``result.place_id``: the latest successful response (greatest
    ``fetched_at``, then ``response_id``) and the chosen ``columns``."""
    ok = successful(responses).withColumn("place_id", F.col("result.place_id"))
    order = [(F.unix_micros("fetched_at"), False), ("response_id", False)]
    return first_by_order(ok, ["place_id"], order, ["response_id", "fetched_at", *columns])


def upsert_catalog(places: DataFrame, responses: DataFrame) -> DataFrame:
    """The catalog with each place's values replaced by its latest successful
    response, when it has one; places seen only in responses are added."""
    latest = latest_ok_response(responses, ["result"]).select(
        "place_id", F.col("result.name").alias("name"),
        F.col("result.user_ratings_total").alias("user_ratings_total"),
        F.col("result.rating").alias("rating"),
        F.col("result.geometry.location.lat").alias("lat"),
        F.col("result.geometry.location.lng").alias("lng"),
        F.lit("response").alias("source"), F.col("fetched_at").alias("updated_at"))
    base = places.select(
        "place_id", "name", "user_ratings_total", "rating",
        F.col("geometry.location.lat").alias("lat"), F.col("geometry.location.lng").alias("lng"),
        F.lit("catalog").alias("source"), F.lit(None).cast("timestamp").alias("updated_at"))
    kept = base.join(latest.select("place_id"), "place_id", "left_anti")
    return latest.unionByName(kept)
