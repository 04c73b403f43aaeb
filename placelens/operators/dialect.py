"""Review records printed as the direct producer prints them, and its messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions import places as P
from placelens.functions import text as TX
from placelens.functions.wire import FLAG_COLUMNS


def _printed_total(total) -> F.Column:
    return F.when(total.isNull() | (total == 0), F.lit("False")).otherwise(total.cast("string"))


def printed_direct(records: DataFrame) -> DataFrame:
    """Typed review records printed as the direct producer prints them."""
    return records.withColumns({
        "types": _printed_list(F.col("types")), "user_ratings_total": _printed_total(F.col("user_ratings_total")),
        **{f: F.when(F.col(f), F.lit("True")).otherwise(F.lit("False")) for f in FLAG_COLUMNS},
        "time": F.unix_seconds("time")})


def direct_messages(printed: DataFrame) -> DataFrame:
    """One array-wrapped JSON message per printed record."""
    body = F.struct(
        "city", "place_id", "name", "types", "user_ratings_total",
        F.struct(F.struct("lat", "lon").alias("location")).alias("geometry"),
        *FLAG_COLUMNS, "time", "author_name", "author_url", "text", "rating")
    return printed.select(F.to_json(F.array(body)).alias("value"))


def _printed_list(types) -> F.Column:
    return F.when(F.size(types) > 0, F.concat(F.lit("['"), F.array_join(types, "', '"), F.lit("']"))).otherwise(
        F.lit("False"))


def printed_reviews(tracked: DataFrame) -> DataFrame:
    """Reviews of tracked places, with the response that held them, printed as the direct producer prints them."""
    r = F.col("result")
    total = r["user_ratings_total"]
    return tracked.select(
        "response_id", "place", "place_id", "review_index",
        P.city_from_components(r["address_components"]).alias("city"), r["name"].alias("name"),
        _printed_list(r["types"]).alias("types"),
        _printed_total(total).alias("user_ratings_total"),
        r["geometry"]["location"]["lat"].alias("lat"), r["geometry"]["location"]["lng"].alias("lon"),
        *[F.when(r[f], F.lit("True")).otherwise(F.lit("False")).alias(f) for f in FLAG_COLUMNS],
        F.col("epoch_time").alias("time"), "author_name", "author_url",
        F.coalesce(TX.strip_newlines("text"), F.lit("None")).alias("text"), "rating")
