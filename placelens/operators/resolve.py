"""Resolving typed place names to catalog places.

A place is a candidate for a query when every distinct query token appears
among the tokens of its name and of its city.  Candidates are ranked by an
exact (case-insensitive, trimmed) name match, then by more ratings, then by
place id.

Matching every query against every place would be a nested loop.  Instead a
query that is a place's name finds the best place of that name.  Another one
meets places on a pair of its tokens: the best place that has a pair is found
once for all queries, and answers those of one or two tokens.  A longer query
looks through the places that have its rarest pair.  Places with one common word
are many in a large catalog, those with a pair of words far fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.places import format_address
from placelens.functions.text import query_text, strip_outer_space, tokens
from placelens.operators.ordering import first_by_order, sort_key


def place_tokens(places: DataFrame) -> DataFrame:
    """Distinct tokens of each place's name and city (third address component)."""
    city = F.when(F.size("address_components") >= 3, F.get("address_components", 2)["short_name"])
    toks = F.array_distinct(F.concat(F.coalesce(tokens("name"), F.array()),
                                     F.coalesce(tokens(city), F.array())))
    return places.select("place_id", "name", "user_ratings_total", toks.alias("ptoks"))


def resolve(queries: DataFrame, places: DataFrame) -> DataFrame:
    """Per distinct ``query``: the best candidate's ``place_id`` (absent when none)."""
    order, first = [("user_ratings_total", False), ("place_id", True)], ["place_id"]
    asked = queries.select("query", F.lower("query").alias("spelt")).distinct()
    names = first_by_order(places.select(F.lower(strip_outer_space("name")).alias("spelt"), "place_id", "user_ratings_total"),
                           ["spelt"], order, first)
    # Outer explodes with a filter on the generated token: a filter on the
    # token arrays themselves would be pushed below and tokenize again.
    q = asked.join(names, "spelt", "left").withColumn("qtoks", F.array_distinct(tokens("query")))
    qp = (q.select("query", "place_id", "qtoks", F.explode_outer(_pairs("qtoks")).alias("pair"))
          .where(F.col("pair").isNotNull()))
    exact = qp.where(F.col("place_id").isNotNull()).select("query", "place_id").distinct()
    posting = place_tokens(places).select("place_id", "user_ratings_total", "ptoks", F.explode(
        F.array_union("ptoks", _pairs("ptoks"))).alias("pair"))
    held = posting.groupBy("pair").agg(F.count(F.lit(1)).alias("df"), F.min(sort_key(order)).alias("best"))
    counted = qp.where(F.col("place_id").isNull()).drop("place_id").join(held.hint("merge"), "pair", "left")
    rare = first_by_order(counted.withColumn("df", F.coalesce("df", F.lit(0))), ["query"], [("df", True), ("pair", True)],
                          ["pair", "df", "qtoks", "best"]).where(F.col("df") > 0)
    short = rare.where(F.size("qtoks") <= 2).select("query", F.col("best.v1").alias("place_id"))
    cand = (rare.where(F.size("qtoks") > 2).select("query", "pair", "qtoks").join(posting.hint("merge"), "pair")
            .where(F.size(F.array_except("qtoks", "ptoks")) == 0))
    return exact.unionByName(short).unionByName(first_by_order(cand, ["query"], order, first))


def _pairs(toks: str) -> Column:
    """Every two of the distinct tokens ``toks`` as one string; a single token as it is."""
    t = F.array_sort(toks)
    two = F.flatten(F.transform(t, lambda a, i: F.transform(
        F.slice(t, i + 2, F.size(t)), lambda b: F.concat_ws(" ", a, b))))
    return F.when(F.size(t) == 1, t).otherwise(two)


def followed_places(requests: DataFrame, places: DataFrame) -> DataFrame:
    """The places each chat has added, with the time of the first request."""
    added = resolve_requests(requests, places, ("add",)).where("place_exists")
    return added.join(requests.select("request_id", "chat_id"), "request_id").groupBy("chat_id", "place_id").agg(
        F.min("sent_at").alias("since"))


def resolve_requests(requests: DataFrame, places: DataFrame, commands=("add", "nearby")) -> DataFrame:
    """Each chat request of the given commands with its resolved place."""
    req = requests.where(F.col("command").isin(*commands)).select(
        "request_id", "command", "sent_at", query_text("text").alias("query"))
    best = resolve(req, places)
    info = places.select(
        "place_id", "name", format_address("address_components").alias("address"),
        F.col("geometry.location.lat").alias("lat"), F.col("geometry.location.lng").alias("lng"))
    return (req.join(best, "query", "left").join(info, "place_id", "left")
            .select("request_id", "command", "sent_at", "query",
                    F.col("place_id").isNotNull().alias("place_exists"),
                    "place_id", "name", "address", "lat", "lng"))
