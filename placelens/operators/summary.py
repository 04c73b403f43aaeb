"""Place summaries: the mean rating, mean polarity and review count of places.

The lake holds one row per *sighting* of a review, so summaries count each
reviewer once.  Which of a reviewer's rows counts is fixed by an order, so the
answer repeats from run to run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.text import query_text
from placelens.operators.ordering import first_by_order

# Names are matched to queries on grams of this many characters.
GRAM = 3


def author_order(with_place: bool = True, with_text: bool = True) -> list:
    """The reviewer's row that counts: newest first, then place id, then higher
    rating, higher polarity, and text; NULLs last in each.  Within one place
    the place id is fixed, so ``with_place=False`` drops it.  The text decides
    only between equal ratings and polarities; where no more than these is
    wanted, ``with_text=False`` drops it."""
    place = [("place_id", True)] if with_place else []
    text = [("text", True)] if with_text else []
    return [(F.unix_micros(F.col("time")), False), *place, ("rating", False), ("polarity", False), *text]


SUMMARY_PAYLOAD = ("rating", "polarity")


def name_contains(reviews: DataFrame, query: str) -> DataFrame:
    """Rows whose ``name`` contains the stripped query as a literal, case-sensitive
    substring.  No wildcards; the empty query matches every name; NULL names
    never match."""
    return reviews.where(F.col("name").contains(query.strip()))


def dedup_by_author(reviews: DataFrame, payload=("place_id", "time", "rating", "polarity", "text")) -> DataFrame:
    """One row per ``author_name`` across everything in ``reviews``; NULL authors
    form one group."""
    return first_by_order(reviews, ["author_name"], author_order(), payload)


def summary_measures() -> list[Column]:
    """Mean rating, mean polarity and the count of rated rows."""
    return [
        F.avg("rating").alias("rating_mean_score"),
        F.avg("polarity").alias("polarity_mean_score"),
        F.count("rating").alias("reviews_count"),
    ]


def place_summary(reviews: DataFrame, query: str) -> DataFrame:
    """Filter by name, then count each reviewer once across all matched places,
    then average.  Always one row; no match gives NULL, NULL, 0."""
    matched = name_contains(reviews, query)
    return dedup_by_author(matched, SUMMARY_PAYLOAD).agg(*summary_measures())


def place_scoreboard(reviews: DataFrame) -> DataFrame:
    """The summary measures of every place at once, each reviewer once per place."""
    return scores(counted_rows(reviews))


def counted_rows(reviews: DataFrame) -> DataFrame:
    """The row of each reviewer that counts for a place.  Also a running aggregation over a stream."""
    return first_by_order(reviews, ["place_id", "author_name"], author_order(False), SUMMARY_PAYLOAD)


def scores(counted: DataFrame) -> DataFrame:
    """Every place's measures over the rows that count."""
    return counted.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("reviewers"), F.count("rating").alias("reviews_count"),
        F.avg("rating").alias("rating_mean_score"), F.avg("polarity").alias("polarity_mean_score"))


def _substrings(s: Column, n: int) -> Column:
    """All substrings of length ``n`` (by character); empty when shorter."""
    count = F.greatest(F.length(s) - n + 1, F.lit(0))
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substring(s, i, n))


def match_queries_to_names(queries: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs (query, name) where ``name`` contains ``query`` as a substring.

    A substring condition alone would be a nested loop over all pairs.  Every
    name that contains the query also contains each of the query's grams (its
    substrings of ``GRAM`` characters, or the whole query when shorter), so a
    query meets names on its rarest gram -- the one held by the fewest names,
    as an inverted index looks up its shortest posting list -- and the
    substring test runs only on those candidates.  The empty query meets every
    name.
    """
    nm = F.col("name")
    grams = F.array_distinct(F.concat(
        F.array(F.lit("")), *[_substrings(nm, n) for n in range(1, GRAM + 1)]))
    posting = names.select("name").where(nm.isNotNull()).distinct().select(
        "name", F.explode(grams).alias("gram"))
    freq = posting.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    q = F.col("query")
    qgrams = F.when(F.length(q) == 0, F.array(F.lit(""))).when(
        F.length(q) < GRAM, F.array(q)).otherwise(F.array_distinct(_substrings(q, GRAM)))
    qg = queries.select("query").distinct().select("query", F.explode(qgrams).alias("gram"))
    counted = qg.join(freq, "gram", "left").withColumn("df", F.coalesce("df", F.lit(0)))
    rarest = first_by_order(counted, ["query"], [("df", True), ("gram", True)], ["gram", "df"])
    return (rarest.where(F.col("df") > 0).join(posting, "gram")
            .where(F.col("name").contains(F.col("query"))).select("query", "name"))


def summary_report(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """The place summary of every review request, with a found flag.

    Each distinct query is answered once.  Lake rows are first reduced to one
    candidate per (name, reviewer), which is the row the per-query
    deduplication would pick among them, so the fan-out from names to queries
    carries reviewers, not sightings.  Texts stay behind: rows that only the
    text puts in order have the same rating and polarity.
    """
    order = author_order(with_text=False)
    req = requests.where(F.col("command") == "review").select(
        "request_id", query_text("text").alias("query"))
    best = first_by_order(reviews.where(F.col("name").isNotNull()), ["name", "author_name"],
                          order, ("place_id", "time", *SUMMARY_PAYLOAD))
    pairs = match_queries_to_names(req, best.select("name"))
    per_query = first_by_order(pairs.join(best, "name"), ["query", "author_name"], order, SUMMARY_PAYLOAD)
    measures = per_query.groupBy("query").agg(*summary_measures())
    out = req.join(measures, "query", "left").select(
        "request_id", "query", "rating_mean_score",
        F.round("polarity_mean_score", 2).alias("polarity_mean_score"),
        F.coalesce("reviews_count", F.lit(0)).alias("reviews_count"))
    found = F.col("rating_mean_score").isNotNull() & F.col("polarity_mean_score").isNotNull()
    return out.withColumn("found", found)
