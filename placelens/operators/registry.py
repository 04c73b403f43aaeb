"""The registry of tracked places.

The registry is a write log of (place as typed, place id, seq).  The current
registry keeps the last write of each exact typed name; two names may share a
place id.  Plain Parquet has no in-place merge, so a new registry is always
written as a new snapshot folder, never over the one being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.operators.flatten import successful
from placelens.operators.history import latest_ok_response
from placelens.operators.ordering import first_by_order


def current_registry(log: DataFrame) -> DataFrame:
    """Last write (greatest ``seq``) per exact typed name."""
    return first_by_order(log, ["place"], [("seq", False)], ["place_id", "seq"])


def list_places(current: DataFrame, sep: str = " | ") -> DataFrame:
    """Every current name, sorted by code point, joined into one string.

    The answer is a single string of all names by definition; the registry
    holds the names people typed, so it stays small.
    """
    return current.agg(
        F.array_join(F.sort_array(F.collect_list("place")), sep).alias("places"),
        F.count(F.lit(1)).alias("n_names"))


def shared_place_ids(current: DataFrame) -> DataFrame:
    """Place ids held by two or more current names, with the names sorted."""
    grouped = current.groupBy("place_id").agg(
        F.sort_array(F.collect_list("place")).alias("names"), F.count(F.lit(1)).alias("n_names"))
    return grouped.where(F.col("n_names") >= 2)


def orphans(current: DataFrame, places: DataFrame, responses: DataFrame) -> DataFrame:
    """Current names whose id is missing from the catalog or was never fetched
    successfully."""
    cat = places.select("place_id").distinct().withColumn("in_catalog", F.lit(True))
    ok = (successful(responses).select(F.col("result.place_id").alias("place_id")).distinct()
          .withColumn("has_ok_response", F.lit(True)))
    flagged = (current.join(cat, "place_id", "left").join(ok, "place_id", "left")
               .select("place", "place_id",
                       F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
                       F.coalesce("has_ok_response", F.lit(False)).alias("has_ok_response")))
    return flagged.where(~F.col("in_catalog") | ~F.col("has_ok_response"))


def refresh_health(current: DataFrame, responses: DataFrame) -> DataFrame:
    """Per tracked id: responses, successful ones, the latest status and times."""
    ids = current.select("place_id").distinct()
    owned = responses.where(F.col("result").isNotNull()).select(
        F.col("result.place_id").alias("place_id"), "fetched_at", "response_id", "status")
    stats = owned.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("status") == "OK").alias("ok_responses"),
        F.max(F.struct("fetched_at", "response_id", "status")).alias("last"),
        F.max(F.when(F.col("status") == "OK", F.col("fetched_at"))).alias("last_ok_at"))
    return ids.join(stats, "place_id", "left").select(
        "place_id", F.coalesce("responses", F.lit(0)).alias("responses"),
        F.coalesce("ok_responses", F.lit(0)).alias("ok_responses"),
        F.col("last.fetched_at").alias("last_fetched_at"), F.col("last.status").alias("last_status"),
        "last_ok_at")


def tracked_reviews(current: DataFrame, responses: DataFrame) -> DataFrame:
    """Reviews of each current name's place from its latest successful response;
    an id under two names gives its reviews twice.  Carries the response's
    ``result`` for flattening."""
    return reviews_by_name(current, latest_ok_response(responses, ["result"]))


def reviews_by_name(current: DataFrame, results: DataFrame) -> DataFrame:
    """Reviews in each given response, once for each current name of its place.  ``results`` has response_id,
    place_id and result, as a table or a stream."""
    joined = results.join(current.select("place", "place_id"), "place_id")
    exploded = joined.select(
        "place", "place_id", "response_id", "result",
        F.posexplode("result.reviews").alias("review_index", "review"))
    return exploded.select(
        "place", "place_id", "response_id", F.col("review_index").cast("int").alias("review_index"),
        "result", F.col("review.author_name").alias("author_name"),
        F.col("review.time").alias("epoch_time"), F.col("review.author_url").alias("author_url"),
        F.col("review.text").alias("text"), F.col("review.rating").alias("rating"))


def apply_writes(log: DataFrame, writes: DataFrame) -> DataFrame:
    """The registry after ``writes`` are applied after every row of ``log``.

    ``log`` has (seq, place, place_id[, written_at]); ``writes`` has (place,
    place_id, write_order[, written_at]) where ``write_order`` orders the new
    writes.  Each name keeps its last write; ``source`` tells whether it came
    from the log or from the new writes.  Ordering is a per-name aggregation,
    so no global numbering of writes is needed.  Returns place, place_id,
    source, the log's ``seq`` (NULL for new writes), ``written_at`` and the
    winning ``write_order``.
    """
    def when_of(df: DataFrame):
        return F.col("written_at") if "written_at" in df.columns else F.lit(None).cast("timestamp")

    old = log.select("place", "place_id", F.lit(0).alias("phase"),
                     F.struct(F.col("seq").cast("long").alias("a"), F.lit(None).cast("long").alias("b")).alias("o"),
                     F.lit("log").alias("source"), when_of(log).alias("written_at"))
    new = writes.select("place", "place_id", F.lit(1).alias("phase"), F.col("write_order").alias("o"),
                        F.lit("chat").alias("source"), when_of(writes).alias("written_at"))
    both = old.unionByName(new)
    last = both.groupBy("place").agg(
        F.max(F.struct("phase", "o", "place_id", "source", "written_at")).alias("w"))
    return last.select(
        "place", F.col("w.place_id").alias("place_id"), F.col("w.source").alias("source"),
        F.when(F.col("w.phase") == 0, F.col("w.o.a")).alias("seq"),
        F.col("w.written_at").alias("written_at"), F.col("w.o").alias("write_order"))


def registry_snapshot(applied: DataFrame, log: DataFrame) -> DataFrame:
    """Registry rows ready to serve as the next write log: log-sourced names
    keep their ``seq``; new writes get fresh numbers after the log's largest,
    in write order.

    Fresh numbers come from a distributed sort and
    ``monotonically_increasing_id``: unique and increasing in sort order, not
    contiguous, and never gathered into one task.
    """
    top = log.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("top")).first()["top"]
    kept = applied.where(F.col("seq").isNotNull())
    fresh = (applied.where(F.col("seq").isNull()).orderBy("write_order")
             .withColumn("seq", F.lit(top + 1) + F.monotonically_increasing_id()))
    return kept.unionByName(fresh).select("seq", "place", "place_id", "written_at", "source")


#: Writes of one name are compared in blocks of so many, the most that one task sorts.
WRITE_BLOCK = 1 << 20
_DAY = 86_400_000_000


def tracking_spans(log: DataFrame) -> DataFrame:
    """When each write decided its name's place: from ``written_at`` until before ``until`` (NULL: still does).

    A write with a greater ``seq`` takes over as soon as it is written, so a
    span ends with the earliest of these.  Writes that never decided have none.
    """
    blocked = log.withColumn("block", F.expr(f"seq div {WRITE_BLOCK}"))
    earliest = blocked.groupBy("place", "block").agg(F.min("written_at").alias("earliest"))

    before = (Window.unboundedPreceding, -1)
    later = F.min("earliest").over(Window.partitionBy("place").orderBy(F.desc("block")).rowsBetween(*before))
    within = F.min("written_at").over(Window.partitionBy("place", "block").orderBy(F.desc("seq")).rowsBetween(*before))
    return (blocked.withColumn("in_block", within)
            .join(earliest.select("place", "block", later.alias("in_later")), ["place", "block"])
            .select("place", "place_id", "written_at", F.least("in_block", "in_later").alias("until"))
            .where(F.col("until").isNull() | (F.col("until") > F.col("written_at"))))


def names_at_fetch(log: DataFrame, responses: DataFrame) -> DataFrame:
    """Per successful response: the names that tracked its place when it was fetched, or a row without one.

    Short spans meet only fetches of the same days, so a name that is written
    over and over doesn't meet every fetch of its places.  A name has few long
    spans, at most one for each day.
    """
    fetches = successful(responses).select("response_id", "fetched_at", F.col("result.place_id").alias("place_id"))
    spans = tracking_spans(log)
    begin, end = F.unix_micros("written_at"), F.unix_micros("until")
    short = F.coalesce(end - begin <= _DAY, F.lit(False))
    held = (F.col("fetched_at") >= F.col("written_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    days = F.sequence(F.floor(begin / _DAY), F.floor(end / _DAY))
    by_day = spans.where(short).withColumn("day", F.explode(days))
    names = (fetches.withColumn("day", F.floor(F.unix_micros("fetched_at") / _DAY)).join(by_day, ["place_id", "day"]).where(held)
             .select("response_id", "place", "written_at")
             .unionByName(fetches.join(spans.where(~short), "place_id").where(held).select("response_id", "place", "written_at")))
    return fetches.join(names, "response_id", "left").select("response_id", "place", "fetched_at", "place_id", "written_at")
