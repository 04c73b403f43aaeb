"""Serving enriched reviews as search documents.

An enriched record can be served only when its coordinates, rating, scores,
categories and rating total are all present; the first missing one is named
as the reason.  Documents keep the first category only and a lat/lon point.
The search-index dump is read back with the index's declared field types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.places import primary_type
from placelens.functions.time import parse_document_time
from placelens.functions.wire import FLAG_COLUMNS
from placelens.operators.ordering import first_by_order

# Checked in this order; the first NULL one is the reject reason.
REQUIRED_FIELDS = ("lat", "lon", "rating", "polarity", "subjectivity", "types", "user_ratings_total")

DOC_COLUMNS = (
    "partition", "offset", "item", "city", "place_id", "name", "primary_type",
    "user_ratings_total", "lat", "lon", *FLAG_COLUMNS, "time", "author_name",
    "author_url", "text", "rating", "polarity", "subjectivity",
)


def reject_reason() -> Column:
    """The first required field that is NULL, in checking order; NULL when all are present."""
    reason = F.lit(None).cast("string")
    for f in reversed(REQUIRED_FIELDS):
        reason = F.when(F.col(f).isNull(), F.lit(f)).otherwise(reason)
    return reason


def with_reject_reason(decoded: DataFrame) -> DataFrame:
    """Adds ``reject_reason`` to decoded enriched records."""
    return decoded.withColumn("reject_reason", reject_reason())


def to_search_docs(decoded: DataFrame) -> DataFrame:
    """Servable records shaped as documents (flat columns)."""
    ok = decoded.where(reject_reason().isNull())
    return ok.withColumn("primary_type", primary_type("types")).select(*DOC_COLUMNS)


def latest_documents(decoded: DataFrame) -> DataFrame:
    """One document per review (place, author and time, NULLs equal): its latest
    record by broker time, then by place in the topic.

    ``decoded`` carries the broker ``timestamp``.  ``doc_id`` is a digest of the
    review's identity alone, so loading an index again overwrites.
    """
    identity = ["place_id", "author_name", "time"]
    docs = decoded.where(reject_reason().isNull()).withColumn("primary_type", primary_type("types"))
    order = [(F.unix_micros("timestamp"), False), ("partition", False), ("offset", False), ("item", False)]
    columns = [c for c in DOC_COLUMNS if c not in ("partition", "offset", "item")]
    last = first_by_order(docs, identity, order, [c for c in columns if c not in identity])
    named = F.to_json(F.struct("place_id", "author_name", F.unix_micros("time").alias("time")))
    return last.select(F.sha2(named, 256).alias("doc_id"), *columns)


def nest_documents(docs: DataFrame, keys=()) -> DataFrame:
    """Documents as the index stores them: every field under ``data``, with the
    point at ``data.geometry.location``; ``keys`` stay outside as provenance."""
    fields = [F.col(c) for c in DOC_COLUMNS if c in docs.columns and c not in (*keys, "lat", "lon")]
    point = F.struct(F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon")).alias("location"))
    return docs.select(*keys, F.struct(*fields, point.alias("geometry")).alias("data"))


_INT = r"^[+-]?([0-9]+)(\.[0-9]*)?$"
_FLOAT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_WS = r"(?U)^\s+|\s+$"


def index_int(s: Column) -> Column:
    """Sign and digits, a fractional part dropped toward zero, outer spaces ignored."""
    t = F.regexp_replace(s, _WS, "")
    whole = F.concat(F.regexp_extract(t, r"^([+-]?)", 1), F.regexp_extract(t, _INT, 1))
    return F.when(t.rlike(_INT), whole.try_cast("int"))


def index_float(s: Column) -> Column:
    """A decimal number (exponent allowed) as a double; NULL otherwise."""
    return F.when(s.rlike(_FLOAT), s.try_cast("double"))


TEXT_FIELDS = ("city", "place_id", "name", "types", *FLAG_COLUMNS, "author_name", "author_url", "text")


def conform_documents(docs: DataFrame) -> DataFrame:
    """Applies the index mapping: text kept as stored, integer, float and date
    fields typed, the point split into lat and lon."""
    d = F.col("data")
    loc = d["geometry"]["location"]
    return docs.select(
        "doc_id", *[d[c].alias(c) for c in ("city", "place_id", "name", "types")],
        index_int(d["user_ratings_total"]).alias("user_ratings_total"),
        index_float(loc["lat"]).alias("lat"), index_float(loc["lon"]).alias("lon"),
        *[d[c].alias(c) for c in FLAG_COLUMNS],
        parse_document_time(d["time"]).alias("time"),
        *[d[c].alias(c) for c in ("author_name", "author_url", "text")],
        index_int(d["rating"]).alias("rating"),
        index_float(d["polarity"]).alias("polarity"), index_float(d["subjectivity"]).alias("subjectivity"),
    )


def docs_by_place(conformed: DataFrame) -> DataFrame:
    """Per place: documents, mean rating and polarity, and time problems."""
    before = F.col("time") < F.timestamp_seconds(F.lit(946684800))
    return conformed.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("docs"), F.avg("rating").alias("rating_mean"),
        F.avg("polarity").alias("polarity_mean"), F.count_if(F.col("time").isNull()).alias("bad_time"),
        F.count_if(before).alias("before_2000"))
