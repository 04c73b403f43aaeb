"""Comparing what reached the review lake with what the review topic holds.

A lake row's origin is its coordinate: the topic partition and offset of its
message, and its position (``item``) in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COORDINATE = ("partition", "offset", "item")


def reconcile(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Per place: lake rows and topic records, and those without a counterpart.

    ``offsets`` has one row per lake row, ``records`` one per decoded topic
    record, both with their coordinate and ``place_id``.  Each side counts under
    its own place; a coordinate with a NULL has no counterpart.  Both sides go
    through one shuffle by coordinate, so neither is joined with the other.
    """
    def side(df: DataFrame, lake: int, topic: int) -> DataFrame:
        return df.select("place_id", *COORDINATE, F.lit(lake).alias("lake"), F.lit(topic).alias("topic"))

    found = side(offsets, 1, 0).unionByName(side(records, 0, 1)).groupBy("place_id", *COORDINATE).agg(
        F.sum("lake").alias("lake"), F.sum("topic").alias("topic"))
    there = Window.partitionBy(*COORDINATE)
    known = F.col("partition").isNotNull() & F.col("offset").isNotNull() & F.col("item").isNotNull()
    matched = found.withColumns({
        "in_lake": known & (F.sum("lake").over(there) > 0),
        "in_topic": known & (F.sum("topic").over(there) > 0)})
    return matched.groupBy("place_id").agg(
        F.sum("lake").alias("lake_rows"),
        F.sum(F.greatest(F.col("lake") - 1, F.lit(0))).alias("extra_copies"),
        F.sum(F.when(F.col("in_topic"), 0).otherwise(F.col("lake"))).alias("lake_only"),
        F.sum("topic").alias("records"),
        F.sum(F.when(F.col("in_lake"), 0).otherwise(F.col("topic"))).alias("topic_only"))


def missing_records(records: DataFrame, *appended: DataFrame) -> DataFrame:
    """The records whose coordinate is in none of ``appended``."""
    for rows in appended:
        records = records.join(rows.select(*COORDINATE), list(COORDINATE), "left_anti")
    return records
