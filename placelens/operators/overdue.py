"""Records whose answer came late or never.

An answer is the earliest record with the same key at or after the question's
time.  Both sides are cut into hours: within an hour a window finds it, and one
row an hour tells of later ones, so a key with very many records isn't one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000


def overdue(asked: DataFrame, answers: DataFrame, keys: Sequence[str], hours: float = 24.0) -> DataFrame:
    """The rows of ``asked`` without an answer within ``hours``, with ``status`` and ``delay_hours``.

    ``status`` is ``late`` if an answer came afterwards, else ``missing``.
    Both tables have ``keys``, NULL equal to NULL, and ``timestamp``.
    """
    at = F.unix_micros("timestamp")
    row = F.struct(*(c for c in asked.columns if c not in keys))
    key = F.struct(*keys).alias("key")
    told = answers.select(key, at.alias("at")).distinct().select(
        "key", "at", F.lit(None).cast(asked.select(row).schema[0].dataType).alias("row"), F.col("at").alias("answer"))
    events = asked.select(key, at.alias("at"), row.alias("row"), F.lit(None).cast("long").alias("answer")).unionByName(told)
    events = events.withColumn("hour", F.floor(F.col("at") / _HOUR))
    # From the last event back, so that each row sees the answers from its own time on.
    soon = F.min("answer").over(Window.partitionBy("key", "hour").orderBy(F.desc("at")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow))
    later = F.min("first").over(Window.partitionBy("key").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1))
    hourly = events.groupBy("key", "hour").agg(F.min("answer").alias("first")).select("key", "hour", later.alias("later"))
    found = events.withColumn("soon", soon).where(F.col("row").isNotNull()).join(hourly, ["key", "hour"])
    delay = (F.least("soon", "later") - F.col("at")) / _HOUR
    return (found.withColumn("delay_hours", delay).where(F.col("delay_hours").isNull() | (F.col("delay_hours") > hours))
            .select("key.*", "row.*", F.when(F.col("delay_hours").isNull(), "missing").otherwise("late").alias("status"), "delay_hours"))
