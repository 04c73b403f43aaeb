"""Sinks shared by the streaming jobs.

Append-only outputs use Spark's file sinks, whose commit log gives
exactly-once output across restarts.  Running aggregates are emitted in
update mode as a changelog: each micro-batch writes its updated rows to a
folder named after the batch id, which appears once all its files are written.
A batch run again after a failure finds its folder committed and writes
nothing, so no output is repeated or removed; the current value of a key is
its row from the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placelens.operators.ordering import first_by_order
from placelens.sources.topics import TopicSink, publish, write_once


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_files(df: DataFrame, fmt: str, path: str, checkpoint: str, name: str,
                available_now: bool = True, interval: str | None = None, **options: str) -> StreamingQuery:
    """Appends a stream to a folder of ``fmt`` files (parquet, json, text)."""
    w = (df.writeStream.format(fmt).outputMode("append").options(**options).option("path", path)
         .option("checkpointLocation", checkpoint).queryName(name))
    return _trigger(w, available_now, interval).start()


def start_topic(df: DataFrame, sink: TopicSink, checkpoint: str, name: str,
                available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Appends the ``value`` column of a stream to a topic: a text folder, or a
    connector such as ``kafka``, which receives the rest of a stopped batch.

    The files of a folder are compressed: messages repeat their field names and
    often whole reviews, and take many times the space of the table they are from.
    """
    if sink.format == "text":
        return start_files(df, "text", sink.path, checkpoint, name, available_now, interval, compression="gzip")
    noted = replace(sink, path=f"{checkpoint}/sent")  # goes with the checkpoint that numbers the batches
    w = (df.writeStream.outputMode("append").foreachBatch(lambda batch, batch_id: publish(batch, noted, str(batch_id)) and None)
         .option("checkpointLocation", checkpoint).queryName(name))
    return _trigger(w, available_now, interval).start()


def start_changelog(agg: DataFrame, path: str, checkpoint: str, name: str,
                    available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Runs an aggregation in update mode, writing each batch's updated rows to
    ``path/batch=<id>``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{path}/batch={batch_id}", "parquet")

    w = (agg.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).queryName(name))
    return _trigger(w, available_now, interval).start()


@dataclass(frozen=True)
class Output:
    """One sink of a fan-out: ``shape`` turns a micro-batch into its rows.

    Without ``options`` the rows go to a folder of ``format`` files.  With them
    they go through a connector that keeps its own store, such as a search
    index; it should write by document id, as a batch run again is sent again.
    """

    format: str
    shape: Callable[[DataFrame], DataFrame]
    options: dict | None = None


def start_fan_out(df: DataFrame, outputs: dict[str, Output], root: str, checkpoint: str, name: str,
                  available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """One streaming query whose every micro-batch is written to several sinks.

    The batch is read and decoded once and held for the writes; each folder
    sink's rows for a batch go to
    ``root/<sink>/batch=<id>``, skipped when already committed, so a batch run
    again after a failure completes the sinks it missed and repeats none.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink, out in outputs.items():
                if out.options is not None:
                    out.shape(batch).write.mode("append").format(out.format).options(**out.options).save()
                else:
                    write_once(out.shape(batch), f"{root}/{sink}/batch={batch_id}", out.format)
        finally:
            batch.unpersist()

    w = (df.writeStream.outputMode("append").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).queryName(name))
    return _trigger(w, available_now, interval).start()


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current value of every key: its row from the latest batch."""
    log = spark.read.parquet(path)
    return first_by_order(log, list(keys), [("batch", False)], list(values))


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Waits for every query to stop, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
