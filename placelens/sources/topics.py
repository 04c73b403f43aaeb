"""Publishing messages to a topic.

A topic is either a folder of JSON-lines text files (one message per line) or
a topic behind a connector, such as Kafka.  Publishing is safe to repeat.  In a
folder, a run's messages appear whole, and a run that finds them there publishes
nothing again.  A broker may hold part of a stopped run's messages; the next
attempt asks it which ones, and sends the others.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.session import work_root


@dataclass(frozen=True)
class TopicSink:
    """Where messages go: ``format`` is ``text`` (a folder) or a connector such as ``kafka`` with its ``options``.

    With a connector, ``path`` is a shared folder that notes which runs were sent, by default one under the work root.
    """

    path: str
    format: str = "text"
    options: dict = field(default_factory=dict)


def committed(spark, path: str) -> bool:
    """True when ``path`` holds output whose write job committed."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(marker)


def write_once(rows: DataFrame, target: str, fmt: str) -> bool:
    """Writes ``rows`` to the folder ``target`` unless it holds a committed write.  Returns whether it wrote.

    The folder appears in one step, once all its files are written: readers
    see it whole or not at all, and a write that stops half way leaves nothing
    to repeat.  Files of a stopped write that lie in the folder already are set
    aside in a hidden one.
    """
    spark = rows.sparkSession
    if committed(spark, target):
        return False
    parent = target.rstrip("/").rsplit("/", 1)[0]
    own = uuid.uuid4().hex
    rows.write.format(fmt).save(f"{parent}/_staged-{own}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    staged, final = path(f"{parent}/_staged-{own}"), path(target)
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(final):
        fs.rename(final, path(f"{parent}/_stopped-{own}"))
    if not fs.rename(staged, final):
        raise RuntimeError(f"cannot write to {target}")
    return True


#: The header that tells messages of a broker apart.
MESSAGE_ID = "message-id"

# Clocks of producers and of the cluster may differ by so much.
_CLOCK_SLACK_MS = 3_600_000


def _sent_since(spark, sink: TopicSink, since_ms: int) -> DataFrame:
    """Ids of the messages that a topic behind a connector has received since then."""
    options = dict(sink.options)
    if sink.format == "kafka":
        options |= {"subscribe": options["topic"], "includeHeaders": "true", "startingTimestamp": str(since_ms - _CLOCK_SLACK_MS),
                    "startingOffsetsByTimestampStrategy": "latest"}
    received = spark.read.format(sink.format).options(**options).load()
    return received.select(F.explode("headers").alias("h")).where(F.col("h.key") == MESSAGE_ID).select(
        F.col("h.value").cast("string").alias("id"))


def _send_once(values: DataFrame, sink: TopicSink, run_id: str) -> str | None:
    """Sends a run's messages through a connector, each once over all attempts.

    The first attempt writes the messages down with an id each, so that a later one has the same.  A task that Spark
    itself runs again may repeat some of its messages; these have equal ids, by which readers can drop them.
    """
    spark = values.sparkSession
    root = sink.path.rstrip("/") or f"{work_root(spark)}/sent/{sink.options.get('topic', sink.format)}"
    done, noted = f"{root}/run={run_id}/sent", f"{root}/run={run_id}/messages"
    if committed(spark, done):
        return None
    first = write_once(values.select("value", F.expr("uuid()").alias("id")), noted, "parquet")
    messages = spark.read.parquet(noted)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(noted).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not first:
        since = fs.getFileStatus(path(f"{noted}/_SUCCESS")).getModificationTime()
        messages = messages.join(_sent_since(spark, sink, since), "id", "left_anti")
    header = F.struct(F.lit(MESSAGE_ID).alias("key"), F.col("id").cast("binary").alias("value"))
    messages.select("value", F.array(header).alias("headers")).write.format(sink.format).options(**sink.options).mode("append").save()
    write_once(spark.range(0), done, "parquet")
    if first:
        fs.delete(path(noted), True)
    return done


def publish(messages: DataFrame, sink: TopicSink, run_id: str) -> str | None:
    """Publishes the ``value`` column of ``messages`` once for ``run_id``.

    Returns the folder that holds the messages or, behind a connector, notes
    that they were sent; None when the run had already published.  A stopped
    run must have ended before it is started again.
    """
    values = messages.select("value")
    if sink.format != "text":
        return _send_once(values, sink, run_id)
    target = f"{sink.path.rstrip('/')}/run={run_id}"
    return target if write_once(values, target, "text") else None


MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")


@dataclass(frozen=True)
class TopicSource:
    """Where messages come from.

    ``format`` is ``parquet`` (a dump with key, value, topic, partition, offset
    and timestamp columns, as a folder or a single file), ``text`` (a folder of
    JSON lines as ``publish`` writes them, one message per line; ``options``
    may name the ``topic``) or ``kafka`` (a live topic; ``options`` carry
    ``kafka.bootstrap.servers`` and ``subscribe``).
    """

    path: str = ""
    format: str = "parquet"
    options: dict = field(default_factory=dict)


def read_topic(spark, source: TopicSource, streaming: bool = False,
               starting_offsets: str | None = None, max_per_trigger: int | None = None):
    """Messages of a topic as (key, value, topic, partition, offset, timestamp).

    For Kafka, ``starting_offsets`` (``earliest`` or ``latest``) applies on a
    query's first start only; later starts resume from the checkpoint.
    ``max_per_trigger`` bounds each micro-batch (offsets for Kafka, files for
    a dump folder).  The Kafka format needs Spark's Kafka connector on the
    classpath.
    """
    if source.format == "kafka":
        reader = (spark.readStream if streaming else spark.read).format("kafka").options(**source.options)
        if starting_offsets:
            reader = reader.option("startingOffsets", starting_offsets)
        if streaming and max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load().select(*[F.col(c) for c in MESSAGE_COLUMNS])
    if source.format == "text":
        reader = spark.readStream if streaming else spark.read
        if streaming and max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        lines = reader.format("text").option("recursiveFileLookup", "true").load(source.path)
        # A line has no partition or offset; its arrival time is its file's.
        return lines.select(
            F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
            F.lit(source.options.get("topic", "reviews")).alias("topic"),
            F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
            F.col("_metadata.file_modification_time").alias("timestamp"))
    if not streaming:
        return spark.read.parquet(source.path).select(*MESSAGE_COLUMNS)
    from placelens.sources.tables import stream_parquet
    return stream_parquet(spark, source.path, max_per_trigger).select(*MESSAGE_COLUMNS)
