"""Starting the streaming jobs against a live topic or a growing dump folder.

Example, continuous enrichment from Kafka::

    source = TopicSource(format="kafka", options={
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "reviews"})
    queries = enrich(spark, source, lexicon_path, "hdfs:///lake/reviews", interval="30 seconds")

Each job writes under ``out_root`` with one checkpoint per query, so stopping
and starting again with the same ``out_root`` resumes where it stopped.  The
number of state partitions is fixed at a query's first start by
``spark.sql.shuffle.partitions``; size it for the full stream before then.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from placelens.functions.sentiment import load_lexicon
from placelens.operators.registry import current_registry
from placelens.sources.tables import stream_parquet
from placelens.sources.topics import TopicSink, TopicSource, read_topic
from placelens.streaming import jobs as J


def _run(out_root: str, interval: str | None) -> J.StreamRun:
    return J.StreamRun(out_root, available_now=interval is None, interval=interval)


def enrich(spark: SparkSession, source: TopicSource, lexicon_path: str, out_root: str,
           interval: str | None = None, max_per_trigger: int | None = None,
           topic: TopicSink | None = None) -> list[StreamingQuery]:
    """Decode and score the raw topic into the lake, the enriched topic (by
    default a folder under ``out_root``) and the quarantine.  ``interval=None`` processes what is there now and stops."""
    lexicon = load_lexicon(spark.read.parquet(lexicon_path))
    messages = read_topic(spark, source, streaming=True, max_per_trigger=max_per_trigger)
    return J.start_enrich(messages, lexicon, _run(out_root, interval), dedupe=_has_copies(source), topic=topic)


def refresh(spark: SparkSession, responses_path: str, registry_path: str, out_root: str, interval: str | None = None,
            topic: TopicSink | None = None) -> list[StreamingQuery]:
    """Publish the reviews of tracked places from the responses that landed since the last run with this ``out_root``.
    The registry is the write log's state when the run starts."""
    current = current_registry(spark.read.parquet(registry_path))
    return J.start_refresh(stream_parquet(spark, responses_path), current, _run(out_root, interval), topic)


def serve(spark: SparkSession, source: TopicSource, out_root: str, interval: str | None = None,
          max_per_trigger: int | None = None, index_format: str | None = None,
          index_options: dict | None = None) -> list[StreamingQuery]:
    """Turn the enriched topic into search documents, from the earliest offset
    on first start, and send them to a search index if ``index_format`` names its connector.  ``max_per_trigger`` bounds each micro-batch."""
    messages = read_topic(spark, source, streaming=True, starting_offsets="earliest"
                          if source.format == "kafka" else None, max_per_trigger=max_per_trigger)
    return J.start_serve(messages, _run(out_root, interval), _has_copies(source), index_format, index_options)


def _has_copies(source: TopicSource) -> bool:
    # A live Kafka topic holds one record per (partition, offset), and a folder
    # of JSON lines has no such key (every line is its own message); only
    # Parquet dumps can hold exact copies, which cost a state key each.
    return source.format == "parquet"
