"""Jobs that fill, check and renew the review lake."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.functions.sentiment import with_sentiment
from placelens.operators import flatten as FL
from placelens.operators import lineage as LN
from placelens.operators import messages as M
from placelens.operators.layout import file_areas, write_by_area
from placelens.plans.text import lexicon
from placelens.session import run_folder, work_root
from placelens.sources.tables import damaged_details, has_files, read_place_details, read_table
from placelens.sources.topics import TopicSink, publish
from placelens.streaming.jobs import ENRICHED_COLUMNS, enriched_payload


def ingest_landed(spark: SparkSession, landed: str, data_dir: str, lake: str | None = None) -> DataFrame:
    """Appends the reviews of landed JSON responses to the lake, and returns them.

    ``landed`` holds one place-details response per line.  Each is flattened
    under its producer's rules and its texts are scored with the lexicon of
    ``data_dir``.  Lines that are no such document go to ``damaged`` beside the
    rows, with their text.  ``lake`` defaults to a folder of its own.
    """
    at = f"{lake or run_folder(spark, 'ingested')}/ingest={uuid.uuid4().hex}"
    rows = with_sentiment(FL.union_feeds(read_place_details(spark, landed)), lexicon(spark, data_dir))
    columns = [c for c in rows.columns if c != "profile"]
    damaged_details(spark, landed).write.parquet(run_folder(spark, "damaged_responses"))
    rows.select(*columns, "profile").write.parquet(at)
    return spark.read.parquet(at)


def lake_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the enrichment: per place, lake rows without a topic record, topic records
    that never reached the lake, and rows appended more than once."""
    return LN.reconcile(read_table(spark, data_dir, "lake_offsets"),
                        M.decode_messages(read_table(spark, data_dir, "review_messages")))


def fill_lake_gaps(spark: SparkSession, data_dir: str, repairs: str | None = None) -> DataFrame:
    """Decodes, scores and appends the topic records that never reached the lake.

    ``repairs`` is the folder of the lake that takes them.  Its rows carry their
    topic coordinates, so data and record of it are committed together, and a
    further run with the same folder appends only what is still missing.
    Without it the run has a folder of its own.
    """
    folder = repairs or run_folder(spark, "lake_repairs")
    appended = [read_table(spark, data_dir, "lake_offsets")]
    if has_files(spark, folder):
        appended.append(spark.read.parquet(folder))
    records = M.decode_messages(read_table(spark, data_dir, "review_messages"))
    rows = with_sentiment(LN.missing_records(records, *appended), lexicon(spark, data_dir))
    at = f"{folder}/repair={uuid.uuid4().hex}"
    rows.select(*ENRICHED_COLUMNS).write.parquet(at)
    return spark.read.parquet(at)


def rescore_lake(spark: SparkSession, data_dir: str, sink: TopicSink | None = None,
                 run_id: str | None = None) -> DataFrame:
    """Scores the whole lake with the current lexicon, as a new snapshot, and
    sends the rows to the enriched topic.  Returns the snapshot.

    To restart a stopped run without sending twice, pass the same ``run_id``.
    """
    lake = read_table(spark, data_dir, "review_lake")
    at = run_folder(spark, "lake_snapshots")
    with_sentiment(lake, lexicon(spark, data_dir)).select(*lake.columns).write.parquet(at)
    rows = spark.read.parquet(at)
    point = F.col("geometry.location")
    records = rows.withColumns({"lat": point["lat"], "lon": point["lon"]})
    publish(enriched_payload(records), sink or TopicSink(f"{work_root(spark)}/topics/enriched"),
            run_id or f"rescore-{uuid.uuid4().hex}")
    return rows


def lake_layout_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrites the lake as a new snapshot in which lookups by area, place or name read few files; returns the
    rows and bounds of each file."""
    target = run_folder(spark, "lake_by_area")
    write_by_area(read_table(spark, data_dir, "review_lake"), target)
    return file_areas(spark.read.parquet(target))
