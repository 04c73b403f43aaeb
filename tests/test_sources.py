"""Sources: landed responses, topic dumps as batch and stream, single-file tables."""

from __future__ import annotations

import os

from placelens.operators import flatten as FL
from placelens.operators.lake import project
from placelens.sources import tables
from placelens.sources.tables import read_place_details, read_table, read_table_stream
from placelens.sources.topics import TopicSource, read_topic


def test_landed_json_responses_flatten_like_the_table(spark, sf_mid, scratch):
    table = read_table(spark, sf_mid, "place_responses")
    landed = os.path.join(scratch, "landed")
    table.select("response_id", "producer", "fetched_at", "status", "result").write.json(landed)
    back = read_place_details(spark, landed)
    for flatten in (FL.flatten_direct, FL.flatten_nearby):
        assert flatten(back).exceptAll(flatten(table)).count() == flatten(table).exceptAll(flatten(back)).count() == 0


def test_topic_dump_as_batch_and_stream(spark, sf_mid):
    path = f"{sf_mid}/review_messages.parquet"
    batch = read_topic(spark, TopicSource(path))
    assert batch.columns == ["key", "value", "topic", "partition", "offset", "timestamp"]
    assert read_topic(spark, TopicSource(path), streaming=True).isStreaming
    assert read_table_stream(spark, sf_mid, "review_lake").isStreaming


def test_long_dumps_come_in_several_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "BATCH_BYTES", 1)
    folder = os.path.join(scratch, "dump")
    spark.range(30).repartition(3).write.parquet(folder)
    query = (tables.stream_parquet(spark, folder).writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 30
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 3


def test_project_ignores_missing_columns(spark, sf_mid):
    lake = read_table(spark, sf_mid, "review_lake")
    out = project(lake, drop=("geometry", "location"))
    assert "geometry" not in out.columns and len(out.columns) == len(lake.columns) - 1
