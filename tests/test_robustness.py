"""Damaged messages, odd addresses, repeated publishing and session settings.  All rows are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from placelens.functions.places import city_from_address_html
from placelens.operators import messages as M
from placelens.plans import registry as RP
from placelens.sources.topics import TopicSink, TopicSource, publish, read_topic


def _messages(spark, payloads):
    return spark.createDataFrame([(p, i) for i, p in enumerate(payloads)], "v string, offset long").select(
        F.lit(None).cast("binary").alias("key"), F.col("v").cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"))


def test_damaged_payloads_are_set_aside(spark):
    msgs = _messages(spark, ['{"place_id":"a","time":1700000000000000}', '{"place_id":"b"} trailing', "{'place_id':'c'}",
                             '[{"place_id":"d","time":"1700000000"}]\n'])
    got = {r["place_id"]: r["time"] for r in M.decode_messages(msgs).collect()}
    assert set(got) == {"a", "d"} and got["a"] is None and got["d"] is not None
    assert sorted(r["offset"] for r in M.quarantine(msgs).collect()) == [1, 2]


def test_lines_without_offsets_all_stay(spark, scratch):
    sink = TopicSink(os.path.join(scratch, "lines"))
    publish(spark.createDataFrame([('{"place_id":"a"}',)] * 5, "value string"), sink, "r")
    assert M.decode_messages(read_topic(spark, TopicSource(sink.path, format="text"))).count() == 5


def test_locality_spans(spark):
    pages = {'<span id="x" class="locality">Rome</span>': "Rome", "<span class='locality'\n>Pa&amp;ris</span>": "Pa&ris",
             '<span class="locality"><span class="a">Old</span> Town</span>, x</span>': "Old Town",
             '<span class="my locality">No</span>': "Unknown", '<span class="locality"><b>Bonn</b></span>': "Bonn"}
    rows = spark.createDataFrame([(k,) for k in pages], "h string")
    assert {r["h"]: r["c"] for r in rows.select("h", city_from_address_html("h").alias("c")).collect()} == pages


def test_every_refresh_publishes(spark, sf_small, scratch):
    sink = TopicSink(os.path.join(scratch, "refresh"))
    n = RP.refresh_tracked_reviews(spark, sf_small, sink).count()
    RP.refresh_tracked_reviews(spark, sf_small, sink)
    assert spark.read.option("recursiveFileLookup", "true").text(sink.path).count() == 2 * n > 0
