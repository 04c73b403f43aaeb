"""Publishing through a connector, the refresh by landing responses, aspects of reviews and the lake's layout."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from placelens.operators.layout import along_curve, write_by_area
from placelens.operators.text_analysis import ASPECTS
from placelens.plans import text as TX
from placelens.plans import upkeep as UP
from placelens.sources.tables import read_table
from placelens.sources.topics import TopicSink, publish
from placelens.streaming import run as R
from placelens.streaming.sinks import await_all
from tests import pyref
from tests.compare import assert_same_rows
from tests.conftest import data_root


def test_a_stopped_publish_sends_the_rest(spark, scratch):
    """A folder of Parquet files stands in for the broker.  The messages are made up."""
    topic, notes = os.path.join(scratch, "broker"), os.path.join(scratch, "notes")
    messages = spark.createDataFrame([(f'[{{"a": {i % 7}}}]',) for i in range(20)], "value string")
    sink = TopicSink(notes, "parquet", {"path": topic})
    assert publish(messages, sink, "earlier") is not None
    # This run notes its messages, and stops because its connector is missing.
    with pytest.raises(Exception, match="no-such-connector"):
        publish(messages, TopicSink(notes, "no-such-connector"), "r")
    noted = spark.read.parquet(f"{notes}/run=r/messages")
    header = F.struct(F.lit("message-id").alias("key"), F.col("id").cast("binary").alias("value"))
    noted.limit(8).select("value", F.array(header).alias("headers")).write.mode("append").parquet(topic)
    assert publish(messages, sink, "r") is not None
    assert publish(messages, sink, "r") is None
    sent = spark.read.parquet(topic)
    assert sorted(r["value"] for r in sent.collect()) == sorted(2 * [r["value"] for r in messages.collect()])
    assert sent.select(F.col("headers")[0]["value"]).distinct().count() == 40


@pytest.mark.parametrize("connector", [False, True])
def test_refresh_publishes_each_landing_response_once(spark, sf_mid, scratch, connector):
    responses = read_table(spark, sf_mid, "place_responses")
    registry = f"{sf_mid}/tracked_places.parquet"
    landing, out, live = (os.path.join(scratch, n) for n in ("landing", "out", "live"))
    topic = TopicSink("", "parquet", {"path": live}) if connector else None
    counts = []
    for part in range(2):
        responses.where(F.col("response_id") % 2 == part).write.mode("append").parquet(landing)
        for _ in range(2):  # the second run finds nothing new
            await_all(R.refresh(spark, landing, registry, out, topic=topic))
            counts.append((spark.read.parquet(live) if connector else spark.read.text(f"{out}/review_topic")).count())
    names = defaultdict(list)
    for place, place_id in {r["place"]: r["place_id"] for r in read_table(spark, sf_mid, "tracked_places").orderBy("seq").collect()}.items():
        names[place_id].append(place)
    want = [(r["response_id"], place, i, review["author_name"], review["time"])
            for r in responses.collect() if r["status"] == "OK" and r["result"] is not None
            for place in names[r["result"]["place_id"]] for i, review in enumerate(r["result"]["reviews"] or [])]
    got = spark.read.parquet(f"{out}/reviews").select("response_id", "place", "review_index", "author_name", "time")
    assert_same_rows([tuple(r) for r in got.collect()], want)
    assert 0 < counts[0] == counts[1] < counts[2] == counts[3] == len(want)


def test_messages_of_a_place_with_many_names_take_little_space(spark, sf_small, scratch):
    """One place under 200 made-up names: the topic holds each of its reviews 200 times."""
    landing, registry, out = (os.path.join(scratch, n) for n in ("landing", "registry", "out"))
    responses = read_table(spark, sf_small, "place_responses").where("status = 'OK' and size(result.reviews) > 0").limit(1)
    responses.write.parquet(landing)
    place_id = responses.first()["result"]["place_id"]
    spark.range(200).select(F.col("id").alias("seq"), F.concat(F.lit("name "), "id").alias("place"),
                            F.lit(place_id).alias("place_id")).write.parquet(registry)
    await_all(R.refresh(spark, landing, registry, out))
    messages = [r["value"] for r in spark.read.text(f"{out}/review_topic").collect()]
    assert len(messages) == spark.read.parquet(f"{out}/reviews").count() >= 200
    taken = sum(f.stat().st_size for f in os.scandir(f"{out}/review_topic") if f.is_file())
    assert taken < sum(map(len, messages)) / 5


def test_reviews_are_printed_once_for_all_names_of_a_place(spark, sf_small, scratch, capsys):
    """Three made-up names of one place, one of them NULL, and one name without a place."""
    landing, registry, out = (os.path.join(scratch, n) for n in ("landing", "registry", "out"))
    response = read_table(spark, sf_small, "place_responses").where("status = 'OK' and size(result.reviews) > 0").limit(1)
    response.write.parquet(landing)
    landed = spark.read.parquet(landing).first()
    place_id, reviews = landed["result"]["place_id"], landed["result"]["reviews"]
    spark.createDataFrame([(1, "a", place_id), (2, "b", place_id), (3, None, place_id), (4, "c", None)],
                          "seq long, place string, place_id string").write.parquet(registry)
    queries = R.refresh(spark, landing, registry, out)
    await_all(queries)
    got = spark.read.parquet(f"{out}/reviews").select("response_id", "place", "place_id", "review_index", "author_name")
    assert_same_rows([tuple(r) for r in got.collect()], [
        (landed["response_id"], place, place_id, i, r["author_name"]) for place in ("a", "b", None) for i, r in enumerate(reviews)])
    queries[0].explain()
    plan = capsys.readouterr().out
    # A plan lists later steps first: names are dealt out after the reviews.
    assert -1 < plan.find("Generate inline(place") < plan.find("Generate posexplode(")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_aspects_match_python(spark, scale):
    data = f"{data_root()}/{scale}"
    lexicon = pyref.merged_lexicon([tuple(r) for r in read_table(spark, data, "sentiment_lexicon").select(
        "word", "polarity", "subjectivity", "intensity").collect()])
    found = defaultdict(list)
    for place, _, _, text in {tuple(r) for r in read_table(spark, data, "review_lake").where("text is not null").select(
            "place_id", "author_name", "time", "text").collect()}:
        said = defaultdict(list)
        for sentence in re.findall(r"[^.!?]+", text):
            polarity, _, hits = pyref.score(sentence, lexicon)
            for aspect in set(ASPECTS) & set(pyref.tokens(sentence)) if hits else ():
                said[aspect].append(polarity)
        for aspect, polarities in said.items():
            found[place, aspect].append(polarities)
    want = [(*key, len(v), sum(map(len, v)), sum(map(sum, v)) / sum(map(len, v))) for key, v in found.items()]
    assert_same_rows([tuple(r) for r in TX.aspect_sentiment(spark, data).collect()], want)


def test_curve_interleaves_bits(spark):
    rows = spark.createDataFrame([(-90.0, -180.0), (90.0, 180.0), (90.0, -180.0), (-90.0, 180.0), (None, 1.0), (float("nan"), 1.0)], "a double, b double")
    ones = sum(1 << 2 * i for i in range(31))
    assert [r[0] for r in rows.select(along_curve(F.col("a"), F.col("b"))).collect()] == [0, 3 * ones, 2 * ones, ones, None, None]


def test_lake_by_area_keeps_rows_and_skips_files(spark, sf_mid):
    files = UP.lake_layout_by_area(spark, sf_mid).collect()
    lake = read_table(spark, sf_mid, "review_lake")
    total = lake.count()
    assert sum(f["rows"] for f in files) == total and max(f["rows"] for f in files) <= total / 10
    at = lake.select("geometry.location.lat", "geometry.location.lon").dropna().distinct().collect()
    within = sum(f["lat_min"] is not None and f["lat_min"] <= p["lat"] <= f["lat_max"] and f["lon_min"] <= p["lon"] <= f["lon_max"]
                 for p in at for f in files)
    assert within / len(at) <= len(files) / 10


def test_lake_by_area_is_the_same_lake(spark, scratch):
    lake = read_table(spark, f"{data_root()}/odd", "review_lake")
    write_by_area(lake, os.path.join(scratch, "lake"))
    written = spark.read.parquet(os.path.join(scratch, "lake"))
    assert written.columns == lake.columns
    assert written.exceptAll(lake).isEmpty() and lake.exceptAll(written).isEmpty()
