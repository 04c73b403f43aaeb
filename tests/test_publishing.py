"""Jobs that publish messages or snapshots: their rows, their messages, and
publishing once per run."""

from __future__ import annotations

import pytest

import json
import os

from pyspark.sql import functions as F

from placelens.operators import messages as M
from placelens.plans import catalog as C
from placelens.plans import lake as LK
from placelens.plans import registry as RP
from placelens.plans import responses as RS
from placelens.sources.tables import read_table
from placelens.sources.topics import TopicSink, publish
from tests import pyref


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_add_tracked_places_matches_python(spark, scale):
    from tests.conftest import data_root
    sf_mid = f"{data_root()}/{scale}"
    log = sorted((tuple(r) for r in read_table(spark, sf_mid, "tracked_places").select("seq", "place", "place_id")
                  .collect()))
    resolved = {r["request_id"]: r for r in C.resolve_places(spark, sf_mid).collect()}
    adds = read_table(spark, sf_mid, "chat_requests").where("command = 'add'").select(
        "request_id", "sent_at").collect()
    state = {}
    for _, place, pid in log:
        state[place] = (pid, "log")
    for r in sorted(adds, key=lambda r: (r["sent_at"], r["request_id"])):
        res = resolved[r["request_id"]]
        if res["place_exists"]:
            state[res["query"]] = (res["place_id"], "chat")
    got = {r["place"]: (r["place_id"], r["source"]) for r in RP.add_tracked_places(spark, sf_mid).collect()}
    assert got == state


def test_refresh_rows_match_python(spark, sf_mid):
    tracked = {(r["place"], r["review_index"]): r for r in RP.tracked_reviews(spark, sf_mid).collect()}
    rows = RP.refresh_tracked_reviews(spark, sf_mid, sink=TopicSink(os.path.join(
        spark.conf.get("spark.checkpoint.dir"), "topic-refresh-test")), run_id="t1").collect()
    assert len(rows) == len(tracked)
    responses = {r["response_id"]: r["result"] for r in read_table(spark, sf_mid, "place_responses").collect()}
    for r in rows:
        t = tracked[(r["place"], r["review_index"])]
        res = responses[t["response_id"]]
        types = res["types"]
        assert r["types"] == ("[" + ", ".join(f"'{x}'" for x in types) + "]" if types else "False")
        total = res["user_ratings_total"]
        assert r["user_ratings_total"] == (str(total) if total else "False")
        assert r["city"] == pyref.city_direct(res["address_components"])
        for f in pyref.FLAGS:
            assert r[f] == ("True" if res[f] else "False")
        rv = res["reviews"][r["review_index"]]
        assert r["text"] == ("None" if rv["text"] is None else rv["text"].replace("\n", ""))
        assert r["time"] == rv["time"] and r["author_name"] == rv["author_name"]


def test_publish_once_per_run(spark, scratch):
    sink = TopicSink(os.path.join(scratch, "topic"))
    # Made-up messages.
    msgs = spark.createDataFrame([('[{"a": 1}]',), ('[{"a": 2}]',)], "value string")
    assert publish(msgs, sink, "r1") is not None
    assert publish(msgs, sink, "r1") is None
    assert publish(msgs, sink, "r2") is not None
    assert spark.read.text(sink.path).count() == 4


def test_published_refresh_messages_decode_back(spark, sf_mid, scratch):
    sink = TopicSink(os.path.join(scratch, "reviews"))
    rows = RP.refresh_tracked_reviews(spark, sf_mid, sink=sink, run_id="h1")
    values = spark.read.text(os.path.join(sink.path, "run=h1"))
    assert values.count() == rows.count()
    msgs = values.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                         F.lit("reviews").alias("topic"), F.lit(0).alias("partition"),
                         F.monotonically_increasing_id().alias("offset"),
                         F.lit(None).cast("timestamp").alias("timestamp"))
    decoded = M.decode_messages(msgs)
    assert decoded.count() == rows.count()
    a = sorted((r["place_id"], r["author_name"], r["time"]) for r in rows.collect())
    b = sorted((r["place_id"], r["author_name"], None if r["time"] is None else int(r["time"].timestamp()))
               for r in decoded.collect())
    assert a == b


def test_nearby_publish_matches_parts(spark, sf_mid, scratch):
    sink = TopicSink(os.path.join(scratch, "nearby"))
    rows = C.publish_nearby_reviews(spark, sf_mid, sink=sink, run_id="n1").collect()
    resolved = [r for r in C.resolve_places(spark, sf_mid).collect() if r["place_exists"]]
    reqs = read_table(spark, sf_mid, "chat_requests").where("command = 'nearby'").select("request_id").collect()
    nearby_ids = {r["request_id"] for r in reqs}
    page = {}
    for r in C.top_nearby(spark, sf_mid).collect():
        page.setdefault(r["anchor_id"], []).append((r["rank"], r["place_id"]))
    latest = {}
    for r in read_table(spark, sf_mid, "place_responses").collect():
        if r["status"] == "OK" and r["result"] is not None:
            k = r["result"]["place_id"]
            if k not in latest or (r["fetched_at"], r["response_id"]) > latest[k][0]:
                latest[k] = ((r["fetched_at"], r["response_id"]), r["result"])
    expected = set()
    for res in resolved:
        if res["request_id"] not in nearby_ids:
            continue
        for rank, pid in page.get(res["place_id"], []):
            if pid in latest:
                for i, rv in enumerate(latest[pid][1]["reviews"] or []):
                    expected.add((res["request_id"], rank, i, pid, rv["author_name"], rv["time"]))
    got = {(r["request_id"], r["rank"], r["review_index"], r["place_id"], r["author_name"], r["time"]) for r in rows}
    assert got == expected
    assert spark.read.text(os.path.join(sink.path, "run=n1")).count() == len(rows)
    for line in spark.read.text(os.path.join(sink.path, "run=n1")).limit(20).collect():
        payload = json.loads(line["value"])
        assert isinstance(payload, list) and len(payload) == 1
        assert payload[0]["serves_beer"] in ("True", "False", "Unknown")


def test_preview_order_columns(spark, sf_mid):
    lake = read_table(spark, sf_mid, "review_lake").select("place_id", "time", "author_name").collect()
    key = sorted(((r[0] is None, r[0] or "", r[1] is None, r[1] or 0, r[2] is None, r[2] or "") for r in lake))[:30]
    got = [(r[0] is None, r[0] or "", r[1] is None, r[1] or 0, r[2] is None, r[2] or "")
           for r in LK.preview_lake(spark, sf_mid).collect()]
    assert got == key


def test_upsert_and_compaction_write_new_snapshots(spark, sf_mid):
    a = RS.upsert_place_catalog(spark, sf_mid)
    b = RS.upsert_place_catalog(spark, sf_mid)
    assert a.inputFiles() and set(a.inputFiles()).isdisjoint(b.inputFiles())
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    snap = LK.lake_distinct_compaction(spark, sf_mid)
    assert snap.count() == snap.distinct().count()


def test_add_places_twice_on_its_own_snapshot(spark, sf_mid):
    from placelens.operators import registry as RG
    from placelens.operators import resolve as R
    log = read_table(spark, sf_mid, "tracked_places")
    resolved = R.resolve_requests(read_table(spark, sf_mid, "chat_requests"),
                                  read_table(spark, sf_mid, "places"), ("add",))
    writes = resolved.where("place_exists").select(
        F.col("query").alias("place"), "place_id", F.col("sent_at").alias("written_at"),
        F.struct(F.unix_micros("sent_at").alias("a"), F.col("request_id").alias("b")).alias("write_order"))
    snap = RG.registry_snapshot(RG.apply_writes(log, writes), log).cache()
    assert snap.select("seq").distinct().count() == snap.count()
    first = {(r["place"], r["place_id"]) for r in snap.collect()}
    again = {(r["place"], r["place_id"]) for r in RG.apply_writes(snap, writes).collect()}
    assert again == first
