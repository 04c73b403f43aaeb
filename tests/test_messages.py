"""Topic messages: decoding rules, quarantine, the encode/decode round trip and
the topic-hygiene report."""

from __future__ import annotations

import datetime as dt

import pytest

from placelens.operators import messages as M
from placelens.plans import responses as RS
from placelens.plans import topics as TP
from placelens.sources.tables import read_table
from tests import pyref
from tests.compare import assert_same_rows

MSG_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
T0 = dt.datetime(2023, 1, 1)


def _messages(spark, values):
    rows = [(None, v, "reviews", 0, i, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MSG_SCHEMA)


def test_payload_shapes(spark):
    # Made-up payloads, some deliberately broken (truncated JSON, invalid bytes).
    one = b'{"place_id": "a", "rating": 4}'
    values = [b"[" + one + b"]", one, b"\xef\xbb\xbf[" + one + b"]", b"[" + one + b"," + one + b"]", b"[]",
              b"{bad", b"\xff\xfe", None, b"[1, 2]", b"null", b'[{"place_id":\n "b"}]']
    df = _messages(spark, values)
    counts = {}
    for r in M.decode_messages(df).collect():
        counts[r["offset"]] = counts.get(r["offset"], 0) + 1
    assert counts == {0: 1, 1: 1, 2: 1, 3: 2, 10: 1}
    reasons = {r["offset"]: r["reason"] for r in M.quarantine(df).collect()}
    assert reasons == {5: "invalid_json", 6: "invalid_utf8", 7: "empty", 8: "invalid_json", 9: "invalid_json"}


ONE = b'{"place_id": "a"}'


@pytest.mark.parametrize("value", [
    ONE + ONE, ONE + b"," + ONE, ONE + b" x}", ONE + b"]", ONE + b"],[" + ONE, b"[" + ONE + b"] []", b"[" + ONE + b"],[" + ONE + b"]",
    b"[" + ONE + b"]]", b"", b"true", b'[[{"place_id": "a"}]]', b'[{"place_id": "a"}, null]', b"[" + ONE])
def test_more_or_less_than_one_value_is_set_aside(spark, value):
    """Made-up payloads that begin or end like a message but aren't one."""
    df = _messages(spark, [value, ONE])
    assert [r["offset"] for r in M.decode_messages(df).collect()] == [1]
    assert [(r["offset"], r["value"]) for r in M.quarantine(df).collect()] == [(0, value)]


def test_values_are_not_mistaken_for_their_text(spark):
    fields = ("serves_beer", "time", "user_ratings_total", "rating")
    cases = {b'"true"': (None,) * 4, b"true": (True, None, None, None), b'"False"': (False, None, None, None),
             b"-5": (None, dt.datetime(1969, 12, 31, 23, 59, 55), -5, -5), b'"-5"': (None,) * 4,
             b'"7"': (None, dt.datetime(1970, 1, 1, 0, 0, 7), 7, None), b"7.0": (None,) * 4, b"[7]": (None,) * 4,
             b"99999999999999999999": (None,) * 4, b"null": (None,) * 4}
    values = [b"{" + b",".join(b'"%s": %s' % (f.encode(), v) for f in fields) + b"}" for v in cases]
    got = {r["offset"]: tuple(r[f] for f in fields) for r in M.decode_messages(_messages(spark, values)).collect()}
    assert got == dict(enumerate(cases.values()))


def test_field_typing(spark):
    # Made-up records exercising both producer dialects.
    values = [
        b'[{"types": "[\'bar\', \'food\']", "user_ratings_total": "47", "serves_beer": "True",'
        b' "serves_wine": "Unknown", "time": "1679590800", "rating": 4,'
        b' "geometry": {"location": {"lat": "32.5", "lon": 34.25}}}]',
        b'[{"types": ["cafe"], "user_ratings_total": 12, "serves_beer": false, "time": 1679590800,'
        b' "rating": "4", "geometry": "n/a"}]',
        b'[{"types": "False", "user_ratings_total": "False", "rating": 4.5, "text": "a\\nb"}]',
    ]
    rows = sorted(M.decode_messages(_messages(spark, values)).collect(), key=lambda r: r["offset"])
    a, b, c = rows
    assert a["types"] == ["bar", "food"] and a["user_ratings_total"] == 47 and a["serves_beer"] is True
    assert a["serves_wine"] is None and a["lat"] == 32.5 and a["lon"] == 34.25 and a["rating"] == 4
    assert a["time"] == dt.datetime(2023, 3, 23, 17, 0)
    assert b["types"] == ["cafe"] and b["user_ratings_total"] == 12 and b["serves_beer"] is False
    assert b["rating"] is None and b["lat"] is None
    assert c["types"] is None and c["user_ratings_total"] is None and c["rating"] is None
    assert c["text"] == "a\nb"


@pytest.mark.parametrize("table,with_scores", [("review_messages", False), ("enriched_messages", True)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python(spark, table, with_scores, scale):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{scale}"
    raw = read_table(spark, data_dir, table).collect()
    seen, expected, bad = set(), [], []
    for r in raw:
        key = (r["topic"], r["partition"], r["offset"])
        if key in seen:
            continue
        seen.add(key)
        records, reason = pyref.payload(None if r["value"] is None else bytes(r["value"]))
        if reason:
            bad.append((r["partition"], r["offset"], reason))
            continue
        for i, rec in enumerate(records):
            d = pyref.decode_record(rec, with_scores)
            expected.append((r["partition"], r["offset"], i, *d.values()))
    decoded = M.decode_messages(read_table(spark, data_dir, table), with_scores)
    cols = list(M.DECODED_COLUMNS) + (["polarity", "subjectivity"] if with_scores else [])
    actual = [tuple(r) for r in decoded.select(*cols).collect()]
    assert_same_rows(actual, expected, places=9, context=table)
    q = M.quarantine(read_table(spark, data_dir, table)).select("partition", "offset", "reason").collect()
    assert sorted(tuple(r) for r in q) == sorted(bad)


def test_every_message_decoded_or_quarantined(spark, sf_mid):
    raw = read_table(spark, sf_mid, "review_messages")
    keys = {(r["partition"], r["offset"]) for r in raw.select("partition", "offset").collect()}
    ok = {(r["partition"], r["offset"]) for r in M.decode_messages(raw).select("partition", "offset").collect()}
    bad = {(r["partition"], r["offset"]) for r in M.quarantine(raw).collect()}
    assert not ok & bad
    parsed = M.with_parsed(M.distinct_messages(raw))
    empty = {(r["partition"], r["offset"]) for r in parsed.where("reason IS NULL AND size(parsed) = 0").collect()}
    assert ok | bad | empty == keys


def test_encode_then_decode_round_trips(spark, sf_mid):
    flat = RS.flatten_nearby(spark, sf_mid)
    enc = RS.encode_review_messages(spark, sf_mid)
    msgs = enc.selectExpr("CAST(NULL AS BINARY) AS key", "CAST(value AS BINARY) AS value", "'reviews' AS topic",
                          "0 AS partition", "response_id * 100 + review_index AS offset",
                          "CAST(NULL AS TIMESTAMP) AS timestamp")
    back = M.decode_messages(msgs).drop("partition", "item").withColumnRenamed("offset", "k")
    want = flat.selectExpr("response_id * 100 + review_index AS k", *[c for c in M.DECODED_COLUMNS[3:]])
    assert_same_rows([tuple(r) for r in back.select(want.columns).collect()],
                     [tuple(r) for r in want.collect()], places=12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_report_matches_python(spark, scale):
    from tests.conftest import data_root
    sf_mid = f"{data_root()}/{scale}"
    rows = []
    for t in ("review_messages", "enriched_messages"):
        rows += [tuple(r) for r in read_table(spark, sf_mid, t).select(
            "topic", "partition", "offset", "timestamp", "value").collect()]
    stats = {}
    records = {}
    for topic, part, off, ts, val in rows:
        s = stats.setdefault((topic, part), {"rows": 0, "ts": []})
        s["rows"] += 1
        s["ts"].append(ts)
        records[(topic, part, off)] = (ts, None if val is None else bytes(val))
    first = {}
    for (topic, part, off), (ts, val) in records.items():
        if val is not None:
            first[(topic, val)] = min(first.get((topic, val), off), off)
    expected = []
    for (topic, part), s in stats.items():
        recs = sorted((off, ts, val) for (t, p, off), (ts, val) in records.items() if (t, p) == (topic, part))
        resent = sum(1 for off, ts, val in recs if val is not None and off > first[(topic, val)])
        ooo = sum(1 for i in range(1, len(recs)) if recs[i][1] < recs[i - 1][1])
        expected.append((topic, part, s["rows"], len(recs), s["rows"] - len(recs), resent,
                         min(s["ts"]), max(s["ts"]), ooo))
    got = [tuple(r) for r in TP.duplicate_message_report(spark, sf_mid).collect()]
    assert_same_rows(got, expected)


def test_out_of_order_across_offset_blocks(spark, monkeypatch):
    monkeypatch.setattr(M, "OFFSET_BLOCK", 4)
    ts = [5, 6, 4, 7, 3, 9, 10, 2, 1]
    rows = [("t", 0, off, dt.datetime(2023, 1, 1, 0, t), b"%d" % off) for off, t in enumerate(ts)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    got = M.duplicate_report(df).collect()[0]
    assert got["out_of_order"] == sum(1 for i in range(1, len(ts)) if ts[i] < ts[i - 1])
