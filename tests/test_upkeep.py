"""Jobs that fill, check and renew the lake and the index, and answers drawn
from the lake, against plain Python over the same rows."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pytest

from placelens.functions.sentiment import with_sentiment
from placelens.operators import resolve as R
from placelens.operators.messages import decode_messages
from placelens.operators.serving import to_search_docs, with_reject_reason
from placelens.plans import catalog, lake, onboarding, text, topics, upkeep
from placelens.sources.tables import damaged_details, read_table
from placelens.sources.topics import TopicSink, TopicSource, read_topic
from tests import pyref
from tests.compare import assert_same_rows
from tests.conftest import data_root

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


@SCALES
def test_reconciliation(spark, scale):
    data = f"{data_root()}/{scale}"
    rows = [(r["place_id"], (r["partition"], r["offset"], r["item"])) for r in read_table(spark, data, "lake_offsets").collect()]
    topic = [(r["place_id"], (r["partition"], r["offset"], r["item"])) for r in topics.decode_review_messages(spark, data).collect()]
    in_lake, in_topic = {c for _, c in rows}, {c for _, c in topic}
    want = []
    for place in {p for p, _ in rows + topic}:
        mine, sent = [c for p, c in rows if p == place], [c for p, c in topic if p == place]
        want.append((place, len(mine), len(mine) - len(set(mine)), sum(c not in in_topic for c in mine),
                     len(sent), sum(c not in in_lake for c in sent)))
    assert_same_rows(map(tuple, upkeep.lake_topic_reconciliation(spark, data).collect()), want)


@SCALES
def test_gaps_are_filled_once(spark, scale, scratch):
    data, repairs = f"{data_root()}/{scale}", os.path.join(scratch, "repairs")
    known = {(r["partition"], r["offset"], r["item"]) for r in read_table(spark, data, "lake_offsets").collect()}
    want = [tuple(r) for r in topics.decode_review_messages(spark, data).collect() if tuple(r[:3]) not in known]
    rows = upkeep.fill_lake_gaps(spark, data, repairs)
    assert_same_rows([tuple(r) for r in rows.drop("polarity", "subjectivity").collect()], want)
    assert upkeep.fill_lake_gaps(spark, data, repairs).count() == 0


def test_rescored_lake(spark, scratch):
    data, sink = f"{data_root()}/odd", TopicSink(os.path.join(scratch, "enriched"))
    scores = {r["text"]: (r["polarity"], r["subjectivity"]) for r in text.score_review_text(spark, data).collect()}
    before = read_table(spark, data, "review_lake")
    after = upkeep.rescore_lake(spark, data, sink, "r1")
    assert after.dtypes == before.dtypes
    want = [(*r[:-2], *scores.get(r["text"], (None, None))) for r in before.collect()]
    assert_same_rows([tuple(r) for r in after.collect()], want)
    sent = [json.loads(r["value"]) for r in spark.read.text(f"{sink.path}/run=r1").collect()]
    assert len(sent) == len(want) and all(isinstance(m, dict) for m in sent)


@SCALES
def test_index_holds_each_review_in_its_latest_version(spark, scale):
    data = f"{data_root()}/{scale}"
    sent = {(r["partition"], r["offset"]): r["timestamp"] for r in read_table(spark, data, "enriched_messages").collect()}
    latest = {}
    for r in topics.to_search_docs(spark, data).collect():
        who, at = (r["place_id"], r["author_name"], r["time"]), (sent[r["partition"], r["offset"]], *r[:3])
        if who not in latest or at > latest[who][0]:
            latest[who] = (at, tuple(r[3:]))
    docs = topics.rebuild_search_index(spark, data)
    assert_same_rows([tuple(r) for r in docs.drop("doc_id").collect()], [v for _, v in latest.values()])
    ids = {r["doc_id"] for r in docs.collect()}
    assert len(ids) == len(latest) and ids == {r["doc_id"] for r in topics.rebuild_search_index(spark, data).collect()}


def test_recommendations(spark, sf_mid):
    asked = {r["request_id"] for r in read_table(spark, sf_mid, "chat_requests").where("command = 'nearby'").collect()}
    scores = {r["place_id"]: r for r in lake.place_scoreboard(spark, sf_mid).collect() if r["rating_mean_score"] is not None}
    names = {r["place_id"]: r["name"] for r in read_table(spark, sf_mid, "places").collect()}
    around = defaultdict(list)
    for r in catalog.nearby_places(spark, sf_mid).collect():
        if r["place_id"] != r["anchor_id"] and r["place_id"] in scores:
            around[r["anchor_id"]].append((r["place_id"], r["distance_m"]))
    want = []
    for r in catalog.resolve_places(spark, sf_mid).collect():
        if r["request_id"] in asked and r["place_exists"]:
            best = sorted(around[r["place_id"]], key=lambda p: (
                -scores[p[0]]["rating_mean_score"], -scores[p[0]]["reviews_count"], p[0]))[:5]
            want += [(r["request_id"], k, p, names[p], d, scores[p]["rating_mean_score"], scores[p]["polarity_mean_score"],
                      scores[p]["reviews_count"]) for k, (p, d) in enumerate(best, 1)]
    assert want
    assert_same_rows([tuple(r) for r in catalog.nearby_recommendations(spark, sf_mid).collect()], want)


def test_onboarding_publishes_the_place_and_its_surroundings(spark, sf_mid, scratch):
    sink = TopicSink(os.path.join(scratch, "reviews"))
    adds = {r["request_id"] for r in read_table(spark, sf_mid, "chat_requests").where("command = 'add'").collect()}
    page = defaultdict(list)
    for r in catalog.top_nearby(spark, sf_mid).collect():
        page[r["anchor_id"]].append((r["rank"], r["place_id"]))
    latest = {}
    for r in read_table(spark, sf_mid, "place_responses").where("status = 'OK' and result is not null").collect():
        at = (r["fetched_at"], r["response_id"])
        if r["result"]["place_id"] not in latest or at > latest[r["result"]["place_id"]][0]:
            latest[r["result"]["place_id"]] = (at, r["result"]["reviews"] or [])
    want = Counter()
    for r in catalog.resolve_places(spark, sf_mid).collect():
        if r["request_id"] in adds and r["place_exists"]:
            for rank, place in [(0, r["place_id"]), *page[r["place_id"]]]:
                for k, review in enumerate(latest.get(place, (None, []))[1]):
                    want[r["request_id"], rank, k, "nearby" if rank else "direct", place, review["author_name"]] += 1
    rows = onboarding.onboard_added_places(spark, sf_mid, sink, "a1").collect()
    assert want == Counter((r["request_id"], r["rank"], r["review_index"], r["profile"], r["place_id"], r["author_name"]) for r in rows)
    sent = [json.loads(r["value"]) for r in spark.read.text(f"{sink.path}/run=a1").collect()]
    assert len(sent) == len(rows) and all(len(m) == 1 for m in sent)
    # The direct dialect prints lists as text, the other as lists.
    assert sum(isinstance(m[0]["types"], str) for m in sent) == sum(r["profile"] == "direct" for r in rows)


def test_onboarding_resolves_its_requests_once(spark, sf_small, scratch, monkeypatch):
    resolved, resolve = [], R.resolve_requests

    def counted(*args):
        resolved.append(args)
        return resolve(*args)

    monkeypatch.setattr(R, "resolve_requests", counted)
    onboarding.onboard_added_places(spark, sf_small, TopicSink(os.path.join(scratch, "reviews")), "a1")
    assert len(resolved) == 1


@SCALES
def test_added_places_are_indexed_once(spark, scale, scratch):
    data, out = f"{data_root()}/{scale}", os.path.join(scratch, "run")
    got = onboarding.index_added_places(spark, data, out)
    raw = read_topic(spark, TopicSource(os.path.join(out, "raw_topic"), "text"))
    want = to_search_docs(with_reject_reason(with_sentiment(decode_messages(raw), text.lexicon(spark, data))))
    assert got.columns == want.columns[3:]
    want = [tuple(r)[3:] for r in want.collect()]
    assert want
    assert_same_rows([tuple(r) for r in got.collect()], want)
    assert onboarding.index_added_places(spark, data, out).count() == len(want)


def test_damaged_landed_documents_are_set_aside(spark, sf_small, scratch):
    # Made-up responses: one whole, one cut off, one line of text.
    review = {"author_name": "A", "text": "lovely", "time": 1600000000, "rating": 5}
    whole = json.dumps({"response_id": 1, "status": "OK", "producer": "direct", "result": {"place_id": "p", "reviews": [review]}})
    landed = os.path.join(scratch, "landed")
    os.mkdir(landed)
    with open(f"{landed}/part.json", "w") as f:
        f.write("\n".join([whole, whole[:-9], "not found"]))
    rows = upkeep.ingest_landed(spark, landed, sf_small, os.path.join(scratch, "lake")).collect()
    assert [(r["response_id"], r["place_id"], r["text"], r["profile"]) for r in rows] == [(1, "p", "lovely", "direct")]
    assert {r["value"] for r in damaged_details(spark, landed).collect()} == {whole[:-9], "not found"}


@SCALES
def test_keywords(spark, scale):
    data = f"{data_root()}/{scale}"
    rows = {(r["place_id"], r["author_name"], r["time"], r["text"]) for r in read_table(spark, data, "review_lake").collect()
            if r["text"] not in (None, "NA")}
    held = Counter((r[0], t) for r in rows for t in set(pyref.tokens(r[3])))
    n, d = len({p for p, _ in held}), Counter(t for _, t in held)
    want = []
    for place in {p for p, _ in held}:
        mine = [(t, c, c * math.log(n / d[t])) for (p, t), c in held.items() if p == place and d[t] < n]
        mine.sort(key=lambda x: (-round(x[2], 6), x[0].encode()))
        want += [(place, k, *x) for k, x in enumerate(mine[:10], 1)]
    assert_same_rows([tuple(r) for r in text.place_keywords(spark, data).collect()], want)


@SCALES
def test_copied_reviews(spark, scale):
    data = f"{data_root()}/{scale}"
    who, places, sets = defaultdict(set), defaultdict(set), {}
    for r in read_table(spark, data, "review_lake").where("text is not null").collect():
        toks = pyref.tokens(r["text"])
        if len(toks) >= 3:
            sets[r["text"]] = set(zip(toks, toks[1:], toks[2:]))
            who[r["text"]].add(r["author_name"])
            places[r["text"]].add(r["place_id"])
    want, names = [], sorted(sets, key=str.encode)
    for i, a in enumerate(names):
        for b in names[i:]:
            both = len(sets[a] & sets[b])
            authors = (who[a] | who[b]) - {None}
            if 5 * both >= 4 * len(sets[a] | sets[b]) and len(authors) > 1:
                want.append((a, b, both / len(sets[a] | sets[b]), len(authors), len(places[a] | places[b])))
    assert_same_rows([tuple(r) for r in text.copied_reviews(spark, data).collect()], want)
