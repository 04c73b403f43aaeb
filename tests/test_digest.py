"""The daily digest of new reviews, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from placelens.operators import history as H
from placelens.plans import catalog as C
from placelens.plans import responses as RS
from placelens.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_digest_matches_python(spark, scale):
    data = f"{data_root()}/{scale}"
    places = {r["request_id"]: r["place_id"] for r in C.resolve_places(spark, data).collect()}
    since = {}
    for r in read_table(spark, data, "chat_requests").where("command = 'add'").selectExpr(
            "request_id", "chat_id", "unix_micros(sent_at) at").collect():
        if places[r["request_id"]] is not None:
            key = r["chat_id"], places[r["request_id"]]
            since[key] = min(since.get(key, r["at"]), r["at"])
    first = {}
    for r in read_table(spark, data, "place_responses").where("status = 'OK' and result is not null").selectExpr(
            "response_id", "unix_micros(fetched_at) at", "result.place_id", "result.reviews").collect():
        for i, review in enumerate(r["reviews"] or []):
            seen = (r["at"], r["response_id"], i, review["rating"])
            key = r["place_id"], review["author_name"], review["time"]
            first[key] = min(first.get(key, seen), seen, key=lambda s: s[:3])
    news = defaultdict(list)
    for (chat, place), start in since.items():
        for (at_place, _, time), (at, _, _, rating) in first.items():
            if at_place == place and time is not None and time * 1_000_000 > start:
                day = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=at)).date()
                news[chat, place, day].append(rating)
    want = []
    for key, ratings in news.items():
        rated = [x for x in ratings if x is not None]
        want.append((*key, len(ratings), sum(rated) / len(rated) if rated else None))
    got = [tuple(r) for r in RS.new_review_digest(spark, data).collect()]
    assert got
    assert_same_rows(got, want)


def test_readers_of_a_popular_place_do_not_meet_all_its_reviews(spark, monkeypatch):
    """300 readers and 300 reviews, made up: review i is written at second i, reader i begins half a second later."""
    review = F.struct(F.col("id").alias("time"), F.format_string("a%d", "id").alias("author_name"), F.lit("").alias("author_url"),
                      F.lit("").alias("text"), (F.col("id") % 5 + 1).cast("int").alias("rating"))
    responses = spark.range(300).select(
        F.col("id").alias("response_id"), F.timestamp_seconds(F.lit(86_400) * (F.col("id") % 2)).alias("fetched_at"),
        F.lit("direct").alias("producer"), F.lit("OK").alias("status"),
        F.struct(F.lit("p").alias("place_id"), F.lit("P").alias("name"), F.array(review).alias("reviews")).alias("result"))
    follows = spark.range(300).select(F.col("id").alias("chat_id"), F.lit("p").alias("place_id"),
                                      F.timestamp_millis(F.col("id") * 1000 + 500).alias("since"))
    joined, join = [], type(follows).join

    def counted(*args, **kwargs):
        out = join(*args, **kwargs)
        joined.append(out.count())
        return out

    monkeypatch.setattr(type(follows), "join", counted)
    got = [tuple(r) for r in H.news_digest(follows, responses).collect()]
    want = []
    for chat in range(300):
        for day in (0, 1):
            news = [i % 5 + 1 for i in range(chat + 1, 300) if i % 2 == day]
            if news:
                want.append((chat, "p", dt.date(1970, 1, 1 + day), len(news), sum(news) / len(news)))
    assert_same_rows(got, want)
    assert max(joined) <= 2 * 300
