"""Streams over a topic dump give the batch answer, also across a restart."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from placelens.functions.sentiment import add_scores
from placelens.operators import messages as M
from placelens.operators import serving as SV
from placelens.plans import streams as ST
from placelens.plans import text as TX
from placelens.plans import topics as TP
from placelens.sources.tables import read_table
from placelens.sources.topics import TopicSink
from placelens.streaming import jobs as J
from placelens.streaming.sinks import await_all, read_changelog
from tests.compare import assert_same_rows


def _split_topic(spark, data_dir, table):
    """Writes the dump as two batches of files, by offset, into ``folder``."""
    raw = read_table(spark, data_dir, table)
    mid = raw.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY offset)")).first()[0]
    first, second = raw.where(F.col("offset") <= mid), raw.where(F.col("offset") > mid)
    return first, second, raw.schema


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_enrich_stream_restart_equals_batch(spark, sf_mid, scratch):
    lex = TX.lexicon(spark, sf_mid)
    first, second, schema = _split_topic(spark, sf_mid, "review_messages")
    src = os.path.join(scratch, "topic")
    first.repartition(3).write.parquet(os.path.join(src, "part=1"))
    run = J.StreamRun(os.path.join(scratch, "out"))
    await_all(J.start_enrich(_stream(spark, schema, src + "/*"), lex, run))
    second.repartition(2).write.parquet(os.path.join(src, "part=2"))
    await_all(J.start_enrich(_stream(spark, schema, src + "/*"), lex, run))

    batch = add_scores(TP.decode_review_messages(spark, sf_mid), lex, columns=("polarity", "subjectivity"))
    lake = spark.read.parquet(run.out("lake")).select(*J.ENRICHED_COLUMNS)
    assert_same_rows([tuple(r) for r in lake.collect()], [tuple(r) for r in batch.collect()], places=12)
    topic = spark.read.text(run.out("enriched_topic"))
    assert topic.count() == batch.count()
    quarantined = spark.read.parquet(run.out("quarantine"))
    assert quarantined.count() == TP.quarantine_malformed_messages(spark, sf_mid).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_serve_stream_equals_batch(spark, scale):
    from tests.conftest import data_root
    sf_mid = f"{data_root()}/{scale}"
    got = ST.serve_enriched_stream(spark, sf_mid)
    want = TP.to_search_docs(spark, sf_mid)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.select(*got.columns).collect()],
                     places=12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_aggregates_equal_batch(spark, scale):
    from tests.conftest import data_root
    sf_mid = f"{data_root()}/{scale}"
    lex = TX.lexicon(spark, sf_mid)
    raw = read_table(spark, sf_mid, "review_messages")
    decoded = M.decode_parsed(M.with_parsed(M.distinct_messages(raw)), extra=("timestamp",))
    scored = add_scores(decoded, lex, columns=("polarity",)).where("place_id IS NOT NULL")
    want = scored.groupBy("place_id").agg(
        F.count(F.lit(1)), F.count_distinct("author_name"), F.avg("rating"), F.avg("polarity"))
    assert_same_rows([tuple(r) for r in ST.stream_place_summary(spark, sf_mid).collect()],
                     [tuple(r) for r in want.collect()])

    keyed = decoded.where("place_id IS NOT NULL AND time IS NOT NULL")
    want = keyed.groupBy("place_id", "author_name", "time").agg(
        F.min("timestamp"), F.count(F.lit(1)),
        F.min(F.struct("timestamp", "partition", "offset", "item", "rating"))["rating"])
    assert_same_rows([tuple(r) for r in ST.stream_unique_reviews(spark, sf_mid).collect()],
                     [tuple(r) for r in want.collect()])

    parsed = M.with_parsed(M.distinct_messages(raw))
    want = parsed.groupBy(F.window("timestamp", "1 hour")["start"]).agg(
        F.count(F.lit(1)), F.sum(F.when(F.col("parsed").isNull(), 0).otherwise(F.size("parsed"))), F.count_if(F.col("reason").isNotNull()))
    assert_same_rows([tuple(r) for r in ST.stream_arrivals_hourly(spark, sf_mid).collect()],
                     [tuple(r) for r in want.collect()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reject_counts_equal_batch(spark, scale):
    from tests.conftest import data_root
    sf_mid = f"{data_root()}/{scale}"
    split = TP.split_servable(spark, sf_mid).where("reject_reason IS NOT NULL")
    want = {r[0]: r[1] for r in split.groupBy("reject_reason").count().collect()}
    bad = M.quarantine(read_table(spark, sf_mid, "enriched_messages")).count()
    if bad:
        want["malformed"] = bad
    got = {r["reason"]: r["records"] for r in ST.stream_reject_counts(spark, sf_mid).collect()}
    assert got == want


def test_distinct_estimate_within_bounds(spark, sf_mid):
    decoded = TP.decode_review_messages(spark, sf_mid).where("place_id IS NOT NULL")
    exact = {r[0]: r[1] for r in decoded.select("place_id", "author_name", "time").distinct()
             .groupBy("place_id").count().collect()}
    est = {r[0]: r[1] for r in ST.approx_distinct_reviews_stream(spark, sf_mid).collect()}
    assert set(est) == set(exact)
    errs = [abs(est[k] - v) <= max(0.05 * v, 2) for k, v in exact.items()]
    assert sum(errs) >= 0.95 * len(errs)
    assert all(abs(est[k] - v) <= max(0.2 * v, 2) for k, v in exact.items())


def test_changelog_keeps_latest_value(spark, scratch):
    path = os.path.join(scratch, "log")
    spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int").write.parquet(f"{path}/batch=0")
    spark.createDataFrame([("a", 5)], "k string, v int").write.parquet(f"{path}/batch=1")
    got = sorted(tuple(r) for r in read_changelog(spark, path, ["k"], ["v"]).collect())
    assert got == [("a", 5), ("b", 2)]


def test_documents_nest_under_data(spark, sf_mid):
    docs = SV.nest_documents(TP.to_search_docs(spark, sf_mid))
    assert docs.columns == ["data"]
    assert "location" in docs.schema["data"].dataType["geometry"].dataType.fieldNames()


def test_run_helpers_over_a_dump(spark, sf_mid, scratch):
    from placelens.sources.topics import TopicSource
    from placelens.streaming import run as R
    out = os.path.join(scratch, "served")
    await_all(R.serve(spark, TopicSource(f"{sf_mid}/enriched_messages.parquet"), out))
    docs = J.read_documents(spark, os.path.join(out, "documents"))
    assert docs.count() == TP.to_search_docs(spark, sf_mid).count()


def test_stateful_streams_resume_from_checkpoint(spark, sf_mid, scratch):
    lex = TX.lexicon(spark, sf_mid)
    first, second, schema = _split_topic(spark, sf_mid, "review_messages")
    src = os.path.join(scratch, "topic")
    first.repartition(2).write.parquet(os.path.join(src, "part=1"))
    run = J.StreamRun(os.path.join(scratch, "out"))

    def start():
        stream = _stream(spark, schema, src + "/*")
        totals, authors = J.place_summary_updates(stream, lex)
        return [run.changelog(totals, "totals"), run.files(authors, "parquet", "authors"),
                run.changelog(J.unique_review_updates(stream), "reviews")]

    await_all(start())
    second.repartition(2).write.parquet(os.path.join(src, "part=2"))
    await_all(start())

    raw = read_table(spark, sf_mid, "review_messages")
    decoded = M.decode_parsed(M.with_parsed(M.distinct_messages(raw)), extra=("timestamp",))
    scored = add_scores(decoded, lex, columns=("polarity",)).where("place_id IS NOT NULL")
    want = scored.groupBy("place_id").agg(F.count(F.lit(1)), F.sum("rating"), F.count("rating"))
    got = read_changelog(spark, run.out("totals"), ["place_id"], ["records", "rating_sum", "rating_n"])
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    pairs = spark.read.parquet(run.out("authors")).select("place_id", "author_name")
    assert pairs.count() == pairs.distinct().count() == \
        scored.where("author_name IS NOT NULL").select("place_id", "author_name").distinct().count()
    keyed = decoded.where("place_id IS NOT NULL AND time IS NOT NULL")
    want = keyed.groupBy("place_id", "author_name", "time").agg(F.min("timestamp"), F.count(F.lit(1)))
    got = read_changelog(spark, run.out("reviews"), ["place_id", "author_name", "time"], ["first_seen", "sightings"])
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_enrich_helper_over_a_dump(spark, sf_mid, scratch):
    from placelens.sources.topics import TopicSource
    from placelens.streaming import run as R
    out = os.path.join(scratch, "enriched")
    await_all(R.enrich(spark, TopicSource(f"{sf_mid}/review_messages.parquet"),
                       f"{sf_mid}/sentiment_lexicon.parquet", out))
    assert spark.read.parquet(os.path.join(out, "lake")).count() == TP.decode_review_messages(spark, sf_mid).count()
    assert R._has_copies(TopicSource(format="kafka")) is False


def test_enrich_in_continuous_mode(spark, sf_mid, scratch):
    lex = TX.lexicon(spark, sf_mid)
    run = J.StreamRun(os.path.join(scratch, "live"), available_now=False, interval="1 second")
    src = read_table(spark, sf_mid, "review_messages")
    folder = os.path.join(scratch, "topic")
    src.write.parquet(folder)
    queries = J.start_enrich(_stream(spark, src.schema, folder), lex, run)
    try:
        for q in queries:
            q.processAllAvailable()
        queries[2].processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    lake = spark.read.parquet(run.out("lake"))
    assert lake.count() == TP.decode_review_messages(spark, sf_mid).count()
    assert spark.read.text(run.out("enriched_topic")).count() == lake.count()


def test_published_topic_feeds_enrichment(spark, sf_mid, scratch):
    from placelens.plans import registry as RP
    from placelens.sources.topics import TopicSink, TopicSource
    from placelens.streaming import run as R
    topic = os.path.join(scratch, "reviews")
    rows = RP.refresh_tracked_reviews(spark, sf_mid, sink=TopicSink(topic), run_id="h1").count()
    out = os.path.join(scratch, "enriched")
    await_all(R.enrich(spark, TopicSource(topic, format="text"), f"{sf_mid}/sentiment_lexicon.parquet", out))
    lake = spark.read.parquet(os.path.join(out, "lake"))
    assert lake.count() == rows
    assert spark.read.text(os.path.join(out, "enriched_topic")).count() == rows


def test_enriched_topic_feeds_serving(spark, sf_mid, scratch):
    from placelens.sources.topics import TopicSource
    from placelens.streaming import run as R
    enriched = os.path.join(scratch, "enriched")
    await_all(R.enrich(spark, TopicSource(f"{sf_mid}/review_messages.parquet"),
                       f"{sf_mid}/sentiment_lexicon.parquet", enriched))
    served = os.path.join(scratch, "served")
    await_all(R.serve(spark, TopicSource(os.path.join(enriched, "enriched_topic"), format="text"), served))
    lake = spark.read.parquet(os.path.join(enriched, "lake"))
    servable = lake.where(" AND ".join(f"{c} IS NOT NULL" for c in SV.REQUIRED_FIELDS))
    assert J.read_documents(spark, os.path.join(served, "documents")).count() == servable.count()


def test_enriched_topic_waits_for_any_log_entry(spark, scratch):
    """A long run merges the sink log's first entries and deletes them."""
    class Running:
        def awaitTermination(self, seconds=None):
            raise AssertionError("waits although the lake has a commit")

    log = os.path.join(scratch, "lake", "_spark_metadata")
    os.makedirs(log)
    open(os.path.join(log, "19.compact"), "w").close()
    J._await_first_commit(spark, Running(), os.path.join(scratch, "lake"), until_done=False)


def test_outputs_through_connectors(spark, sf_small, scratch):
    """File formats with a path option stand in for a live topic and an index."""
    raw = read_table(spark, sf_small, "review_messages")
    enriched = read_table(spark, sf_small, "enriched_messages")
    raw.write.parquet(os.path.join(scratch, "raw"))
    enriched.write.parquet(os.path.join(scratch, "enriched"))
    sink, index = os.path.join(scratch, "live"), os.path.join(scratch, "index")
    run = J.StreamRun(os.path.join(scratch, "a"))
    await_all(J.start_enrich(_stream(spark, raw.schema, os.path.join(scratch, "raw")), TX.lexicon(spark, sf_small), run,
                             topic=TopicSink("", "json", {"path": sink})))
    assert spark.read.json(sink).count() == spark.read.parquet(run.out("lake")).count() > 0
    run = J.StreamRun(os.path.join(scratch, "b"))
    await_all(J.start_serve(_stream(spark, enriched.schema, os.path.join(scratch, "enriched")), run,
                            index_format="parquet", index_options={"path": index}))
    documents = spark.read.parquet(index)
    assert documents.select("id").distinct().count() == documents.count() > 0
    assert documents.count() == J.read_documents(spark, run.out("documents")).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_scoreboard_equals_that_of_the_decoded_topic(spark, scale):
    from placelens.operators.summary import place_scoreboard
    from tests.conftest import data_root
    data = f"{data_root()}/{scale}"
    records = add_scores(TP.decode_review_messages(spark, data), TX.lexicon(spark, data), columns=("polarity", "subjectivity"))
    want = place_scoreboard(records.where("place_id is not null"))
    got = ST.live_place_scoreboard(spark, data).select(*want.columns)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], places=9)


def test_newer_reviews_replace_older_ones_across_a_restart(spark, sf_small, scratch):
    """Reviews made up for the test: one reviewer writes again, and an older review arrives last."""
    from placelens.operators.summary import SUMMARY_PAYLOAD, scores
    def send(part, *reviews):
        values = [f'{{"place_id": "p", "author_name": "a", "time": {t}, "rating": {r}}}'.encode() for t, r in reviews]
        spark.createDataFrame([(None, v, "reviews", part, i, None) for i, v in enumerate(values)], MESSAGES).write.parquet(f"{scratch}/topic/p={part}")
        run = J.StreamRun(f"{scratch}/out")
        await_all([run.changelog(J.counted_row_updates(_stream(spark, MESSAGES, f"{scratch}/topic/*"), TX.lexicon(spark, sf_small)), "counted")])
        board = scores(read_changelog(spark, run.out("counted"), ["place_id", "author_name"], SUMMARY_PAYLOAD)).first()
        return board["reviewers"], board["reviews_count"], board["rating_mean_score"]
    assert send(1, (100, 2), (50, 5)) == (1, 1, 2.0)
    assert send(2, (200, 4), (200, 4)) == (1, 1, 4.0)
    assert send(3, (150, 1)) == (1, 1, 4.0)


MESSAGES = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_overdue_records(spark, scale):
    from bisect import bisect_left
    from collections import defaultdict
    from tests.conftest import data_root
    data = f"{data_root()}/{scale}"
    sent = read_table(spark, data, "review_messages").select("partition", "offset", "timestamp").distinct()
    done = read_table(spark, data, "enriched_messages").select("partition", "offset", "timestamp").distinct()
    answers = defaultdict(list)
    for r in TP.decode_enriched_messages(spark, data).join(done, ["partition", "offset"]).collect():
        answers[r["place_id"], r["author_name"], r["time"]].append(r["timestamp"])
    want = []
    for r in TP.decode_review_messages(spark, data).join(sent, ["partition", "offset"]).collect():
        times = sorted(answers[r["place_id"], r["author_name"], r["time"]])
        k = bisect_left(times, r["timestamp"])
        hours = (times[k] - r["timestamp"]).total_seconds() / 3600 if k < len(times) else None
        if hours is None or hours > 24:
            want.append((r["partition"], r["offset"], r["item"], r["place_id"], r["timestamp"], "missing" if hours is None else "late", hours))
    got = [tuple(r) for r in ST.overdue_enrichment(spark, data).collect()]
    assert {w[5] for w in want} == {"missing", "late"} or scale == "odd"
    assert_same_rows(got, want, places=9)


def test_overdue_records_come_once_after_a_restart(spark, sf_mid, scratch):
    first, second, schema = _split_topic(spark, sf_mid, "review_messages")
    run = J.StreamRun(f"{scratch}/out")
    for part, rows in enumerate((second, first)):
        rows.write.parquet(f"{scratch}/topic/p={part}")
        await_all([J.start_sightings(_stream(spark, schema, f"{scratch}/topic/*"), run, "review_messages"),
                   J.start_sightings(_stream(spark, schema, f"{sf_mid}/enriched_messages.parque[t]"), run, "enriched_messages")])
    got = ST.overdue_records(spark, run)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in ST.overdue_enrichment(spark, sf_mid).collect()])


def test_a_stopped_write_leaves_nothing_behind(spark, scratch):
    from placelens.sources.topics import write_once
    rows = spark.createDataFrame([(i,) for i in range(5)], "n int")
    rows.limit(3).write.parquet(f"{scratch}/out/batch=0")
    os.remove(f"{scratch}/out/batch=0/_SUCCESS")
    assert write_once(rows, f"{scratch}/out/batch=0", "parquet") and not write_once(rows, f"{scratch}/out/batch=0", "parquet")
    assert spark.read.parquet(f"{scratch}/out").select("n").orderBy("n").collect() == rows.collect()
