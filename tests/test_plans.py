"""Physical plans: no Python evaluation, no nested-loop joins, pushed filters."""

from __future__ import annotations

import pytest

from placelens.plans import catalog, lake, registry, responses, text, topics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [lake.place_summary, lake.summary_report, lake.place_scoreboard, lake.author_activity,
        text.score_review_text, text.sentiment_rating_disagreement, catalog.nearby_places,
        catalog.resolve_places, catalog.top_nearby, topics.decode_review_messages,
        topics.duplicate_message_report, responses.new_reviews_per_fetch, registry.tracked_reviews,
        registry.tracked_place_scores, catalog.nearby_sentiment_comparison, lake.place_rating_drift,
        catalog.nearby_review_rows]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_nested_loops(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad


def test_flagship_pushes_filter_and_prunes_columns(spark, sf_small):
    plan = _plan(lake.place_summary(spark, sf_small))
    assert "PushedFilters: [IsNotNull(name), StringContains(name,Olive Tree)]" in plan
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "geometry" not in scan and "author_url" not in scan


def test_summary_report_leaves_review_texts_behind(spark, sf_small):
    scans = [line for line in _plan(lake.summary_report(spark, sf_small)).split("\n") if "FileScan" in line and "author_name" in line]
    assert scans and not any("text#" in line for line in scans)


def test_payload_parsed_once(spark, sf_small):
    from placelens.plans import topics as TP
    for job in (TP.decode_review_messages, TP.decode_enriched_messages, TP.to_search_docs):
        plan = _plan(job(spark, sf_small))
        assert plan.count("from_json(ArrayType(ArrayType(StructType(StructField(city") == 1, job.__name__


def test_rejected_payload_parsed_once(spark, sf_small):
    plan = _plan(topics.quarantine_malformed_messages(spark, sf_small))
    assert plan.count("from_json(ArrayType(ArrayType(StructType(StructField(city") == 1
