"""Properties: scores stay in range, and how the input is partitioned changes
no result."""

from __future__ import annotations

from pyspark.sql import functions as F

from placelens.operators import lake as L
from placelens.operators import messages as M
from placelens.operators import registry as RG
from placelens.operators import summary as SM
from placelens.plans import text as TX
from placelens.sources.tables import read_table
from tests.compare import assert_same_rows


def test_scores_stay_in_range(spark, sf_mid):
    out = TX.score_review_text(spark, sf_mid)
    bad = out.where((F.col("polarity") < -1) | (F.col("polarity") > 1) |
                    (F.col("subjectivity") < 0) | (F.col("subjectivity") > 1) | (F.col("hits") < 0))
    assert bad.count() == 0


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_repartitioning_changes_no_result(spark, sf_mid):
    lake = read_table(spark, sf_mid, "review_lake")
    shuffled = lake.repartition(7, "author_name").sortWithinPartitions(F.rand(5))
    for job in (lambda d: SM.place_summary(d, "Olive Tree"), SM.place_scoreboard, SM.dedup_by_author,
                L.review_repeats, L.author_activity, lambda d: L.newest_reviews(d, 5)):
        assert_same_rows(_rows(job(shuffled)), _rows(job(lake)), places=9)
    msgs = read_table(spark, sf_mid, "review_messages")
    assert_same_rows(_rows(M.decode_messages(msgs.repartition(5))), _rows(M.decode_messages(msgs)), places=12)
    log = read_table(spark, sf_mid, "tracked_places")
    assert_same_rows(_rows(RG.current_registry(log.repartition(3).union(log))), _rows(RG.current_registry(log)))
