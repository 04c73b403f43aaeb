"""Estimates, samples, the exact median and the text classifier."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from placelens.operators.stats import lower_median
from placelens.plans import lake as LK
from placelens.plans import text as TX
from placelens.sources.tables import read_table


def test_lower_median_matches_sorting(spark):
    rnd = random.Random(3)
    rows = [("a", rnd.uniform(0, 50)) for _ in range(501)] + [("b", float(rnd.randint(0, 3))) for _ in range(200)]
    rows += [("c", 7.25)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["v"] for r in lower_median(df, "k", "v", bucket_width=1.0).collect()}
    for k in ("a", "b", "c"):
        vals = sorted(v for kk, v in rows if kk == k)
        assert got[k] == vals[math.ceil(len(vals) / 2) - 1]


def test_quantiles_within_rank_error(spark, sf_mid):
    lake = read_table(spark, sf_mid, "review_lake").where("polarity IS NOT NULL").select("city", "polarity").collect()
    groups = {}
    for r in lake:
        groups.setdefault(r["city"], []).append(r["polarity"])
    for r in LK.approx_polarity_quantiles(spark, sf_mid).collect():
        vals = np.array(groups[r["city"]])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert (vals < v).sum() <= q * n + 0.01 * n
            assert (vals <= v).sum() >= q * n - 0.01 * n


def test_reviewer_estimates_within_bounds(spark, sf_mid):
    lake = read_table(spark, sf_mid, "review_lake")
    exact = {r[0]: r[1] for r in lake.groupBy("place_id").agg(F.count_distinct("author_name")).collect()}
    est = {r[0]: r[1] for r in LK.approx_reviewers_per_place(spark, sf_mid).collect()}
    assert set(est) == set(exact)
    ok = [abs(est[k] - v) <= max(0.05 * v, 2) for k, v in exact.items()]
    assert sum(ok) >= 0.95 * len(ok)
    assert all(abs(est[k] - v) <= max(0.2 * v, 2) for k, v in exact.items())


def test_sample_is_a_sub_multiset_within_bounds(spark, sf_mid):
    cols = ["place_id", "author_name", "time", "rating", "text"]
    lake = read_table(spark, sf_mid, "review_lake").select(*cols)
    sample = LK.stratified_review_sample(spark, sf_mid)
    counts = {}
    for r in lake.collect():
        counts[tuple(r)] = counts.get(tuple(r), 0) + 1
    taken = {}
    for r in sample.collect():
        taken[tuple(r)] = taken.get(tuple(r), 0) + 1
    assert all(counts.get(k, 0) >= v for k, v in taken.items())
    n, k = sum(counts.values()), sum(taken.values())
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    per_place, kept = {}, {}
    for key, v in counts.items():
        per_place[key[0]] = per_place.get(key[0], 0) + v
    for key, v in taken.items():
        kept[key[0]] = kept.get(key[0], 0) + v
    for p, n in per_place.items():
        assert abs(kept.get(p, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


@pytest.mark.slow
def test_text_classifier_auc(spark, sf_mid):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    out = TX.rating_from_text(spark, sf_mid)
    assert out.where("p_positive < 0 OR p_positive > 1").count() == 0
    scored = out.select(F.col("label").cast("double").alias("label"), F.col("p_positive").alias("raw"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label").evaluate(scored)
    assert auc >= 0.80


def test_constant_side_gives_null_correlation_and_fit(spark):
    from placelens.operators import stats as S
    # Made-up rows: one city with constant ratings, one with a single row.
    rows = [("a", 4, 0.1 * i, 0.5) for i in range(5)] + [("b", 3, 0.2, 0.4)]
    df = spark.createDataFrame(rows, "city string, rating int, polarity double, subjectivity double")
    corr = {r["city"]: r for r in S.rating_sentiment_correlation(df).collect()}
    assert corr["a"]["r_rating_polarity"] is None and corr["a"]["n"] == 5
    assert corr["b"]["r_rating_polarity"] is None
    fit = {r["city"]: r for r in S.least_squares(df).collect()}
    assert fit["a"]["slope"] == pytest.approx(0.0) and fit["a"]["r2"] is None
    assert fit["b"]["slope"] is None and fit["b"]["intercept"] is None


def test_sample_bounds_hold_in_every_place(spark):
    from placelens.operators.lake import stratified_sample
    # Made-up groups: many small places and one large one.
    rows = [(f"p{i % 300}", i) for i in range(30000)] + [("big", i) for i in range(20000)]
    df = spark.createDataFrame(rows, "place_id string, x long")
    for seed in (1, 2, 3):
        got = {r[0]: r[1] for r in stratified_sample(df, seed=seed).groupBy("place_id").count().collect()}
        sizes = {}
        for p, _ in rows:
            sizes[p] = sizes.get(p, 0) + 1
        for p, n in sizes.items():
            assert abs(got.get(p, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1, (p, n, got.get(p, 0))
        total = sum(got.values())
        assert abs(total - 0.01 * len(rows)) <= 4 * math.sqrt(0.0099 * len(rows)) + 1


def test_rank_correlation_of_few_rows(spark):
    from placelens.operators.stats import rank_correlation
    schema = "city string, rating int, polarity double"

    def found(rows):
        return {(r["level"], r["city"]): (r["n"], r["r_rank"] and round(r["r_rank"], 9)) for r in rank_correlation(
            spark.createDataFrame(rows, schema)).collect()}
    assert found([]) == {(0, None): (0, None)}
    rising = [("a", k, k ** 3 / 100) for k in range(1, 6)]
    assert found([*rising, ("b", 3, -1.0), ("b", None, 1.0)])[1, "a"] == (5, 1.0)
    assert found([(None, 1, 0.5), (None, 1, 0.1)]) == {(0, None): (2, None), (1, None): (2, None)}
    assert found([("a", k, -p) for _, k, p in rising])[0, None] == (5, -1.0)


def test_rank_correlation_joins_sums_not_reviews(spark):
    """Made-up reviews with many polarities, some equal, one not a number, in two cities and in none."""
    from statistics import correlation

    from placelens.operators.stats import rank_correlation
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), rng.choice([1, 2, 4, 5, 5]), rng.choice([0.0, -0.0, rng.uniform(-1, 1)]))
            for _ in range(3000)] + [("a", 3, math.nan), ("a", None, 0.1), ("b", 2, None)]
    found = rank_correlation(spark.createDataFrame(rows, "city string, rating int, polarity double"))

    def ranks(values):
        at = {}
        for k, v in enumerate(sorted(values), 1):
            at.setdefault(v, []).append(k)
        return [sum(at[v]) / len(at[v]) for v in values]
    want = {}
    for key in [(0, None), (1, "a"), (1, "b"), (1, None)]:
        # Spark sorts what is not a number behind all numbers.
        own = [(r, math.inf if math.isnan(p) else p) for c, r, p in rows if r and p is not None and (key[0] == 0 or c == key[1])]
        want[key] = (len(own), pytest.approx(correlation(*map(ranks, zip(*own)))))
    assert {(r["level"], r["city"]): (r["n"], r["r_rank"]) for r in found.collect()} == want
    # At most one row for each group, rating and slice, and what is below each; there are over 700 polarities.
    assert 0 < spark.read.parquet(*found.inputFiles()).count() <= 4 * 5 * 8 + 4 * 5 + 4 * 8
