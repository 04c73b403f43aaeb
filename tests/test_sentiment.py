"""Lexicon scoring: hand-computed cases and agreement with a plain-Python scorer."""

from __future__ import annotations

import pytest

from placelens.functions.sentiment import Lexicon, add_scores, load_lexicon
from placelens.plans import text as T
from placelens.sources.tables import read_table
from tests import pyref

SMALL = Lexicon({
    "good": {"p": 0.5, "s": 0.5, "i": None}, "great": {"p": 0.875, "s": 0.75, "i": None},
    "bad": {"p": -0.5, "s": 0.75, "i": None}, "terrible": {"p": -1.0, "s": 1.0, "i": None},
    "very": {"p": 0.0, "s": 0.0, "i": 1.5},
})

# Made-up review texts with their hand-computed scores under SMALL.
CASES = [
    ("Great place", 0.875, 0.75), ("very good", 0.75, 0.75), ("not good", -0.25, 0.5),
    ("isn't good", -0.25, 0.5), ("not very good", -0.375, 0.75), ("good food, bad view", 0.0, 0.625),
    ("terrible service", -1.0, 1.0), ("very terrible", -1.0, 1.0), ("NA", 0.0, 0.0), ("", 0.0, 0.0),
    ("GOOD!!! good", 0.5, 0.5), ("never very bad", 0.375, 1.0),
]


def test_hand_computed_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES] + [(None,)], "text string")
    got = {r["text"]: (r["polarity"], r["subjectivity"]) for r in add_scores(df, SMALL).collect()}
    for t, p, s in CASES:
        assert got[t] == pytest.approx((p, s)), t
    assert got[None] == (None, None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scores_match_python_scorer(spark, scale):
    from tests.conftest import data_root
    sf_mid = f"{data_root()}/{scale}"
    lex_rows = read_table(spark, sf_mid, "sentiment_lexicon").select(
        "word", "polarity", "subjectivity", "intensity").collect()
    lex = pyref.merged_lexicon([tuple(r) for r in lex_rows])
    rows = T.score_review_text(spark, sf_mid).collect()
    assert rows
    for r in rows:
        p, s, n = pyref.score(r["text"], lex)
        assert r["hits"] == n
        assert r["polarity"] == pytest.approx(p, abs=1e-12)
        assert r["subjectivity"] == pytest.approx(s, abs=1e-12)


def test_large_lexicon_scores_like_its_words(spark):
    words = [(f"word{i}", float(i % 3 - 1), 0.5, None) for i in range(50_000)]  # made up
    lex = load_lexicon(spark.createDataFrame(words, "word string, polarity double, subjectivity double, intensity double"))
    texts = spark.createDataFrame([("word2 word49999 other",), ("none",)], "text string")
    got = {r["text"]: (r["polarity"], r["hits"]) for r in add_scores(texts, lex).collect()}
    assert got == {"word2 word49999 other": (0.5, 2), "none": (0.0, 0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_coverage_and_disagreement_match_python(spark, scale):
    from tests.conftest import data_root
    sf_mid = f"{data_root()}/{scale}"
    lex_rows = read_table(spark, sf_mid, "sentiment_lexicon").select(
        "word", "polarity", "subjectivity", "intensity").collect()
    lex = pyref.merged_lexicon([tuple(r) for r in lex_rows])
    lake = read_table(spark, sf_mid, "review_lake").select(
        "city", "place_id", "author_name", "time", "rating", "text").collect()
    cities = {}
    for city, text in {(r["city"], r["text"]) for r in lake if r["text"] is not None}:
        c = cities.setdefault(city, [0, 0])
        c[0] += 1
        c[1] += pyref.score(text, lex)[2] >= 1
    got = {r["city"]: (r["texts"], r["scored"]) for r in T.lexicon_coverage(spark, sf_mid).collect()}
    assert got == {k: tuple(v) for k, v in cities.items()}

    expected = set()
    for key in {(r["place_id"], r["author_name"], r["time"], r["rating"], r["text"]) for r in lake
                if r["rating"] is not None and r["text"] is not None}:
        p = pyref.score(key[4], lex)[0]
        if key[3] >= 4 and p < 0:
            expected.add((*key[:4], "positive_stars"))
        elif key[3] <= 2 and p > 0:
            expected.add((*key[:4], "negative_stars"))
    got = T.sentiment_rating_disagreement(spark, sf_mid).collect()
    assert len(got) == len(expected)
    assert {(r["place_id"], r["author_name"], r["time"], r["rating"], r["kind"]) for r in got} == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_words_match_python(spark, scale):
    from tests.conftest import data_root
    sf_mid = f"{data_root()}/{scale}"
    lake = read_table(spark, sf_mid, "review_lake").select(
        "place_id", "author_name", "time", "rating", "text").collect()
    counts = {}
    for key in {tuple(r) for r in lake if r["rating"] is not None and r["text"] is not None}:
        for t in set(pyref.tokens(key[4])):
            counts[(key[3], t)] = counts.get((key[3], t), 0) + 1
    expected = []
    for rating in {k[0] for k in counts}:
        ranked = sorted(((-c, t) for (rt, t), c in counts.items() if rt == rating))[:10]
        expected += [(rating, i + 1, t, -c) for i, (c, t) in enumerate(ranked)]
    got = [tuple(r) for r in T.frequent_words_by_rating(spark, sf_mid).collect()]
    assert sorted(got) == sorted(expected)
