"""Word polarities learned from reviews."""

from __future__ import annotations

from collections import defaultdict

from placelens.operators.text_analysis import learned_polarity
from placelens.plans import text as TX
from placelens.sources.tables import read_table
from tests import pyref
from tests.compare import assert_same_rows


def test_learned_polarity(spark, sf_mid):
    lexicon = pyref.merged_lexicon([tuple(r) for r in read_table(spark, sf_mid, "sentiment_lexicon").select(
        "word", "polarity", "subjectivity", "intensity").collect()])
    hits = {w: e[0] for w, e in lexicon.items() if e[2] is None}
    heard, texts = defaultdict(list), defaultdict(int)
    for (text,) in read_table(spark, sf_mid, "review_lake").where("text is not null and text != 'NA'").select("text").distinct().collect():
        words = set(pyref.tokens(text))
        for w in words:
            texts[w] += 1
            others = [hits[o] for o in words if o in hits and o != w]
            if others:
                heard[w].append(sum(others) / len(others))
    common = [w for w, n in texts.items() if n >= 20 and (w in hits or w not in lexicon)]
    means = {w: sum(heard[w]) / len(heard[w]) for w in common if heard[w]}
    usual = sum(means.values()) / len(means)
    want = [(w, texts[w], w in hits, max(-1.0, min(1.0, means[w] - usual)) if w in means else 0.0) for w in common]
    got = [tuple(r) for r in TX.learned_word_polarity(spark, sf_mid).collect()]
    assert_same_rows(got, want)

    # Lexicon words, which never see their own entry, get the right sign and order.
    good = [p for w, _, known, p in got if known and hits[w] >= 0.3]
    bad = [p for w, _, known, p in got if known and hits[w] <= -0.3]
    assert len(good) >= 10 and len(bad) >= 10
    assert sum(p > 0 for p in good) >= 0.8 * len(good) and sum(p < 0 for p in bad) >= 0.8 * len(bad)
    assert sum(g > b for g in good for b in bad) >= 0.9 * len(good) * len(bad)


def test_no_reviews_teach_nothing(spark, sf_small):
    lake = read_table(spark, sf_small, "review_lake").where("false")
    assert learned_polarity(lake, TX.lexicon(spark, sf_small)).count() == 0
