"""Which texts are compared in the search for copied reviews."""

from __future__ import annotations

from itertools import combinations

from placelens.operators.copies import texts_that_meet, with_bands
from tests import pyref


def test_texts_with_common_phrases_part_early(spark):
    # Made-up reviews: four of seven stock phrases each, one review of every three with a word added.
    phrases = [f"{a} {b} and {c} {d} on day {i}" for i, (a, b, c, d) in enumerate(
        zip("good bad warm cold fine slow nice".split(), "soup wine fish rice cake beer tea".split(),
            "tall small green old new red blue".split(), "chairs tables walls rooms doors lamps cups".split()))]
    texts = [". ".join(p) for p in combinations(phrases, 4)]
    texts += [f"{t} indeed" for t in texts[::3]]
    sets = []
    for t in texts:
        toks = pyref.tokens(t)
        sets.append(set(zip(toks, toks[1:], toks[2:])))
    alike = {(i, j) for i, j in combinations(range(len(texts)), 2) if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])}
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    met = {tuple(r) for r in texts_that_meet(with_bands(rows)).collect()}
    assert alike and alike <= met and len(met) <= 2 * len(alike)
