"""Listings of one place, on small catalogs made up for the test."""

from __future__ import annotations

import re

from placelens.operators.linkage import compared, learned_matches, same_places

SCHEMA = "place_id string, name string, types array<string>, geometry struct<location struct<lat double, lng double>>"


def test_weights_are_learned_from_the_pairs():
    counts = {(3, 2, 2): 80, (2, 2, 2): 15, (0, 1, 0): 200, (0, 2, 0): 60, (0, 0, 2): 90, (1, 1, 0): 5}
    found = learned_matches(counts)
    assert min(found[3, 2, 2], found[2, 2, 2]) > 0.9 and max(found[0, 1, 0], found[0, 0, 2], found[1, 1, 0]) < 0.1
    assert learned_matches({}) == {}


def test_second_listings_among_neighbours(spark):
    words = ["Amber", "Birch", "Cedar", "Dune", "Ember", "Fjord", "Grove", "Heron"]
    rows = []
    for i in range(160):  # a street of places 40 m apart, every fourth listed twice
        name, at = f"{words[i % 8]} {words[i // 8 % 8]} {words[i * 3 % 7]}", i * 0.00036
        rows.append((f"a{i}", name, None if i % 9 == 0 else ["cafe" if i % 3 else "bar"], ((at, 0.0),)))
        if i % 4 == 0:
            rows.append((f"b{i}", name.upper() if i % 8 else name[:1] + name[2:], rows[-1][2], ((at + 0.0001, 0.0),)))
    rows += [("c", None, None, ((0.0, 0.0),)), ("d", "Nowhere", None, None)]
    got = {(r["place_a"], r["place_b"]) for r in same_places(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {(f"a{i}", f"b{i}") for i in range(0, 160, 4)}
    assert len(got & want) >= 0.9 * len(want) and len(got & want) >= 0.9 * len(got)
    assert same_places(spark.createDataFrame([], SCHEMA)).count() == 0


def test_surroundings_of_listings_are_not_gathered_in_one_process(spark):
    listings = spark.createDataFrame([("a", "Bar", None, ((0.0, 0.0),)), ("b", "Bar", None, ((0.0, 0.0),))], SCHEMA)
    plan = compared(listings)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[[^\]]*slice", plan) and not re.search(r"BroadcastHashJoin \[[^\]]*slice", plan)
