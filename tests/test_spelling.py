"""Misspelt names against a letter-by-letter comparison with every name."""

from __future__ import annotations

import pytest

from placelens.operators.spelling import nearest_names, resolve_misspelt

PLACES = """place_id string, name string, user_ratings_total int,
            address_components array<struct<long_name string, short_name string, types array<string>>>"""
# Names made up for the test: a chain, an accent, an emoji, one longer than the part that names meet on.
NAMES = [("a", "Olive Tree", 5), ("b", "olive tree ", 9), ("c", "Olive Treat", 50), ("d", "Café 😀 Noir", None),
         ("e", "x" * 60 + " grill", 1), ("f", "Bo", 3), ("g", None, 3), ("h", "", 3), ("i", "Olive Tres", None)]


@pytest.fixture(scope="module")
def places(spark):
    return spark.createDataFrame([(*n, None) for n in NAMES], PLACES)


@pytest.mark.parametrize("query, place, edits", [
    ("Olive Tree", "b", 0), ("tree", "b", 0), ("Olve Tree", "b", 1), ("lOive tree", "b", 2), ("OliveTre", "b", 2),
    ("Olive Treet", "c", 1), ("Cafe 😀 Noi", "d", 2), ("Café 😁 Noir", "d", 0), ("x" * 58 + " grill", "e", 2), ("x" * 57 + " grill", None, None),
    ("B", "f", 1), ("_", "h", 1), ("?!", None, None), ("", None, None), ("Olive Forest", None, None)])
def test_nearest_name(spark, places, query, place, edits):
    got = resolve_misspelt(spark.createDataFrame([(1, query), (2, query)], "request_id long, query string"), places).collect()
    assert len(got) == 2
    assert {(r["place_id"], r["edits"]) for r in got} == {(place, edits)}


def test_no_query_is_compared_with_every_name(spark, places):
    asked = spark.createDataFrame([(1, "Olve Tree")], "request_id long, query string")
    plan = resolve_misspelt(asked, places)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_forms_of_names_are_not_gathered_in_one_process(spark, places):
    asked = spark.createDataFrame([("Olve Tree",)], "query string")
    plan = nearest_names(asked, places)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [form" in plan and "BroadcastHashJoin [form" not in plan
