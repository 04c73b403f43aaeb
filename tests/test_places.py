"""Flattening responses, place cities, name resolution and the radius join."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from placelens.functions import places as P
from placelens.operators import spatial as SP
from placelens.plans import catalog as C
from placelens.plans import responses as RS
from placelens.sources.tables import read_table
from tests import pyref
from tests.compare import assert_same_rows


def test_city_and_address_cases(spark):
    comps = "array<struct<short_name:string>>"
    df = spark.createDataFrame([
        ([("1",), ("Main St",), ("Lyon",)], '<span class="locality">St. John&#39;s</span>'),
        ([("1",), ("Main St",)], "<span class=\"region\">X</span>"),
        (None, None),
        ([("1",), ("Main St",), ("Lyon",)], '<span class="locality"><b>A&amp;lt;B</b> &#233;&#xE9;</span>'),
    ], f"c {comps}, h string")
    got = df.select(P.city_from_components("c"), P.city_from_address_html("h"), P.format_address("c")).collect()
    assert [tuple(r) for r in got] == [
        ("Lyon", "St. John's", "1 Main St Lyon"), ("Unknown", "Unknown", "1 Main St"),
        ("Unknown", "Unknown", ""), ("Lyon", "A&lt;B éé", "1 Main St Lyon")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flatten_matches_python(spark, scale):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{scale}"
    raw = read_table(spark, data_dir, "place_responses").collect()
    direct, nearby = [], []
    for r in raw:
        res = r["result"]
        if r["status"] != "OK" or res is None or not res["reviews"]:
            continue
        for i, rv in enumerate(res["reviews"]):
            base = (res["place_id"], res["name"], None if res["types"] is None else list(res["types"]),
                    res["user_ratings_total"], res["geometry"]["location"]["lat"] if res["geometry"] else None,
                    res["geometry"]["location"]["lng"] if res["geometry"] else None)
            when = (None if rv["time"] is None
                    else dt.datetime.fromtimestamp(rv["time"], dt.timezone.utc).replace(tzinfo=None))
            tail = (when, rv["author_name"], rv["author_url"])
            if r["producer"] in ("direct", "refresh"):
                text = "None" if rv["text"] is None else rv["text"].replace("\n", "")
                flags = tuple(bool(res[f]) if res[f] is not None else False for f in pyref.FLAGS)
                direct.append((r["response_id"], i, pyref.city_direct(res["address_components"]), *base,
                               *flags, *tail, text, rv["rating"]))
            elif r["producer"] == "nearby":
                t = rv["text"]
                text = "NA" if t is None or t.strip() == "" else t.replace("\n", "")
                flags = tuple(res[f] for f in pyref.FLAGS)
                nearby.append((r["response_id"], i, pyref.city_nearby(res["adr_address"]), *base,
                               *flags, *tail, text, rv["rating"]))
    assert_same_rows([tuple(r) for r in RS.flatten_direct(spark, data_dir).collect()], direct, context="direct")
    assert_same_rows([tuple(r) for r in RS.flatten_nearby(spark, data_dir).collect()], nearby, context="nearby")
    assert RS.union_feeds(spark, data_dir).count() == len(direct) + len(nearby)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_place_cities_match_python(spark, scale):
    from tests.conftest import data_root
    sf_mid = f"{data_root()}/{scale}"
    raw = read_table(spark, sf_mid, "places").collect()
    expected = [(r["place_id"], pyref.city_direct(r["address_components"]), pyref.city_nearby(r["adr_address"]),
                 " ".join(c["short_name"] for c in r["address_components"] if c["short_name"] is not None),
                 r["types"][0] if r["types"] else None) for r in raw]
    assert_same_rows([tuple(r) for r in C.place_cities(spark, sf_mid).collect()], expected)


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, h)))


def test_radius_join_cases(spark):
    cases = [((0.0, 0.0), (0.0, 0.0), True), ((0.0, 0.0), (0.0134, 0.0), True), ((0.0, 0.0), (0.0135, 0.0), False),
             ((60.0, 0.0), (60.0, 0.026), True), ((0.0, 179.995), (0.0, -179.995), True),
             ((89.995, 0.0), (89.995, 180.0), True)]
    schema = "id string, lat double, lng double"
    anchors = spark.createDataFrame([(f"a{i}", a[0], a[1]) for i, (a, _, _) in enumerate(cases)], schema)
    targets = spark.createDataFrame([(f"t{i}", t[0], t[1]) for i, (_, t, _) in enumerate(cases)], schema)
    got = {(r["anchor_id"][1:], r["place_id"][1:]) for r in SP.radius_pairs(anchors, targets, 1500.0).collect()}
    for i, (a, t, kept) in enumerate(cases):
        assert ((str(i), str(i)) in got) == kept, (a, t)


def _brute_pairs(places, radius=1500.0, restaurants_only=True):
    pts = [(r["place_id"], (r["geometry"]["location"]["lat"], r["geometry"]["location"]["lng"]),
            bool(r["types"] and "restaurant" in r["types"])) for r in places]
    out = set()
    for a, pa, _ in pts:
        for t, pt, is_r in pts:
            if (is_r or not restaurants_only) and _haversine(pa, pt) <= radius:
                out.add((a, t))
    return out


def test_grid_join_equals_brute_force(spark, sf_mid):
    places = read_table(spark, sf_mid, "places").collect()
    got = {(r["anchor_id"], r["place_id"]) for r in C.nearby_places(spark, sf_mid).collect()}
    assert got == _brute_pairs(places)


def test_grid_join_dense_random_points(spark):
    import random
    rnd = random.Random(7)
    # Made-up points clustered near the pole, the date line and a city.
    centres = [(89.99, 0.0), (0.0, 179.999), (51.5, -0.1)]
    pts = [(f"p{i}", c[0] + rnd.uniform(-0.02, 0.02), ((c[1] + rnd.uniform(-0.03, 0.03) + 180) % 360) - 180)
           for i, c in enumerate(centres * 60)]
    pts = [(i, max(-90.0, min(90.0, la)), lo) for i, la, lo in pts]
    df = spark.createDataFrame(pts, "id string, lat double, lng double")
    got = {(r["anchor_id"], r["place_id"]) for r in SP.radius_pairs(df, df, 1500.0).collect()}
    want = {(a, b) for a, la, lo in pts for b, lb, lob in pts if _haversine((la, lo), (lb, lob)) <= 1500.0}
    assert got == want


def test_crowded_cube_is_spread_over_tasks(spark):
    n = 1500
    # Places within about 300 m of each other, made up for the test.
    df = spark.range(n).select(F.concat(F.lit("p"), "id").alias("id"), (F.lit(10.001) + F.col("id") % 40 * 5e-5).alias("lat"),
                               (F.lit(20.001) + F.floor(F.col("id") / 40) * 5e-5).alias("lng"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = SP.radius_pairs(df, df, 1500.0).groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(r["count"] for r in tasks) == n * n
    assert len(tasks) > 1


def test_top_nearby_and_competition(spark, sf_mid):
    pairs = [tuple(r) for r in C.nearby_places(spark, sf_mid).collect()]
    by_anchor = {}
    for a, p, d in pairs:
        by_anchor.setdefault(a, []).append((round(d, 3), p, d))
    expected = []
    for a, lst in by_anchor.items():
        for k, (_, p, d) in enumerate(sorted(lst)[:20]):
            expected.append((a, k + 1, p, d))
    assert_same_rows([tuple(r) for r in C.top_nearby(spark, sf_mid).collect()], expected)


def test_clusters_match_union_find(spark, sf_mid):
    places = read_table(spark, sf_mid, "places").collect()
    parent = {r["place_id"]: r["place_id"] for r in places}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in _brute_pairs(places, restaurants_only=False):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    expected = [(p, min(m), len(m)) for m in members.values() for p in m]
    assert_same_rows([tuple(r) for r in C.nearby_place_clusters(spark, sf_mid).collect()], expected)


def test_connected_components_on_a_long_chain(spark):
    n = 200
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n)], "id string")
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n - 1) if i != 99],
                                  "src string, dst string")
    labels = {r["id"]: r["label"] for r in SP.connected_components(nodes, edges).collect()}
    assert all(labels[f"n{i:04d}"] == ("n0000" if i < 100 else "n0100") for i in range(n))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resolve_matches_python(spark, scale):
    from tests.conftest import data_root
    sf_mid = f"{data_root()}/{scale}"
    places = read_table(spark, sf_mid, "places").collect()
    reqs = read_table(spark, sf_mid, "chat_requests").where(F.col("command").isin("add", "nearby")).collect()
    info = []
    for p in places:
        city = p["address_components"][2]["short_name"] if len(p["address_components"]) >= 3 else None
        toks = set(pyref.tokens(p["name"]) or []) | set(pyref.tokens(city) or [])
        info.append((p, toks))
    expected = []
    for r in reqs:
        q = (r["text"] or "").strip()
        qt = set(pyref.tokens(q))
        cands = [p for p, toks in info if qt and qt <= toks]
        if cands:
            best = sorted(cands, key=lambda p: (p["name"].strip().lower() != q.lower(),
                                                p["user_ratings_total"] is None, -(p["user_ratings_total"] or 0),
                                                p["place_id"]))[0]
            expected.append((r["request_id"], q, True, best["place_id"], best["name"],
                             " ".join(c["short_name"] for c in best["address_components"]),
                             best["geometry"]["location"]["lat"], best["geometry"]["location"]["lng"]))
        else:
            expected.append((r["request_id"], q, False, None, None, None, None, None))
    assert_same_rows([tuple(r) for r in C.resolve_places(spark, sf_mid).collect()], expected)


def test_connected_components_random_graph(spark):
    import random
    rnd = random.Random(5)
    # Made-up random graph: 400 nodes, sparse edges, many components.
    ids = [f"v{rnd.randrange(10**6):06d}" for _ in range(400)]
    ids = sorted(set(ids))
    edges = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(300)]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r["id"]: r["label"] for r in SP.connected_components(nodes, e).collect()}
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    assert got == {i: min(m) for m in members.values() for i in m}


def test_blank_text_and_payload_helpers(spark):
    from placelens.functions.text import fill_blank_text, strip_newlines
    from placelens.functions.wire import one_value, parse_json_payload
    # Made-up texts: NULL, empty, a tab and a line feed, and two words split by a line feed.
    df = spark.createDataFrame([(None,), ("",), ("\t\n",), ("good\nfood",)], "t string")
    got = [tuple(r) for r in df.select(fill_blank_text("t"), strip_newlines("t")).collect()]
    assert got == [("NA", None), ("NA", ""), ("NA", "\t"), ("good\nfood", "goodfood")]
    p = spark.createDataFrame([('[{"name": "a"}]',), ('[{"name": "a"}, 3]',), ("{bad",)], "p string")
    sizes = [r[0] for r in p.select(F.size(one_value(parse_json_payload("p")))).collect()]
    assert sizes[0] == 1 and sizes[1] in (None, -1) and sizes[2] in (None, -1)
