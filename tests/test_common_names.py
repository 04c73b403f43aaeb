"""Large catalogs: many places that share words, and many at one spot.  All places are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from placelens.operators import resolve as R
from placelens.operators import spatial as SP

COMPONENTS = "array<struct<long_name string, short_name string, types array<string>>>"


def test_queries_of_common_words_do_not_meet_all_their_places(spark, monkeypatch):
    places = spark.range(400).select(
        F.format_string("p%03d", "id").alias("place_id"), F.concat(F.lit("Olive Tree Bar "), "id").alias("name"),
        F.col("id").cast("int").alias("user_ratings_total"), F.lit(None).cast(COMPONENTS).alias("address_components"))
    asked = ["olive", "Tree", "olive tree", "TREE olive", "bar tree", "olive tree bar 7", "7 bar olive", "olive palm", "?"]
    compared, first = [], R.first_by_order

    def counted(df, keys, *rest):
        compared.append(df.count() if keys == ["query"] else 0)
        return first(df, keys, *rest)

    monkeypatch.setattr(R, "first_by_order", counted)
    got = {r["query"]: r["place_id"] for r in R.resolve(spark.createDataFrame([(q,) for q in asked], "query string"), places).collect()}
    assert got == {**{q: "p399" for q in asked[:5]}, "olive tree bar 7": "p007", "7 bar olive": "p007"}
    assert max(compared) < 50


def test_places_at_one_spot_give_few_links(spark, monkeypatch):
    places = spark.range(300).select(
        F.format_string("p%03d", "id").alias("place_id"),
        F.struct(F.struct((F.lit(10.0) + F.col("id") * 1e-5).alias("lat"), F.lit(20.0).alias("lng")).alias("location")).alias("geometry"))
    links, components = [], SP.connected_components

    def counted(nodes, edges):
        links.append(edges.count())
        return components(nodes, edges)

    monkeypatch.setattr(SP, "connected_components", counted)
    assert {tuple(r) for r in SP.clusters(places).select("cluster_id", "cluster_size").collect()} == {("p000", 300)}
    assert links[0] < 3 * 300
