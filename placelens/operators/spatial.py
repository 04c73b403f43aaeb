"""Radius joins and neighbourhoods of places.

Distances are great-circle (haversine) on a sphere of radius 6,371,008.8 m.
A plain distance condition would make Spark compare every pair of places.
Instead each point is placed on the sphere in Cartesian x, y, z and bucketed
into cubes whose side is the radius.  Two points within the radius along the
surface are within it along the chord, so their cubes differ by at most one
step on each axis: one side is copied to its 27 surrounding cubes, the sides
meet in an equi-join on the cube, and the exact distance filters the pairs.
This holds at the poles and across longitude 180, where latitude/longitude
grids break down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.places import has_type
from placelens.operators.ordering import top_k_by_order
from placelens.session import work_root

EARTH_RADIUS_M = 6371008.8

#: Anchors of one cube that a task compares with their surroundings.
ANCHORS_PER_SLICE = 512


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _cube(lat: Column, lon: Column, side_m: float) -> Column:
    p, l = F.radians(lat), F.radians(lon)
    x = F.lit(EARTH_RADIUS_M) * F.cos(p) * F.cos(l)
    y = F.lit(EARTH_RADIUS_M) * F.cos(p) * F.sin(l)
    z = F.lit(EARTH_RADIUS_M) * F.sin(p)
    return F.struct(*[F.floor(c / side_m).alias(n) for n, c in (("x", x), ("y", y), ("z", z))])


def _around(cube: Column) -> Column:
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    return F.flatten(F.transform(steps, lambda dx: F.flatten(F.transform(steps, lambda dy: F.transform(
        steps, lambda dz: F.struct((cube["x"] + dx).alias("x"), (cube["y"] + dy).alias("y"),
                                   (cube["z"] + dz).alias("z")))))))


def points(places: DataFrame, id_col: str = "place_id") -> DataFrame:
    """(id, lat, lng) of places with coordinates."""
    return places.select(
        F.col(id_col).alias("id"), F.col("geometry.location.lat").alias("lat"),
        F.col("geometry.location.lng").alias("lng")).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())


def radius_pairs(anchors: DataFrame, targets: DataFrame, radius_m: float = 1500.0) -> DataFrame:
    """All (anchor_id, place_id, distance_m) with distance at most ``radius_m``.

    Both inputs are (id, lat, lng).  Targets are copied to neighbouring cubes.
    The anchors of a crowded cube are dealt over slices, each of which meets all
    of the cube's targets, so that no task builds all pairs of a city centre.
    """
    a = anchors.select(F.col("id").alias("anchor_id"), F.col("lat").alias("alat"), F.col("lng").alias("alng"),
                       _cube(F.col("lat"), F.col("lng"), radius_m).alias("cube"))
    t = targets.select(F.col("id").alias("place_id"), "lat", "lng",
                       F.explode(_around(_cube(F.col("lat"), F.col("lng"), radius_m))).alias("cube"))
    d = haversine_m(F.col("alat"), F.col("alng"), F.col("lat"), F.col("lng"))
    slices = F.ceil(F.count(F.lit(1)) / ANCHORS_PER_SLICE).cast("int")
    crowded = a.groupBy("cube").agg(slices.alias("slices")).where("slices > 1")
    a = a.join(crowded, "cube", "left").withColumn(
        "slice", F.pmod(F.xxhash64("anchor_id", "alat", "alng"), F.coalesce("slices", F.lit(1))).cast("int")).drop("slices")
    t = t.join(crowded, "cube", "left").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))).drop("slices")
    # A fixed number of partitions: adaptive execution would merge slices, which are
    # small in bytes however many pairs they make.
    a = a.repartition(int(a.sparkSession.conf.get("spark.sql.shuffle.partitions")), "cube", "slice")
    # Spark's size estimate leaves out that each target is there 27 times or more: joined
    # by merging, they are never gathered in one process.
    return (a.join(t.hint("merge"), ["cube", "slice"]).withColumn("distance_m", d).where(F.col("distance_m") <= radius_m)
            .select("anchor_id", "place_id", "distance_m"))


def nearby_places(places: DataFrame, radius_m: float = 1500.0, place_type: str = "restaurant",
                  anchors: DataFrame | None = None) -> DataFrame:
    """For each anchor (default: every place), the places of ``place_type``
    within ``radius_m``; an anchor of that type finds itself at distance 0."""
    targets = points(places.where(has_type("types", place_type)))
    return radius_pairs(points(places) if anchors is None else anchors, targets, radius_m)


def top_nearby(pairs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest pairs per anchor (distance rounded to millimetres, then
    place id), ranked from 1."""
    order = [F.round("distance_m", 3), F.col("place_id")]
    return top_k_by_order(pairs, ["anchor_id"], order, k).select(
        "anchor_id", F.col("rank").cast("int").alias("rank"), "place_id", "distance_m")


def competition(places: DataFrame, pairs: DataFrame, place_type: str = "restaurant") -> DataFrame:
    """Per place of ``place_type``: other such places nearby and the rating gap."""
    own = places.where(has_type("types", place_type)).select("place_id", F.col("rating").alias("own_rating"))
    rating = places.select(F.col("place_id").alias("other"), F.col("rating").alias("other_rating"))
    others = (pairs.where(F.col("anchor_id") != F.col("place_id"))
              .join(own.select(F.col("place_id").alias("anchor_id")), "anchor_id", "left_semi")
              .select("anchor_id", F.col("place_id").alias("other")).join(rating, "other", "left"))
    stats = others.groupBy("anchor_id").agg(
        F.count(F.lit(1)).alias("competitors"), F.avg("other_rating").alias("competitor_rating_mean"))
    out = own.join(stats.withColumnRenamed("anchor_id", "place_id"), "place_id", "left")
    return out.select(
        "place_id", F.coalesce("competitors", F.lit(0)).alias("competitors"), "own_rating",
        "competitor_rating_mean", (F.col("own_rating") - F.col("competitor_rating_mean")).alias("rating_gap"))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label each node with the least node id of its connected component.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) turn the edge set into
    stars around each component's least id in a logarithmic number of rounds.
    Each round is a few aggregations and joins; the edge set is checkpointed
    between rounds so the plan does not grow with the round count.

    ``nodes`` has ``id``; ``edges`` has ``src`` and ``dst``.
    """
    spark = nodes.sparkSession
    work_root(spark)
    e = (edges.where(F.col("src") != F.col("dst"))
         .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct())
    e = e.checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every edge joins a node (v) to its component's least id (u).
    labels = e.select(F.col("v").alias("id"), F.col("u").alias("label")).unionByName(
        e.select(F.col("u").alias("id"), F.col("u").alias("label"))).distinct()
    out = nodes.select("id").distinct().join(labels, "id", "left").select(
        "id", F.coalesce("label", "id").alias("label"))
    return out


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge joins a centre (``u``) to a leaf (``v``), no node is
    both, and no leaf has two centres.  Each star is then a whole component
    whose centre is its least id.  One aggregation decides it."""
    roles = e.select(F.col("u").alias("n"), F.lit(1).alias("centre"), F.lit(0).alias("leaf")).unionByName(
        e.select(F.col("v").alias("n"), F.lit(0).alias("centre"), F.lit(1).alias("leaf")))
    counts = roles.groupBy("n").agg(F.sum("centre").alias("c"), F.sum("leaf").alias("l"))
    bad = counts.where((F.col("l") > 1) | ((F.col("l") >= 1) & (F.col("c") >= 1)))
    return bad.limit(1).count() == 0


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        e.select(F.col("v").alias("a"), F.col("u").alias("b")))


def _large_star(e: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the least of its neighbourhood."""
    d = _both_ways(e)
    m = d.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    out = d.where(F.col("b") > F.col("a")).join(m, "a").select(F.col("b").alias("x"), F.col("m").alias("y"))
    return out.select(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v")).where(
        F.col("u") != F.col("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the least of them."""
    d = _both_ways(e).where(F.col("b") < F.col("a"))
    m = d.groupBy("a").agg(F.min("b").alias("m"))
    linked = d.join(m, "a").select(F.col("b").alias("x"), F.col("m").alias("y"))
    selfs = m.select(F.col("a").alias("x"), F.col("m").alias("y"))
    out = linked.unionByName(selfs)
    return out.select(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v")).where(
        F.col("u") != F.col("v")).distinct()


def clusters(places: DataFrame, radius_m: float = 1500.0) -> DataFrame:
    """Neighbourhoods: components of places linked within ``radius_m``.

    Places in one cube of a third of the radius are all linked, so the least id
    of each cube stands for them: a city centre gives a link for each two of its
    cubes that have one, not for each two of its places.
    """
    pts = points(places).withColumn("cube", _cube(F.col("lat"), F.col("lng"), radius_m / 3))
    hubs = pts.groupBy("cube").agg(F.min("id").alias("hub"))
    held = pts.join(hubs, "cube").select("id", "hub", "lat", "lng")
    by_hub = held.select(F.col("hub").alias("id"), "lat", "lng")
    links = radius_pairs(by_hub, by_hub, radius_m).where("anchor_id < place_id").select(
        F.col("anchor_id").alias("src"), F.col("place_id").alias("dst")).distinct()
    comp = connected_components(places.select(F.col("place_id").alias("id")),
                                links.unionByName(held.select(F.col("hub").alias("src"), F.col("id").alias("dst"))))
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "label").select(
        F.col("id").alias("place_id"), F.col("label").alias("cluster_id"), "cluster_size")


def sentiment_comparison(places: DataFrame, pairs: DataFrame, scores: DataFrame,
                         place_type: str = "restaurant") -> DataFrame:
    """Per place of ``place_type``: its mean review polarity against that of the
    other such places nearby.

    ``scores`` has one row per place with ``polarity_mean_score`` (for example
    the scoreboard of the review lake); neighbours without a score are counted
    but not averaged.
    """
    own = places.where(has_type("types", place_type)).select("place_id")
    score = scores.select("place_id", F.col("polarity_mean_score").alias("polarity"))
    others = (pairs.where(F.col("anchor_id") != F.col("place_id"))
              .join(own.select(F.col("place_id").alias("anchor_id")), "anchor_id", "left_semi")
              .join(own, "place_id", "left_semi")
              .join(score, "place_id", "left"))
    stats = others.groupBy("anchor_id").agg(
        F.count(F.lit(1)).alias("neighbours"), F.avg("polarity").alias("neighbour_polarity_mean"))
    out = (own.join(score, "place_id", "left")
           .join(stats.withColumnRenamed("anchor_id", "place_id"), "place_id", "left"))
    return out.select(
        "place_id", F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
        F.col("polarity").alias("own_polarity"), "neighbour_polarity_mean",
        (F.col("polarity") - F.col("neighbour_polarity_mean")).alias("polarity_gap"))
