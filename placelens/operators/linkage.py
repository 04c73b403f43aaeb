"""Finds places that are listed under several ids.

Pairs of listings close to each other are compared by name, distance and types,
each on a few levels of agreement.  How much a level says is learned without
known pairs: expectation maximisation splits the pairs into two kinds, same
place and different places, so that the three comparisons are as independent
as can be within each kind.  The pairs are counted by their levels first, so
the learning works on a table of a few dozen rows whatever the catalog's size.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.text import strip_outer_space
from placelens.operators.spatial import points, radius_pairs

#: Listings further apart than this, in metres, aren't compared.
APART_M = 100.0
#: Levels of agreement of each comparison, from 0 for the least.
LEVELS = {"name": 4, "distance": 4, "types": 3}
_ROUNDS = 500


def compared(listings: DataFrame) -> DataFrame:
    """Close pairs (``place_a`` before ``place_b``) with their level for each of ``LEVELS``."""
    near = points(listings)
    pairs = radius_pairs(near, near, APART_M).where("anchor_id < place_id")
    known = listings.select("place_id", F.lower(strip_outer_space("name")).alias("n"), F.array_sort("types").alias("t"))
    a = known.select(F.col("place_id").alias("anchor_id"), F.col("n").alias("na"), F.col("t").alias("ta"))
    both = pairs.join(a, "anchor_id").join(known, "place_id")
    off, length = F.levenshtein("na", "n"), F.greatest(F.length("na"), F.length("n"))
    name = F.when(off == 0, 3).when(off <= 2, 2).when(off * 3 <= length, 1).otherwise(0)
    types = F.when(F.col("ta").isNull() | F.col("t").isNull(), 1).when(F.col("ta") == F.col("t"), 2).otherwise(0)
    distance = F.least(F.lit(3), F.floor((APART_M - F.col("distance_m")) * 4 / APART_M)).cast("int")
    return both.select(F.col("anchor_id").alias("place_a"), F.col("place_id").alias("place_b"),
                       name.alias("name"), distance.alias("distance"), types.alias("types"))


def learned_matches(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """For each combination of levels, the probability that such a pair is one place."""
    total, sizes = sum(counts.values()), list(LEVELS.values())
    # At first the higher of two levels speaks for one place, the lower against it.
    same = [[2.0 ** k / (2 ** n - 1) for k in range(n)] for n in sizes]
    other = [list(reversed(levels)) for levels in same]
    share, found = 0.5, {}
    for _ in range(_ROUNDS if total else 0):
        old = found
        found = {}
        for levels in counts:
            yes = share * prod(p[k] for p, k in zip(same, levels))
            no = (1 - share) * prod(p[k] for p, k in zip(other, levels))
            found[levels] = yes / (yes + no)
        matches = sum(n * found[levels] for levels, n in counts.items())
        share = (matches + 1) / (total + 2)
        for j, size in enumerate(sizes):
            for k in range(size):  # a level never seen keeps a small chance
                yes = sum(n * found[x] for x, n in counts.items() if x[j] == k)
                no = sum(n * (1 - found[x]) for x, n in counts.items() if x[j] == k)
                same[j][k] = (yes + 0.1) / (matches + 0.1 * size)
                other[j][k] = (no + 0.1) / (total - matches + 0.1 * size)
        if old and max(abs(found[x] - old[x]) for x in found) < 1e-9:
            break
    return found


def same_places(listings: DataFrame, at_least: float = 0.5) -> DataFrame:
    """Pairs of listings that are one place with a probability ``p_match`` of ``at_least`` so much.

    ``listings`` has ``place_id``, ``name``, ``types`` and ``geometry``.
    """
    pairs = compared(listings)
    counts = {tuple(r)[:-1]: r["n"] for r in pairs.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("n")).collect()}
    learned = [(*levels, p) for levels, p in learned_matches(counts).items() if p >= at_least]
    chances = listings.sparkSession.createDataFrame(learned, ", ".join(f"{c} int" for c in LEVELS) + ", p_match double")
    return pairs.join(F.broadcast(chances), list(LEVELS)).select("place_a", "place_b", "p_match")
