"""A dataset's manifest: a tree of digests that shows which rows have changed.

Each row is a leaf.  Within a source, leaves stand in key order and every three
neighbours become one digest, until one is left; the sources' digests, in order
of their names, do the same up to a single root.  ``build`` stores the tree,
``climb`` then takes a digest for each row up the stored tree: if it arrives at
the root, the row is as it was.

A stored node row covers ``LEVELS`` levels, so holds 81 neighbours at most and
links to the row above it.  A recursive query joins each leaf with its node
row, adds the siblings on the way to the leaf's proof, folds its digest with
them, and goes on with the row above.

Digests are SHA-256 of lower-case hexadecimal text.  NULL is a source and a key
like others, and comes first.  Repeated rows are leaves of their own.  A single
row is its own root, with an empty proof.  An empty table has an empty tree.
Texts of any length count whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.session import run_folder

FOLD, LEVELS = 3, 4
SPAN = FOLD ** LEVELS
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

_WIDTH = 32  # bytes of a digest; a level is its digests side by side

#: The levels above ``hashes``, up to one digest where the tree ends here.
_LEVELS_ABOVE = f"""aggregate(sequence(1, {LEVELS}), array(hashes), (levels, k) ->
    IF(total <= {SPAN} AND length(element_at(levels, -1)) = {_WIDTH}, levels, concat(levels, array(unhex(array_join(
        transform(sequence(0, (length(element_at(levels, -1)) - 1) div {FOLD * _WIDTH}), i ->
            sha2(lower(hex(substring(element_at(levels, -1), {FOLD * _WIDTH} * i + 1, {FOLD * _WIDTH}))), 256)), ''))))))"""

# Where the siblings before and after ``a.slot`` lie in ``level``.
_BEFORE = f"substring(level, {_WIDTH} * (a.slot - a.slot % {FOLD}) + 1, {_WIDTH} * (a.slot % {FOLD}))"
_AFTER = f"substring(level, {_WIDTH} * (a.slot + 1) + 1, {_WIDTH} * ({FOLD} - 1 - a.slot % {FOLD}))"

#: Every step of a leaf is a row with the siblings passed in it; they are put together at the end.
_CLIMB = f"""
WITH RECURSIVE climb (mark, entry, step, node, slot, folded, passed, top) AS (
    SELECT mark, entry, 0, node, slot, now, X'', CAST(NULL AS BINARY) FROM {{leaves}}
    UNION ALL
    SELECT mark, nullif(entry, entry), step + 1, parent, parent_slot, way.folded, way.passed, top
    FROM (
        SELECT c.mark, c.entry, c.step, n.parent, n.parent_slot, element_at(n.levels, -1) AS top,
            aggregate(slice(n.levels, 1, size(n.levels) - 1),
                named_struct('slot', c.slot, 'folded', c.folded, 'passed', X''),
                (a, level) -> named_struct(
                    'slot', CAST(a.slot div {FOLD} AS INT),
                    'folded', unhex(sha2(lower(hex(concat({_BEFORE}, a.folded, {_AFTER}))), 256)),
                    'passed', concat(a.passed, {_BEFORE}, {_AFTER}))) AS way
        FROM climb c JOIN {{nodes}} n ON c.node = n.node)
)
SELECT max(entry) AS entry,
    lower(hex(max(top) FILTER (WHERE node.of_sources AND node.height = 0))) AS subroot,
    lower(hex(max(top) FILTER (WHERE node IS NULL))) AS root,
    lower(hex(max(folded) FILTER (WHERE node IS NULL))) AS folded_root,
    aggregate(array_sort(collect_list(struct(step, passed))), X'', (a, x) -> concat(a, x.passed)) AS proof
FROM climb GROUP BY mark"""


class Manifest(NamedTuple):
    """Stored tables: a row per leaf (``mark``, ``entry``, its ``node`` and ``slot`` there) and the node rows."""

    leaves: DataFrame
    nodes: DataFrame


def digest(columns: Sequence[Column]) -> Column:
    """The leaf of a row: each value with its length in bytes before it, ``-`` for NULL."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
                             for c in text)), 256)


def _placed(rows: DataFrame, order: list[str], at: str) -> DataFrame:
    """Numbers the rows of each ``tree`` from 0 in ``order`` as ``pos``, with their ``total``.

    Rows are dealt over tasks by range, so the largest tree is spread like any
    other; the number of rows in earlier tasks comes from one count for each
    task and tree.
    """
    by = ["tree", *order]
    rows.repartitionByRange(*by).sortWithinPartitions(*by).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")).write.parquet(at)
    rows = rows.sparkSession.read.parquet(at)
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    starts = parts.select("tree", "part", "first", F.sum("n").over(tree).alias("total"),
                          (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"))
    return rows.join(starts, ["tree", "part"]).withColumn("pos", F.col("row") - F.col("first") + F.col("before"))


def _node(pos: str = "pos", height: int = 0) -> Column:
    return F.struct(F.col("tree.of_sources").alias("of_sources"), F.col("tree.source").alias("source"),
                    F.lit(height).alias("height"), F.expr(f"{pos} div {SPAN}").alias("at"))


def _grown(level: DataFrame, at: str) -> DataFrame:
    """Node rows of all trees from their numbered leaves: ``tree``, ``node``, ``total``, ``pos`` and ``levels``."""
    spark, height = level.sparkSession, 0
    level = level.select("tree", "total", "pos", "hash")
    largest = level.agg(F.max("total")).first()[0] or 0
    while True:
        ordered = F.transform(F.sort_array(F.collect_list(F.struct("pos", "hash"))), lambda x: F.hex(x["hash"]))
        (level.groupBy("tree", "total", _node(height=height).alias("node")).agg(F.unhex(F.array_join(ordered, "")).alias("hashes"))
         .select("tree", "node", "total", F.expr(_LEVELS_ABOVE).alias("levels")).write.parquet(f"{at}/height={height}"))
        if largest <= SPAN:
            return spark.read.parquet(at).drop("height")
        level = spark.read.parquet(f"{at}/height={height}").where(F.col("total") > SPAN).select(
            "tree", F.expr(f"(total + {SPAN - 1}) div {SPAN}").alias("total"), F.col("node.at").alias("pos"),
            F.element_at("levels", -1).alias("hash"))
        largest, height = -(-largest // SPAN), height + 1


def _linked(nodes: DataFrame, tops: DataFrame | None) -> DataFrame:
    """Node rows with the row above each; ``tops`` tells where each source's last row goes on."""
    above = F.struct(F.col("node.of_sources").alias("of_sources"), F.col("node.source").alias("source"),
                     (F.col("node.height") + 1).alias("height"), F.expr(f"node.at div {SPAN}").alias("at"))
    inner = nodes.where(F.col("total") > SPAN).select(
        "node", "levels", above.alias("parent"), F.expr(f"CAST(node.at % {SPAN} AS INT)").alias("parent_slot"))
    last = nodes.where(F.col("total") <= SPAN)
    if tops is None:
        last = last.select("node", "levels", F.lit(None).cast(nodes.schema["node"].dataType).alias("parent"),
                           F.lit(None).cast("int").alias("parent_slot"))
    else:
        last = last.join(tops, F.col("node.source").eqNullSafe(F.col("source"))).select(
            "node", "levels", "parent", "parent_slot")
    return inner.unionByName(last)


def build(docs: DataFrame, columns: Sequence[str], key: str = "doc_id", source: str = "source",
          now: Column | None = None) -> Manifest:
    """Stores the tree over ``docs``, whose leaves cover ``columns``.

    ``entry`` holds each row's key and leaf.  ``now`` is the digest to climb
    with later, by default the leaf itself.
    """
    at = run_folder(docs.sparkSession, "manifest")
    leaf = F.unhex(digest([docs[c] for c in columns]))
    tree = F.struct(F.lit(False).alias("of_sources"), docs[source].alias("source"))
    docs.select(tree.alias("tree"), docs[key].alias("key"), leaf.alias("hash"),
                (leaf if now is None else F.coalesce(F.unhex(now), leaf)).alias("now"), F.monotonically_increasing_id().alias("mark")
                ).write.parquet(f"{at}/leaves")
    leaves = _placed(docs.sparkSession.read.parquet(f"{at}/leaves"), ["key", "hash", "mark"], f"{at}/sorted")
    nodes = _grown(leaves, f"{at}/nodes")
    whole = F.struct(F.lit(True).alias("of_sources"), F.lit(None).cast(docs.schema[source].dataType).alias("source"))
    subroots = nodes.where(F.col("total") <= SPAN).select(
        whole.alias("tree"), F.col("node.source").alias("source"), F.element_at("levels", -1).alias("hash"))
    sources = _placed(subroots, ["source"], f"{at}/sources")
    slot = F.expr(f"CAST(pos % {SPAN} AS INT)")
    tops = sources.select("source", _node().alias("parent"), slot.alias("parent_slot"))
    linked = _linked(nodes, tops).unionByName(_linked(_grown(sources, f"{at}/source_nodes"), None))
    linked.write.parquet(f"{at}/linked")
    entry = F.struct(F.col("key"), F.col("hash").alias("leaf"))
    return Manifest(leaves.select("mark", entry.alias("entry"), _node().alias("node"), slot.alias("slot"), "now"),
                    docs.sparkSession.read.parquet(f"{at}/linked"))


def climb(manifest: Manifest) -> DataFrame:
    """Per leaf: ``entry``, ``subroot``, ``root``, ``folded_root`` (where its digest ``now`` arrives) and ``proof``,
    its siblings' digests on the way.  Those in ``entry`` and ``proof`` are bytes.

    Spark's own limit on the rows of a recursive query is lifted while this one runs.
    """
    spark = manifest.leaves.sparkSession
    at, limit = run_folder(spark, "climb"), spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        spark.sql(_CLIMB, leaves=manifest.leaves, nodes=manifest.nodes).write.parquet(at)
    finally:
        spark.conf.set(_ROW_LIMIT, limit)
    return spark.read.parquet(at)
