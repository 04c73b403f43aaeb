"""Picking one row per group by a fixed order, without windows.

``first_by_order`` keeps, for each key, the row that sorts first under an
order of several columns.  It is an aggregation of ``min(struct(...))``, so
Spark reduces each group inside every map task before the shuffle: a key that
holds a third of all rows still sends at most one row per task across the
network, where a window would send all of them to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.text import col_of

# An order term: (column, ascending).  NULLs always sort last.  A descending
# term must be numeric; pass ``F.unix_micros(ts)`` for a timestamp.
OrderTerm = tuple[str | Column, bool]


def sort_key(order: Sequence[OrderTerm]) -> Column:
    """A struct whose natural ascending order is ``order`` with NULLs last."""
    fields = []
    for k, (c, ascending) in enumerate(order):
        c = col_of(c)
        fields.append(c.isNull().alias(f"n{k}"))
        fields.append((c if ascending else -c).alias(f"v{k}"))
    return F.struct(*fields)


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[OrderTerm],
                   payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the ``payload`` of the row that sorts first by ``order``.

    Ties on the whole order resolve to the least payload, so the choice repeats.
    """
    best = F.min(F.struct(sort_key(order).alias("k"),
                          F.struct(*[F.col(p) for p in payload]).alias("v")))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.v.*")


def top_k_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                   rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per ``keys`` under ``order``, ranked from 1.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so at most ``k`` rows per key leave each map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
