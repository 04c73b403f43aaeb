"""Compact fingerprints that estimate how alike two texts are.

One-permutation MinHash: each run of five words is hashed once, the hash picks
one of ``BINS`` bins, and every bin keeps its least hash.  An empty bin borrows
from a bin found by a fixed sequence of probes, the same for every text.  Of
each bin ``BITS`` low-order bits are packed; the estimate takes chance matches
of so few bits out again.

A text with fewer than five words counts as one run, one without words has the
fingerprint of its own kind: like others without words, unlike all else.
Case matters; white space doesn't.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.words import mix, shingles, slices, words_of

BINS, BITS = 256, 8
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LEAST = -(1 << 63)


def _probes(rounds: int = 64) -> np.ndarray:
    """Which bin an empty bin looks at, by round."""
    seed = np.arange(rounds * BINS, dtype=np.uint64).reshape(rounds, BINS) + np.uint64(1)
    return (mix(seed) % np.uint64(BINS)).astype(np.int64)


_PROBES = _probes()


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``BINS`` bytes per text.  ``texts`` is a ``large_string`` array without NULLs."""
    doc, hashes = shingles(words_of(texts))
    least = np.full(len(texts) * BINS, _EMPTY)
    # Text, bin and value share a number, so one sort finds each bin's least value.
    shift = np.uint64(max(1, int(len(texts) * BINS - 1).bit_length()))
    at = doc.astype(np.uint64) * np.uint64(BINS) + hashes % np.uint64(BINS)
    keys = np.sort((at << (np.uint64(64) - shift)) | (hashes >> shift))
    slot = (keys >> (np.uint64(64) - shift)).astype(np.int64)
    lead = np.ones(len(slot), bool)
    lead[1:] = slot[1:] != slot[:-1]
    # Only bits that every slice length keeps may decide, or equal texts could differ.
    least[slot[lead]] = (keys[lead] << shift) >> np.uint64(32)
    return _filled(least.reshape(len(texts), BINS))


def _filled(least: np.ndarray) -> np.ndarray:
    """Fills empty bins and keeps the low-order bits of each."""
    full = least != _EMPTY
    out = least.copy()
    some = full.any(axis=1)
    for look in _PROBES:
        rows, bins = np.nonzero((out == _EMPTY) & some[:, None])
        if not len(rows):
            break
        out[rows, bins] = least[rows, look[bins]]
    rows, bins = np.nonzero((out == _EMPTY) & some[:, None])
    if len(rows):  # no probe hit: the first full bin
        out[rows, bins] = least[rows, full[rows].argmax(axis=1)]
    spread = mix(out + np.arange(1, BINS + 1, dtype=np.uint64))
    return np.where(some[:, None], (spread >> np.uint64(64 - BITS)).astype(np.uint8), 0)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the texts' word runs, row by row, from 0 to 1."""
    chance = 2.0 ** -BITS
    equal = (a == b).mean(axis=1)
    blank = (a == 0).all(axis=1), (b == 0).all(axis=1)
    found = np.clip((equal - chance) / (1 - chance), 0, 1)
    return np.where(blank[0] | blank[1], (blank[0] & blank[1]).astype(float), found)


def _hex(prints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in prints], pa.string())


def add_fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``fingerprint`` (hexadecimal), which replaces any of this name."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            yield pa.record_batch([part.column("row"), _hex(fingerprints(part.column("_text")))],
                                  ["row", "fingerprint"])

    kept = [docs[c] for c in docs.columns if c != "fingerprint"]
    rows = docs.select(F.struct(*kept).alias("row"), docs[text].alias("_text"))
    return rows.mapInArrow(added, f"row {rows.schema['row'].dataType.simpleString()}, fingerprint string").select(
        "row.*", "fingerprint")


def _in_turn(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The texts in blocks of neighbouring keys, largest key first.

    A block ends with the first row of the next one, marked ``lent``; the last
    block with the first row of all.  So each task finds every text's follower
    in its own rows.  The driver holds two numbers for each block.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.coalesce(docs[key], F.lit(_LEAST)).alias("id"))
    cuts = np.unique(ids.stat.approxQuantile("id", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []).astype(np.int64)

    @F.pandas_udf("int")
    def block_of(x: pd.Series) -> pd.Series:
        return pd.Series(len(cuts) - np.searchsorted(cuts, x.to_numpy(), "left"), dtype="int32")

    heads = {r["top"]: r["b"] for r in ids.groupBy(block_of("id").alias("b")).agg(F.max("id").alias("top")).collect()}
    order = sorted(heads, reverse=True)
    lent_to = {top: heads[order[i - 1]] for i, top in enumerate(order)}

    @F.pandas_udf("array<int>")
    def places(x: pd.Series) -> pd.Series:
        """Twice the row's own block, and for a block's first row twice the block before plus 1."""
        own = len(cuts) - np.searchsorted(cuts, x.to_numpy(), "left")
        return pd.Series([[2 * b] if i not in lent_to else [2 * b, 2 * lent_to[i] + 1] for i, b in zip(x, own.tolist())])

    rows = docs.select(F.coalesce(docs[key], F.lit(_LEAST)).alias("id"), docs[key].alias("key"), docs[text].alias("text"))
    return (rows.select(F.explode(places("id")).alias("place"), "id", "key", "text")
            .repartition(n, F.expr("place div 2")).sortWithinPartitions("place", F.desc("id"), F.desc("text")))


def compare_in_turn(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How stable the fingerprints are: each text against an edited version and its follower.

    Texts follow each other by descending ``key``, the first after the last; a
    NULL key comes last, rows with equal keys by descending text.  The edited
    version has the last third of the characters replaced by as many of the
    follower's first ones, or all it has.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for part in slices(batches):
            rows = list(zip(part.column("place").to_pylist(), part.column("key").to_pylist(), part.column("text").to_pylist()))
            rows = [held, *rows] if held else rows
            held = rows[-1]
            own = [i for i, (place, _, _) in enumerate(rows[:-1]) if place % 2 == 0]
            texts = [t for _, _, t in rows]
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][:len(texts[i]) // 3] for i in own]
            prints = fingerprints(pa.array(texts, pa.large_string()))
            changed = fingerprints(pa.array(edited, pa.large_string()))
            at = np.array(own, np.int64)
            yield pa.record_batch({
                key: pa.array([rows[i][1] for i in own], part.column("key").type),
                "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                "fingerprint": _hex(prints[at]), "edited_fingerprint": _hex(changed),
                "near_edited": pa.array(likeness(prints[at], changed)),
                "near_next": pa.array(likeness(prints[at], prints[at + 1]))})

    kind = docs.schema[key].dataType.simpleString()
    return _in_turn(docs, key, text).select("place", "key", "text").mapInArrow(
        compared, f"`{key}` {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double")
