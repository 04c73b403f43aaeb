"""Groups documents whose word sets are nearly equal.

A document's set holds its distinct runs of five words, A-Z lower-cased.  Two
documents link when their sets' Jaccard similarity is 0.8 or more; a group is
what links connect.  Documents with equal sets are one node from the start.

Candidates meet in tiles: sets of like size that agree in one of ``BANDS``
bands of MinHashes.  A linked pair meets in none with a probability under
1e-10.  Within a tile each set is first compared with one leader, then with the
most typical set, which joins the many copies of one text without comparing
them all.  Sets of a tile that are still apart are then compared with each
other.  Before any exact
comparison, hashed bitmaps bound the overlap from above: each bit in which two
bitmaps differ stands for at least one run that only one set has.

NULL texts and texts without words have empty sets and link with nothing.
Rows without an id can join a group but don't name it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from placelens.llm.words import mix, shingles, slices, whole_groups, words_of
from placelens.operators.spatial import connected_components
from placelens.session import run_folder

#: Percent of the union that the intersection must reach.
SIMILAR = 80
BANDS, ROWS = 48, 4
_BITMAP_WORDS = 16
#: Bits that say which sets are needed.  Their number is fixed; when it is small for the
#: corpus, more sets than needed are fetched, never fewer.
_NEEDED_BITS = 1 << 24


def _sets(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' distinct runs in ascending order, the first of each text, and a hash of each set."""
    doc, runs = shingles(words_of(part.column("text"), fold_case=True))
    order = np.lexsort((runs, doc))
    doc, runs = doc[order], runs[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (runs[1:] != runs[:-1])
    doc, runs = doc[fresh], runs[fresh]
    first = np.searchsorted(doc, np.arange(len(part) + 1))
    total = np.append(np.uint64(0), np.cumsum(mix(runs)))
    size = np.diff(first).astype(np.uint64)
    return runs, first, mix((total[first[1:]] - total[first[:-1]]) ^ (size << np.uint64(40)))


def _bands(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``BANDS`` keys for each (non-empty) set."""
    short = (runs >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(first) - 1, BANDS), np.uint64)
    salts = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32)
    for k in range(BANDS * ROWS):
        least = np.minimum.reduceat((short ^ salts[2 * k]) * (salts[2 * k + 1] | np.uint32(1)), first[:-1])
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + least + np.uint64(k + 1))
    return keys


def _bitmaps(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per set, bits that tell whether an odd number of its runs falls on them."""
    n, bits = len(first) - 1, _BITMAP_WORDS * 64
    at = np.repeat(np.arange(n), np.diff(first)) * bits + (runs % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(at, minlength=n * bits) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(n, bits), axis=1)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for part in slices(batches):
        runs, first, sets = _sets(part)
        size = np.diff(first)
        # Equal sets read by one task send their keys once.
        new = np.zeros(len(part), bool)
        for i in np.flatnonzero(size):
            if sets[i] not in seen:
                seen.add(sets[i])
                new[i] = True
        if len(seen) > 1 << 20:
            seen.clear()
        lead = np.flatnonzero(size)
        starts = np.append(first[lead], len(runs))
        keys, maps = np.zeros((len(part), BANDS), np.uint64), np.zeros((len(part), _BITMAP_WORDS * 8), np.uint8)
        if len(lead):
            keys[lead], maps[lead] = _bands(runs, starts), _bitmaps(runs, starts)
        offsets = np.append(0, np.cumsum(new * BANDS))
        yield pa.record_batch({
            "key": part.column("key"), "mark": part.column("mark"), "n": pa.array(size, pa.int64()),
            "set": pa.array(sets.view(np.int64)),
            "bands": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[new].reshape(-1).view(np.int64))),
            "bitmap": pa.array([m.tobytes() if k else None for m, k in zip(maps, new)], pa.binary())})


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows that share a band key, those of different sets, with a leader for each size band."""
    for batch in whole_groups(batches):
        band, sets, n = (c.to_numpy() for c in batch.columns)
        size = np.floor(np.log(n) / np.log(100 / SIMILAR)).astype(np.int64)
        order = np.lexsort((sets, size, band))
        band, sets, n, size = band[order], sets[order], n[order], size[order]
        fresh = np.ones(len(band), bool)
        fresh[1:] = (band[1:] != band[:-1]) | (sets[1:] != sets[:-1])
        band, sets, n, size = band[fresh], sets[fresh], n[fresh], size[fresh]
        new_band = np.ones(len(band), bool)
        new_band[1:] = band[1:] != band[:-1]
        first = np.flatnonzero(new_band)
        many = np.repeat(np.diff(np.append(first, len(band))) > 1, np.diff(np.append(first, len(band))))
        new_tile = new_band.copy()
        new_tile[1:] |= size[1:] != size[:-1]
        leader = sets[np.maximum.accumulate(np.where(new_tile, np.arange(len(band)), 0))]
        yield pa.record_batch({"band": band[many], "set": sets[many], "n": n[many], "leader": leader[many]})


def _close(na: np.ndarray, nb: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sizes and bitmaps leave room for a link."""
    apart = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
    most = (na + nb - apart) // 2
    return (100 * np.minimum(na, nb) >= SIMILAR * np.maximum(na, nb)) & ((100 + SIMILAR) * most >= SIMILAR * (na + nb))


def _matrix(maps: pa.Array) -> np.ndarray:
    data = np.frombuffer(b"".join(maps.to_pylist()), np.uint64)
    return data.reshape(len(maps), _BITMAP_WORDS)


def _centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set of a tile with the tile's most typical one, if they are in different
    groups so far and may link.

    The typical set is the one whose bitmap differs least from the bits that most
    of the tile's sets have.  Copies that were edited in different places are
    often alike to the text they stem from only, and this finds it.
    """
    for batch in whole_groups(batches):
        band, sets, n, group = (batch.column(k).to_numpy() for k in ("band", "set", "n", "group"))
        size = np.floor(np.log(n) / np.log(100 / SIMILAR)).astype(np.int64)
        order = np.lexsort((sets, size, band))
        band, sets, n, group, size = band[order], sets[order], n[order], group[order], size[order]
        maps = _matrix(batch.column("bitmap"))[order]
        new = np.ones(len(band), bool)
        new[1:] = (band[1:] != band[:-1]) | (size[1:] != size[:-1])
        first = np.flatnonzero(new)
        tile = np.cumsum(new) - 1
        count = np.diff(np.append(first, len(band)))
        usual = np.empty((len(first), _BITMAP_WORDS), np.uint64)
        for k in range(_BITMAP_WORDS):
            bits = np.unpackbits(np.ascontiguousarray(maps[:, k]).view(np.uint8).reshape(-1, 8), axis=1)
            most = 2 * np.add.reduceat(bits, first, axis=0, dtype=np.int64) > count[:, None]
            usual[:, k] = np.packbits(most, axis=1).view(np.uint64)[:, 0]
        far = np.bitwise_count(maps ^ usual[tile]).sum(axis=1, dtype=np.int64)
        centre = np.lexsort((far, tile))[first][tile]
        a = np.flatnonzero(group != group[centre])
        a = a[_close(n[a], n[centre[a]], maps[a], maps[centre[a]])]
        yield pa.record_batch({"a": sets[a], "b": sets[centre[a]]})


def _apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a tile's sets that are in different groups so far and may link."""
    for batch in whole_groups(batches):
        band, sets, n, group = (batch.column(k).to_numpy() for k in ("band", "set", "n", "group"))
        maps = _matrix(batch.column("bitmap"))
        order = np.lexsort((n, band))
        band, sets, n, group, maps = band[order], sets[order], n[order], group[order], maps[order]
        near, step = np.arange(len(band) - 1), 1
        while True:  # each row with the next, the second next, ... until sizes or tiles end
            near = near[near + step < len(band)]
            far = near + step
            go = (band[near] == band[far]) & (100 * n[near] >= SIMILAR * n[far])
            near, far = near[go], far[go]
            if not len(near):
                break
            other = group[near] != group[far]
            a, b = near[other], far[other]
            ok = _close(n[a], n[b], maps[a], maps[b])
            a, b = sets[a[ok]], sets[b[ok]]
            if len(a):
                yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})
            step += 1


def _needed(sets: DataFrame) -> np.ndarray:
    """A bit for each needed set, by its hash: a bounded table for the driver and the tasks."""
    bit = F.col("set").bitwiseAND(_NEEDED_BITS - 1)
    words = sets.groupBy(F.shiftright(bit, 6).alias("w")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))).alias("bits"))
    rows = words.toArrow()
    out = np.zeros(_NEEDED_BITS // 64, np.int64)
    out[rows["w"].to_numpy()] = rows["bits"].to_numpy()
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def _members(needed: np.ndarray):
    packed = np.packbits(needed)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = np.unpackbits(packed).astype(bool), set()
        for part in slices(batches):
            runs, first, sets = _sets(part)
            hit = (np.diff(first) > 0) & wanted[(sets & np.uint64(_NEEDED_BITS - 1)).astype(np.int64)]
            rows = []
            for i in np.flatnonzero(hit):
                if sets[i] not in seen:
                    seen.add(sets[i])
                    rows.append(i)
            short = (runs >> np.uint64(32)).astype(np.uint32)  # ascending, as the runs are
            yield pa.record_batch({"set": pa.array(sets[rows].view(np.int64)), "runs": pa.array(
                [short[first[i]:first[i + 1]].tobytes() for i in rows], pa.binary())})
    return members


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact comparison of each tile's members with its leader, which comes first."""
    leader, runs = None, None
    for batch in batches:
        linked = []
        for tile, lead, member, data in zip(*(c.to_pylist() for c in batch.select(["b", "lead", "node", "runs"]).columns)):
            own = np.frombuffer(data, np.uint32)
            if lead == 0:
                leader, runs = tile, own
                continue
            at = np.minimum(np.searchsorted(runs, own), len(runs) - 1)
            both = int((runs[at] == own).sum())
            if 100 * both >= SIMILAR * (len(runs) + len(own) - both):
                linked.append((member, leader))
        if linked:
            yield pa.record_batch({"src": pa.array([a for a, _ in linked]), "dst": pa.array([b for _, b in linked])})


def _verified(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets link.  ``b`` may be in many pairs: its
    members are spread over up to 16 tasks."""
    part = F.col("a").bitwiseAND(15).alias("part")
    asked = pairs.select("b", part, F.lit(1).alias("lead"), F.col("a").alias("node")).unionByName(
        pairs.select("b", part, F.lit(0).alias("lead"), F.col("b").alias("node")).distinct())
    rows = asked.join(members.withColumnRenamed("set", "node"), "node")
    return (rows.select("b", "part", "lead", "node", "runs").repartition("b", "part")
            .sortWithinPartitions("b", "part", "lead").mapInArrow(_compared, "src long, dst long"))


def _labelled(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row ``key``, ``mark`` (a hash of the text), ``n`` and ``group``, equal for linked documents."""
    spark, at = docs.sparkSession, run_folder(docs.sparkSession, "jaccard")
    rows = docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("mark"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{at}/{name}")
        return spark.read.parquet(f"{at}/{name}")

    sketch = stored("sketch", rows.mapInArrow(
        _sketch, f"key {kind}, mark long, n long, set long, bands array<long>, bitmap binary"))
    bands = sketch.select(F.explode("bands").alias("band"), "set", "n")
    tiles = stored("tiles", bands.repartition("band").sortWithinPartitions("band").mapInArrow(
        _tiles, "band long, set long, n long, leader long"))
    members = stored("members", rows.select("text").mapInArrow(
        _members(_needed(tiles)), "set long, runs binary").dropDuplicates(["set"]))
    stars = tiles.where("set != leader").select(F.col("set").alias("a"), F.col("leader").alias("b")).distinct()
    links = stored("stars", _verified(stars, members))
    nodes = tiles.select(F.col("set").alias("id")).distinct()
    maps = sketch.where("bitmap is not null").select("set", "bitmap").dropDuplicates(["set"])

    def unsettled(groups: DataFrame) -> DataFrame:
        """The rows of tiles whose sets are in several groups so far."""
        placed = tiles.join(groups.select(F.col("id").alias("set"), F.col("label").alias("group")), "set")
        split = placed.groupBy("band").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g != h")
        return (placed.join(split.select("band"), "band", "left_semi").join(maps, "set")
                .select("band", "set", "n", "group", "bitmap").repartition("band").sortWithinPartitions("band"))

    for name, candidates in (("centres", _centres), ("others", _apart)):
        groups = stored(f"groups_{name}", connected_components(nodes, links))
        pairs = unsettled(groups).mapInArrow(candidates, "a long, b long").distinct()
        links = links.unionByName(stored(name, _verified(pairs, members)))
    both = connected_components(nodes, links)
    return sketch.join(both.select(F.col("id").alias("set"), "label"), "set", "left").select(
        "key", "mark", "n", F.coalesce("label", "set").alias("group"))


def components(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, ``n_shingles`` (its set's size) and ``component_id``,
    the smallest key that links lead to, its own included."""
    rows = _labelled(docs, key, text)
    least = rows.where("n > 0").groupBy("group").agg(F.min("key").alias("least"))
    return rows.join(least, "group", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group: that with the smallest key.

    Documents without words stay.  Of rows equal in key and text one stays.
    """
    rows = _labelled(docs, key, text)
    first = F.min(F.struct(F.col("key").isNull().alias("last"), "key", "mark")).alias("x")
    chosen = rows.where("n > 0").groupBy("group").agg(first).select("x.key", "x.mark").unionByName(
        rows.where("n = 0").select("key", "mark")).distinct()
    marked = docs.select(F.struct("*").alias("row"), docs[key].alias("key"), F.xxhash64(docs[text]).alias("mark"))
    stay = marked.join(chosen.select(F.col("key").alias("k"), F.col("mark").alias("m")),
                       F.col("key").eqNullSafe(F.col("k")) & (F.col("mark") == F.col("m")), "left_semi")
    turn = F.row_number().over(Window.partitionBy("key", "mark").orderBy("mark"))
    return stay.withColumn("turn", turn).where("turn = 1").select("row.*")
