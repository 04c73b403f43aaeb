"""Removes passages that already occur earlier in the corpus.

A word goes when some window of ``WINDOW`` neighbouring words holds it whose
word sequence also starts earlier: in a document with a smaller id, or before
it in the same one.  Windows are judged on the texts as they come in.

The search doubles its length.  A repeated window has repeated halves, so the
first level looks at runs of half a window, and of those only at the one with
the least hash in each window: equal windows choose equal runs.  Windows around
a run that occurs nowhere else are done.  Those around a repeated run go on to
full length, where the earliest of each stays and the others go.

Every task first settles repeats among its own rows, so a passage that many
documents share costs one row for each task, not one for each document.

A NULL text has no words.  Rows without an id come last.  Rows with the same id
and text count as one document and keep the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.words import _Powers, mix, slices, whole_groups, words_of
from placelens.session import run_folder

WINDOW = 20
#: Rows that a task gathers before it settles repeats among them.
GATHERED = 1 << 20

_LAST = (1 << 63) - 1
# near: hash by which rows meet; full: hash of all the words at stake; span: see _pack.
_ROWS = "near long, full long, doc long, span long"


def _pack(start: np.ndarray, count: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """First window, number of windows and the text's salt in one number, ordered by the first."""
    return (start.astype(np.int64) << 24) | (count.astype(np.int64) << 16) | salt.astype(np.int64)


class _Stretches:
    """Hashes of any stretch of a slice's words."""

    def __init__(self, words: np.ndarray):
        up, self.down = _Powers.of(len(words) + 1)
        self.total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * up[:len(words)], out=self.total[1:])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mix((self.total[start + size] - self.total[start]) * self.down[start] + np.asarray(size, np.uint64))


def _chosen(words: np.ndarray, first: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """For each choice of a half-length run, the windows that made it: ``near`` and
    ``full`` hashes, the text, the first window in the text and their number."""
    half = window // 2
    stretches, n = _Stretches(words), len(words)
    if n < window:
        return {k: np.empty(0, np.int64) for k in ("near", "full", "text", "start", "count")}
    near = stretches.of(np.arange(n - half + 1), half)
    # The place is part of the value, so a minimum also tells where it is.
    bits = np.uint64(max(1, int(n).bit_length()))
    value = (near >> bits << bits) | np.arange(len(near), dtype=np.uint64)
    span, reach = window - half + 1, 1
    least = value
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[:len(least) - (span - reach)], least[span - reach:])
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(at)]
    ok = np.flatnonzero(np.arange(len(at)) + window <= first[1:][text])
    at, text = at[ok], text[ok]
    lead = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    start, count = ok[lead], np.diff(np.append(lead, len(ok)))
    return {"near": near[at[lead]], "full": stretches.of(start, count + (window - 1)) ^ (at[lead] - start).astype(np.uint64),
            "text": text[lead], "start": start - first[text[lead]], "count": count}


def _settle(near: np.ndarray, full: np.ndarray, doc: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by ``near``, ``full`` and place, and which rows in it repeat the one before."""
    order = np.lexsort((span, doc, full, near))
    again = np.zeros(len(order), bool)
    again[1:] = (near[order][1:] == near[order][:-1]) & (full[order][1:] == full[order][:-1])
    # A row equal to the first in all respects is the same document read twice.
    lead = np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))
    again &= (doc[order] != doc[order][lead]) | (span[order] != span[order][lead])
    return order, again


def _merged(doc: np.ndarray, span: np.ndarray, window: int) -> pa.RecordBatch:
    """Covered windows as few rows: neighbours join up to 255 windows.  ``near`` spreads them evenly."""
    order = np.lexsort((span, span & 0xFFFF, doc))
    doc, span = doc[order], span[order]
    start, count, salt = span >> 24, (span >> 16) & 0xFF, span & 0xFFFF
    same = np.zeros(len(doc), bool)
    same[1:] = (doc[1:] == doc[:-1]) & (salt[1:] == salt[:-1]) & (start[1:] <= start[:-1] + count[:-1])
    lead = np.flatnonzero(~same)
    # Long stretches are cut where their number of windows would not fit.
    far = start - np.repeat(start[lead], np.diff(np.append(lead, len(doc))))
    block = far // 240
    same[1:] &= block[1:] == block[:-1]
    lead = np.flatnonzero(~same)
    last = np.append(lead[1:], len(doc)) - 1
    count = (start + count)[last] - start[lead]
    return _batch(mix(doc[lead].astype(np.uint64) + start[lead].astype(np.uint64)), None, doc[lead],
                  _pack(start[lead], count, salt[lead]))


def _batch(near: np.ndarray, full: np.ndarray | None, doc: np.ndarray, span: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({
        "near": pa.array(near.astype(np.uint64).view(np.int64)),
        "full": pa.nulls(len(doc), pa.int64()) if full is None else pa.array(full.astype(np.uint64).view(np.int64)),
        "doc": pa.array(doc, pa.int64()), "span": pa.array(span, pa.int64())})


class _Gathered:
    """Rows of one task, repeats among which are settled before they leave it.

    A settled row has no ``full``: its windows are known to start earlier too.
    """

    def __init__(self, window: int):
        self.window, self.rows, self.n = window, [], 0

    def add(self, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.rows.append(columns)
        self.n += len(columns[0])
        if self.n >= GATHERED:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.n:
            near, full, doc, span = (np.concatenate(c) for c in zip(*self.rows))
            order, again = _settle(near, full, doc, span)
            keep, gone = order[~again], order[again]
            yield _batch(near[keep], full[keep], doc[keep], span[keep])
            if len(gone):
                yield _merged(doc[gone], span[gone], self.window)
        self.rows, self.n = [], 0


def _half_level(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = _Gathered(window)
        for part in slices(batches):
            words = words_of(part.column("text"))
            c = _chosen(words.hash, words.first, window)
            doc, salt = (part.column(k).to_numpy()[c["text"]] for k in ("doc", "salt"))
            yield from gathered.add(c["near"], c["full"], doc, _pack(c["start"], c["count"], salt))
        yield from gathered.flush()
    return rows


def _full_level(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = _Gathered(window)
        for part in slices(batches):
            words = words_of(part.column("text"))
            stretches = _Stretches(words.hash)
            spans = part.column("spans")
            text = np.repeat(np.arange(len(part)), spans.value_lengths().to_numpy())
            span = spans.flatten().to_numpy()
            count = (span >> 16) & 0xFF
            text = np.repeat(text, count)
            start = np.repeat((span >> 24) - (np.cumsum(count) - count), count) + np.arange(count.sum())
            full = stretches.of(words.first[text] + start, window)
            doc, salt = (part.column(k).to_numpy()[text] for k in ("doc", "salt"))
            yield from gathered.add(full, full, doc, _pack(start, np.ones(len(start)), salt))
        yield from gathered.flush()
    return rows


def _meet(rows: DataFrame, window: int) -> DataFrame:
    """Rows with equal ``near`` together: ``covered`` ones start earlier too, the
    first with each ``full`` stay undecided if others share only their ``near``."""
    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            settled = batch.column("full").is_null()
            for part, known in ((batch.filter(settled), True), (batch.filter(pc.invert(settled)), False)):
                if known:
                    yield out(part.column("doc").to_numpy(), part.column("span").to_numpy(), True)
                else:
                    yield from groups(*(c.to_numpy() for c in part.columns))

    def groups(near: np.ndarray, full: np.ndarray, doc: np.ndarray, span: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(near):
            return
        order, again = _settle(near, full, doc, span)
        yield out(doc[order[again]], span[order[again]], True)
        near, full = near[order], full[order]
        lead = np.flatnonzero(np.diff(near, prepend=near[0] - 1))
        several = np.repeat(full[lead] != full[np.append(lead[1:], len(near)) - 1], np.diff(np.append(lead, len(near))))
        fresh = np.ones(len(near), bool)
        fresh[1:] = (near[1:] != near[:-1]) | (full[1:] != full[:-1])
        left = order[several & fresh]
        yield out(doc[left], span[left], False)

    def out(doc: np.ndarray, span: np.ndarray, covered: bool) -> pa.RecordBatch:
        return pa.record_batch({"doc": pa.array(doc), "span": pa.array(span), "covered": pa.array(np.full(len(doc), covered))})

    return (rows.repartition("near").sortWithinPartitions("near")
            .mapInArrow(met, "doc long, span long, covered boolean"))


def _by_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc", F.col("span").bitwiseAND(0xFFFF).cast("int").alias("salt")).agg(
        F.collect_list("span").alias("spans"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``text`` cut down to what isn't a repeat, and the columns
    ``n_words`` (before) and ``n_removed``, which replace any of these names.

    ``key`` must be a whole number.  Kept words keep the white space between
    them; where words went, one space stands.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in (text, "n_words", "n_removed")]
    keyed = docs.select(F.coalesce(docs[key].cast("long"), F.lit(_LAST)).alias("doc"),
                        F.xxhash64(docs[text]).bitwiseAND(0xFFFF).cast("int").alias("salt"),
                        docs[text].alias("text"), F.struct(*(docs[c] for c in columns)).alias("row"))
    at = f"{run_folder(spark, 'repeats')}/half"
    _meet(keyed.select("doc", "salt", "text").mapInArrow(_half_level(window), _ROWS), window).write.parquet(at)
    half = spark.read.parquet(at)
    undecided = keyed.join(_by_document(half.where("not covered")), ["doc", "salt"])
    full = _meet(undecided.mapInArrow(_full_level(window), _ROWS), window)
    covered = half.where("covered").unionByName(full.where("covered"))
    marked = keyed.join(_by_document(covered), ["doc", "salt"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = words_of(part.column("text"))
            removed = _removed(words.first, part.column("spans"), window)
            gone = np.add.reduceat(np.append(removed, False).astype(np.int64), words.first[:-1]) * (words.counts > 0)
            texts = part.column("text").to_pylist()
            for i in np.flatnonzero(gone):
                a, b = words.first[i], words.first[i + 1]
                texts[i] = _kept(words, np.flatnonzero(~removed[a:b]) + a)
            yield pa.record_batch({"row": part.column("row"), "text": pa.array(texts, pa.string()),
                                   "n_words": pa.array(words.counts), "n_removed": pa.array(gone)})

    row = marked.schema["row"].dataType.simpleString()
    out = marked.mapInArrow(cut, f"row {row}, text string, n_words long, n_removed long")
    return out.select(*(F.col("text").alias(text) if c == text else F.col("row")[c].alias(c)
                        for c in docs.columns if c not in ("n_words", "n_removed")), "n_words", "n_removed")


def _removed(first: np.ndarray, spans: pa.Array, window: int) -> np.ndarray:
    """Which words of a slice lie in covered windows."""
    text = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
    span = spans.flatten().to_numpy()
    start = first[text] + (span >> 24)
    change = np.zeros(first[-1] + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + ((span >> 16) & 0xFF) + (window - 1), -1)
    return np.cumsum(change)[:-1] > 0


def _kept(words, keep: np.ndarray) -> str:
    """The words at ``keep``, runs of neighbours with the white space they had."""
    if not len(keep):
        return ""
    lead = np.flatnonzero(np.diff(keep, prepend=keep[0] - 2) != 1)
    last = np.append(lead[1:], len(keep)) - 1
    data = words.data
    return b" ".join(data[a:b].tobytes() for a, b in zip(words.start[keep[lead]], words.end[keep[last]])).decode()
