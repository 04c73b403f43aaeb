"""Words and word shingles of many texts at once, as numpy arrays.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``.  The functions
work on a slice of an Arrow batch: all its texts lie in one buffer, so a few
array operations hash every word of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers: one to combine bytes, one to combine words, two to mix bits.
_BYTE, _WORD = 0x9E3779B97F4A7C15, 0x2545F4914F6CDD1D
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

#: Text bytes worked on at a time; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """Words of a slice of texts, in order."""

    hash: np.ndarray  # uint64, equal for equal words
    start: np.ndarray  # byte positions in ``data``
    end: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words at the end
    data: np.ndarray  # uint8, the texts' bytes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; equal values stay equal."""
    h = (h ^ (h >> np.uint64(31))) * _MIX_A
    h = (h ^ (h >> np.uint64(29))) * _MIX_B
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        step = np.array([pow(base, done, 1 << 64)], np.uint64)
        m = min(done, n - done)
        out[done:done + m] = out[:m] * step
        done += m
    return out


class _Powers:
    """Powers of the byte multiplier and of its inverse, grown as needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BYTE, n), _powers(pow(_BYTE, -1, 1 << 64), n)
        return cls.up, cls.down


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``most_bytes`` of text; a NULL text becomes empty."""
    for batch in batches:
        k = batch.schema.get_field_index(column)
        batch = batch.set_column(k, column, pc.fill_null(batch.column(k), "").cast(pa.large_string()))
        ends = np.cumsum(pc.binary_length(batch.column(k)).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            base = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, base + most_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a ``large_string`` array without NULLs, and each text's offset in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, fold_case: bool = False) -> Words:
    """Every word of the texts.  ``fold_case`` lower-cases A-Z first."""
    data, offsets = text_buffer(texts)
    if fold_case:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _Powers.of(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    return Words(hashes, start, end, np.searchsorted(start, offsets), data)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring words, by its first word.

    Runs over the end of a text are included; mask them with ``run_ok``.
    """
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for j in range(size if n else 0):
        out = out * np.uint64(_WORD) + hashes[j:j + n]
    return mix(out)


def spans(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for the words from each ``start`` to before its ``end``."""
    up, down = _Powers.of(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """All word shingles: the text each belongs to, and its hash.

    A text with fewer than ``size`` words gives its whole word sequence as one
    shingle, a text without words none.
    """
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    doc = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    full = runs(words.hash, size)
    left = words.first[1:][np.repeat(np.arange(len(counts)), counts)] - np.arange(len(words.hash))
    hashes = full[left[:len(full)] >= size]
    whole = np.array([_whole(words.hash[words.first[i]:words.first[i + 1]]) for i in short], np.uint64)
    return np.concatenate([doc, short]), np.concatenate([hashes, whole])


def _whole(hashes: np.ndarray) -> int:
    return int(runs(hashes, len(hashes))[0] ^ np.uint64(len(hashes)))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches sorted by their first column, recut so that equal values stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if held and (cut or held[-1].column(0)[-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)
