"""Sampled SentencePiece segmentations, and their exact decoding.

All ways to cut a text into vocabulary pieces form a lattice.  A forward pass
sums the weights of the paths that reach each position; a backward pass then
draws one path from the end, piece by piece.  The draws depend only on the
row's key, the seed and the place in the text, so a rerun gives the same
pieces.  No piece goes on after a space that follows another character, so the
lattice falls apart into short units, and equal units share one forward pass.

Decoding gives back every text exactly: characters outside the vocabulary
become byte pieces, and nothing is normalised.  NULL counts as an empty text,
which has no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from placelens.llm.words import _Powers, mix, slices, text_buffer

_SPACE = "▁"
_SLOTS = 22  # bits of the table that finds pieces by hash
_WHOLE = 1 << 30  # a node's shares add up to this
_SLICE_BYTES = 1 << 19  # of text at a time; its lattice takes some hundred times as much memory


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any stretch of ``data`` follows."""
    up, down = _Powers.of(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return total, down


def _keys(total: np.ndarray, down: np.ndarray, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """The hashes of the stretches of ``size`` bytes from ``start``."""
    return mix((total[start + size] - total[start]) * down[start] + np.asarray(size, np.uint64))


class Pieces:
    """The vocabulary of a SentencePiece model with a weight for each piece.

    BPE models score a piece by the rank of its merge; by Zipf's law its
    frequency then falls as one over the rank.  Unigram models hold log
    probabilities.
    """

    common: Lattice | None = None  # kept from slice to slice

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = [model.id_to_piece(i).replace(_SPACE, " ").encode() for i in ids]
        self.byte_ids = np.full(256, -1, np.int64)
        for i in ids:
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.byte_ids[value], self.bytes[i] = i, bytes([value])
        score = np.maximum([model.get_score(i) for i in ids], -float(len(ids)))
        self.usable = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                              or model.is_unused(i))]
        ranks = bool(np.all(score[self.usable] == np.round(score[self.usable])))
        self.weight = -np.log(2.0 - np.minimum(score, 0)) if ranks else score
        self.weight[self.byte_ids[self.byte_ids >= 0]] = self.weight[self.usable].min()
        joined = np.frombuffer(b"".join(self.bytes[i] for i in self.usable), np.uint8)
        size = np.array([len(self.bytes[i]) for i in self.usable])
        end = np.cumsum(size)
        total, down = _hashes(joined)
        keys = _keys(total, down, end - size, size)
        self.longest = int(size.max())
        # Two tables by different bits; a piece whose slot in the first is taken goes to the second.
        self.tables = []
        left = np.arange(len(keys))
        while len(left):
            slot = (keys[left] >> np.uint64(7 * len(self.tables))) & np.uint64((1 << _SLOTS) - 1)
            _, first = np.unique(slot, return_index=True)
            table = np.full(1 << _SLOTS, -1, np.int32)
            table[slot[first]] = left[first]
            self.tables.append(table)
            left = np.delete(left, first)
        self.keys, self.ids = keys, np.array(self.usable)
        # By hash, which stretches may begin a piece: small enough to stay in the processor's cache.
        self.begins = np.zeros(1 << 20, bool)
        for n in range(1, self.longest + 1):
            at = (end - size)[size >= n]
            self.begins[_keys(total, down, at, n) >> np.uint64(44)] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        out = np.full(len(keys), -1, np.int64)
        for k, table in enumerate(self.tables):
            at = table[(keys >> np.uint64(7 * k)) & np.uint64((1 << _SLOTS) - 1)]
            hit = np.flatnonzero(at >= 0)
            hit = hit[self.keys[at[hit]] == keys[hit]]
            out[hit] = self.ids[at[hit]]
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.bytes[i] for i in ids])[1:].decode()


_loaded: dict[str, Pieces] = {}


def _pieces(path: str) -> Pieces:
    """One vocabulary for each Python worker and file."""
    if path not in _loaded:
        _loaded[path] = Pieces(path)
    return _loaded[path]


def _edges(pieces: Pieces, data: np.ndarray, end_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and piece of every piece found in ``data``; ``end_of`` is where each byte's unit ends."""
    total, down = _hashes(data)
    starts, ends, found = [], [], []
    lead = (data & 0xC0) != 0x80
    at = np.flatnonzero(lead)
    width = 1 + (data[at] >= 0xC0).astype(np.int64) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
    covered = np.zeros(len(data), bool)
    live, live_width = at, width
    for n in range(1, pieces.longest + 1):
        keep = live + n <= end_of[live]
        live, live_width = live[keep], live_width[keep]
        if not len(live):
            break
        keys = _keys(total, down, live, n)
        keep = pieces.begins[keys >> np.uint64(44)]
        live, live_width = live[keep], live_width[keep]
        got = pieces.find(keys[keep])
        hit = got >= 0
        starts.append(live[hit])
        ends.append(live[hit] + n)
        found.append(got[hit])
        covered[live[hit & (live_width == n)]] = True
    bare = np.repeat(~covered[at], width)  # bytes of characters outside the vocabulary
    bare = np.flatnonzero(bare)
    starts.append(bare)
    ends.append(bare + 1)
    found.append(pieces.byte_ids[data[bare]])
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(found)


def _forward(weight: np.ndarray, src: np.ndarray, dst: np.ndarray, depth: np.ndarray, nodes: int) -> np.ndarray:
    """Log of the summed path weights at each node.  Edges are sorted by ``depth``, then ``dst``."""
    reach = np.zeros(nodes)
    cuts = np.flatnonzero(np.diff(depth, prepend=-1))
    for a, b in zip(cuts, np.append(cuts[1:], len(depth))):
        value, node = reach[src[a:b]] + weight[a:b], dst[a:b]
        group = np.flatnonzero(np.diff(node, prepend=-1))
        top = np.maximum.reduceat(value, group)
        size = np.diff(np.append(group, b - a))
        reach[node[group]] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, size)), group))
    return reach


class Lattice:
    """The weighed lattices of some different units, ready to draw paths from."""

    def __init__(self, pieces: Pieces, keys: np.ndarray, data: np.ndarray, size: np.ndarray):
        """``keys`` are the units' hashes in ascending order, ``data`` their bytes side by side."""
        self.keys, self.size = keys, size
        if not len(keys):
            return
        unit_end = np.cumsum(size)
        own = np.repeat(np.arange(len(size)), size)
        src, dst, piece = _edges(pieces, data, unit_end[own])
        unit = own[src]
        depth = dst - (unit_end - size)[unit]
        src, dst = src + unit, dst + unit  # a node before and after each byte
        nodes = len(data) + len(size)
        rank = np.argsort(depth * (nodes + 1) + dst, kind="stable")
        reach = _forward(pieces.weight[piece[rank]], src[rank], dst[rank], depth[rank], nodes)
        # Edges into a node lie together.  Whole numbers keep their running shares exact, so
        # a path doesn't depend on which other units are at hand.
        rank = np.argsort(dst, kind="stable")
        src, dst, piece = src[rank], dst[rank], piece[rank]
        share = np.cumsum((np.exp(reach[src] + pieces.weight[piece] - reach[dst]) * _WHOLE).astype(np.int64))
        first = np.flatnonzero(np.diff(dst, prepend=-1))
        last = np.append(first[1:], len(dst)) - 1
        share -= np.repeat(np.append(0, share[last[:-1]]), last - first + 1)
        share = np.minimum(share, _WHOLE)
        share[last] = _WHOLE
        self.until, self.src, self.piece = dst * (2 * _WHOLE) + share, src, piece
        self.head = unit_end - size + np.arange(len(size))

    def draw(self, unit: np.ndarray, draws: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Paths through the given units, backward: at each step, which of them go on and their pieces."""
        if not len(unit):
            return []
        stop, who, steps = self.head[unit], np.arange(len(unit)), []
        at = stop + self.size[unit]
        while len(who):
            draws = mix(draws + np.uint64(0xD1B54A32D192ED03))
            edge = np.searchsorted(self.until, at * (2 * _WHOLE) + (draws >> np.uint64(34)).astype(np.int64), "right")
            steps.append((who, self.piece[edge]))
            at = self.src[edge]
            go = at > stop
            at, who, stop, draws = at[go], who[go], stop[go], draws[go]
        return steps


def _split(pieces: Pieces, keys: np.ndarray, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> Lattice:
    """The lattice of the units at ``start`` in ``data``."""
    end = np.cumsum(size)
    take = np.repeat(start - (end - size), size) + np.arange(size.sum())
    return Lattice(pieces, keys, data[take], size)


def sample(pieces: Pieces, texts: pa.Array, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, and the offset of each text's first.  ``texts`` is a ``large_string`` array."""
    blank, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    texts = pc.if_else(pc.greater(pc.binary_length(texts), 0), pc.binary_join_element_wise(space, texts, blank), texts)
    data, offsets = text_buffer(texts)
    if not len(data):
        return np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    # Units: spaces and what follows them up to the next space.
    opens = data == 32
    opens[1:] &= data[:-1] != 32
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(opens)
    size = np.diff(np.append(start, len(data)))
    total, down = _hashes(data)
    keys = _keys(total, down, start, size)
    order = np.argsort(keys, kind="stable")
    fresh = np.diff(keys[order], prepend=keys[order[:1]] + np.uint64(1)) != 0
    unit, some = np.cumsum(fresh) - 1, order[fresh]
    if pieces.common is None:  # the first slice has most of the units that are frequent
        pieces.common = _split(pieces, keys[some], data, start[some], size[some])
    known = np.minimum(np.searchsorted(pieces.common.keys, keys[some]), len(pieces.common.keys) - 1)
    old = pieces.common.keys[known] == keys[some]
    rest = some[~old]
    other = _split(pieces, keys[rest], data, start[rest], size[rest])
    place = np.where(old, known, np.cumsum(~old) - 1)[unit]
    text_of = np.searchsorted(offsets, start[order], "right") - 1
    draws = mix(seeds[text_of] + (start[order] - offsets[text_of]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    length, drawn = np.zeros(len(order), np.int64), []
    for lattice, mine in ((pieces.common, old[unit]), (other, ~old[unit])):
        where = order[mine]
        for k, (who, ids) in enumerate(lattice.draw(place[mine], draws[mine])):
            length[where[who]] = k + 1
            drawn.append((k, where[who], ids))
    begin = np.append(0, np.cumsum(length))
    out = np.empty(begin[-1], np.int32)
    for k, where, ids in drawn:
        out[begin[where + 1] - 1 - k] = ids
    return out, begin[np.searchsorted(start, offsets)]


def _schema(df: DataFrame, columns: Sequence[str]) -> str:
    return "".join(f", `{c}` {df.schema[c].dataType.simpleString()}" for c in columns)


def encode(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", seed: int = 0,
           carry: Sequence[str] = (), checked: bool = False) -> DataFrame:
    """Per row: the key, ``pieces``, the ids of one sampled segmentation, and the columns ``carry``.

    ``checked`` decodes the ids at once and adds ``exact``, whether they give
    the very text.  ``model`` is the path of a SentencePiece model that every
    executor has.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _pieces(model)
        for part in slices(batches, most_bytes=_SLICE_BYTES):
            seeds = part.column("seed").to_numpy().view(np.uint64)
            ids, offsets = sample(vocabulary, part.column("text"), seeds)
            exact = [pa.array([vocabulary.decode(ids[a:b].tolist()) == t.as_py() for a, b, t in zip(
                offsets[:-1], offsets[1:], part.column("text"))], pa.bool_())] if checked else []
            yield pa.record_batch([part.column("key"), pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())), *exact, *part.columns[3:]], names)

    names = [key, "pieces", *(["exact"] if checked else []), *carry]

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].alias("text"), F.xxhash64(docs[key], F.lit(seed)).alias("seed"),
                       *(docs[c].alias(f"carried_{i}") for i, c in enumerate(carry))).mapInArrow(
        encoded, f"`{key}` {kind}, pieces array<int>{', exact boolean' if checked else ''}{_schema(docs, carry)}")


def decode(encoded: DataFrame, model: str, key: str = "doc_id", carry: Sequence[str] = ()) -> DataFrame:
    """Per row: the key, ``text``, exactly as it was encoded, and the columns ``carry``."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _pieces(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                yield pa.record_batch([part.column(0), pa.array(
                    [vocabulary.decode(ids or []) for ids in part.column(1).to_pylist()], pa.string()),
                    *part.columns[2:]], [key, "text", *carry])

    kind = encoded.schema[key].dataType.simpleString()
    carried = (encoded[c].alias(f"carried_{i}") for i, c in enumerate(carry))
    return encoded.select(encoded[key], encoded["pieces"], *carried).mapInArrow(
        decoded, f"`{key}` {kind}, text string{_schema(encoded, carry)}")
