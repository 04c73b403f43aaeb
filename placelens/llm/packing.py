"""Packs tokenised documents into training sequences of one length.

All documents are laid end to end and the row of tokens is cut every so many
tokens, so only the last sequence needs padding.  The first pass tokenises and
notes, for each document, the tokens before it in its partition.  The running
sum of the partitions' totals then gives every document's place in the whole
row, and a second pass cuts documents where a sequence ends.  A text of any
length is cut into as many pieces as it needs; none of its tokens is dropped.

A NULL or empty text has the end token alone.  Repeated rows are packed one by
one, each with a place of its own.  An empty table gives no pieces.  Columns
other than the key and the text are not read, whatever their names.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from placelens.llm.words import slices, words_of
from placelens.session import run_folder

#: Token ids remembered at a time; words beyond them are encoded again.
REMEMBERED = 1 << 21
_SLICE_BYTES = 1 << 20
_TOGETHER = 500  # words encoded in one go


class WordTokens:
    """Token ids of texts, for tokenizers that drop white space.

    Such a tokenizer never joins characters across a space, so a text's ids are
    those of its words in turn, and each different word is encoded once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._special, (self._between, self._mark) = list(special), next(iter(special.items()))
        self._forget()

    def _forget(self) -> None:
        self._keys, self._place = np.empty(0, np.uint64), np.empty(0, np.int64)  # in order of keys
        self._ids, self._start = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words side by side, and how many each has.

        Encoding word by word costs more than the words themselves, so many go
        together, with a special token between them.  A word that itself names
        one goes alone.
        """
        together = "\n".join(words)
        alone = [k for k, w in enumerate(words) if any(s in w for s in self._special)] if any(
            s in together for s in self._special) else []
        plain = words.copy()
        for k in alone:
            plain[k] = ""
        joined = [self._between.join(["", *plain[k:k + _TOGETHER]]) for k in range(0, len(plain), _TOGETHER)]
        found = self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32)
        marks = np.flatnonzero(ids == self._mark)
        size = np.diff(np.append(marks, len(ids))) - 1
        ids = np.delete(ids, marks)
        if alone:
            parts = np.split(ids, np.cumsum(size)[:-1])
            for k in alone:
                parts[k] = np.array(self._tokenizer.encode(words[k], add_special_tokens=False).ids, np.uint32)
            ids, size = np.concatenate(parts), np.array([len(part) for part in parts])
        return ids, size

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and the offset of each text's first.

        ``texts`` is a ``large_string`` array without NULLs.
        """
        words = words_of(texts)
        keys, example, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self._ids) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == keys[inside]
        if not known.all():
            new, raw = example[~known], words.data.tobytes()
            ids, size = self._encode_words([raw[a:b].decode() for a, b in zip(words.start[new].tolist(), words.end[new].tolist())])
            self._place = np.insert(self._place, at[~known], len(self._start) - 1 + np.arange(len(new)))
            self._keys = np.insert(self._keys, at[~known], keys[~known])
            self._ids = np.append(self._ids, ids)
            self._start = np.append(self._start, self._start[-1] + np.cumsum(size))
        place = self._place[np.searchsorted(self._keys, keys)][which]
        size = self._start[place + 1] - self._start[place]
        until = np.append(0, np.cumsum(size))
        ids = self._ids[np.repeat(self._start[place] - until[:-1], size) + np.arange(until[-1])]
        offsets = until[words.first] + np.arange(len(words.first))
        out = np.full(offsets[-1], end, np.uint32)
        inner = np.ones(len(out), bool)
        inner[offsets[1:] - 1] = False
        out[inner] = ids
        return out, offsets


_loaded: dict[str, WordTokens] = {}


def _tokens(path: str) -> WordTokens:
    """One tokenizer for each Python worker and file."""
    if path not in _loaded:
        _loaded[path] = WordTokens(path)
    return _loaded[path]


def _tokenised(docs: DataFrame, tokenizer: str, end: int, key: str, text: str) -> DataFrame:
    """Per row: the key, ``ids``, ``n`` of them, and ``before``, those of earlier rows in its partition ``part``."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, before = _tokens(tokenizer), TaskContext.get().partitionId(), 0
        for rows in slices(batches, most_bytes=_SLICE_BYTES):
            ids, offsets = tokens.encode(rows.column("text"), end)
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(rows), [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids.astype("<u4"))])
            yield pa.record_batch([rows.column("id"), packed.cast(pa.binary()), pa.array(np.diff(offsets)),
                                   pa.array(before + offsets[:-1]), pa.array(np.full(len(rows), part, np.int32))],
                                  ["id", "ids", "n", "before", "part"])
            before += int(offsets[-1])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("id"), docs[text].alias("text")).mapInArrow(
        encoded, f"id {kind}, ids binary, n long, before long, part int")


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 1, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Per piece of a document: the key, ``start`` (the document's tokens before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, and its place, ``sequence_id`` and ``offset``.

    Every document ends with the token ``end``.  ``tokenizer`` is the path of a
    file that every executor has.  The table of partition totals has one row per partition.
    """
    at = run_folder(docs.sparkSession, "packing")
    _tokenised(docs, tokenizer, end, key, text).write.option("compression", "zstd").parquet(at)
    rows = docs.sparkSession.read.parquet(at)
    totals = rows.groupBy("part").agg(F.sum("n").alias("total"))
    bases = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    placed = rows.join(F.broadcast(bases), "part").select("id", "ids", "n", (F.col("base") + F.col("before")).alias("at"))
    pieces = F.expr(f"""transform(sequence(at div {length}, (at + n - 1) div {length}), s -> struct(
        greatest(s * {length} - at, 0L) AS start,
        least((s + 1) * {length} - at, n) AS stop,
        substring(ids, cast(4 * greatest(s * {length} - at, 0L) AS int) + 1,
                  cast(4 * (least((s + 1) * {length} - at, n) - greatest(s * {length} - at, 0L)) AS int)) AS ids,
        s AS sequence_id, greatest(at - s * {length}, 0L) AS offset))""")
    return placed.select("id", "n", F.explode(pieces).alias("p")).select(
        F.col("id").alias(key), "p.start", (F.col("p.stop") - F.col("p.start")).alias("length"), "p.ids",
        F.col("n").alias("doc_tokens"), "p.sequence_id", "p.offset")
