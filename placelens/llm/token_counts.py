"""Token counts at every prefix of a text, for byte-level BPE tokenizers.

The tokenizer never merges across the pieces that its pattern cuts a text
into.  So the count at the end of a piece is the count before it plus the
piece's own, and a piece seen before needs no encoding.  From these running
counts come the length of any text in tokens and where to cut it to fit a
budget, without encoding it again.

A NULL text counts as empty.  Repeated rows get equal counts.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from placelens.llm.words import slices

#: How byte-level BPE tokenizers cut a text before they merge bytes.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: The same for texts within Latin-1, with its letters, digits and spaces spelled out; the plain module is faster.
_L, _N, _S = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
LATIN_PIECES = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
#: Pieces remembered at a time; more are encoded again.
REMEMBERED = 1 << 20


def pieces_of(text: str) -> list[str]:
    """The pieces that the tokenizer encodes one by one."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return PIECES.findall(text)
    return LATIN_PIECES.findall(text)


class PrefixCounts:
    """Counts the tokens of texts and of their prefixes."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, int] = {}

    def encoded(self, text: str) -> int:
        """The count as the tokenizer itself gives it."""
        return len(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def learn(self, pieces: set[str]) -> None:
        """Counts the pieces that aren't known yet."""
        new = [p for p in pieces if p not in self._known]
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = list(pieces)
        found = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self._known.update(zip(new, map(len, found)))

    def running(self, text: str, pieces: list[str] | None = None) -> list[int] | None:
        """The count at the end of each piece; None if the text names a special token."""
        if any(s in text for s in self._special):
            return None
        return list(accumulate(map(self._known.__getitem__, pieces_of(text) if pieces is None else pieces)))

    def at(self, text: str, n: int) -> int:
        """The exact token count of the first ``n`` characters."""
        head = text[:n]
        pieces = pieces_of(head)
        self.learn(set(pieces))
        counts = self.running(head, pieces)
        return self.encoded(head) if counts is None else counts[-1] if counts else 0

    def fitting(self, text: str, limit: int, pieces: list[str], counts: list[int]) -> int:
        """Characters up to the last piece that ends within ``limit`` tokens."""
        return sum(map(len, pieces[:bisect_right(counts, limit)]))


_loaded: dict[str, PrefixCounts] = {}


def _counter(path: str) -> PrefixCounts:
    """One counter for each Python worker and file."""
    if path not in _loaded:
        _loaded[path] = PrefixCounts(path)
    return _loaded[path]


def count(docs: DataFrame, tokenizer: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``n_bytes``, ``n_tokens``, ``over_limit`` (more tokens than
    ``limit``) and ``fits_chars``, a length in characters to which the text can
    be cut to fit: the end of the last piece within the limit.

    ``tokenizer`` is the path of a tokenizer file that every executor has.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for part in slices(batches):
            texts = part.column("text").to_pylist()
            cut = [pieces_of(t) for t in texts]
            counter.learn(set().union(*cut))
            tokens, fits = [], []
            for t, pieces in zip(texts, cut):
                counts = counter.running(t, pieces)
                if counts is None:
                    tokens.append(counter.encoded(t))
                    fits.append(len(t) if tokens[-1] <= limit else _searched(counter, t, limit))
                else:
                    tokens.append(counts[-1] if counts else 0)
                    fits.append(len(t) if tokens[-1] <= limit else counter.fitting(t, limit, pieces, counts))
            yield pa.record_batch({
                key: part.column("id"), "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()), "over_limit": pa.array([n > limit for n in tokens], pa.bool_()),
                "fits_chars": pa.array(fits, pa.int64())})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("id"), docs[text].alias("text")).mapInArrow(
        counted, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean, fits_chars long")


def _searched(counter: PrefixCounts, text: str, limit: int) -> int:
    """As ``fitting`` for a text that names special tokens: halves the range until it fits."""
    low, high = 0, len(text)
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if counter.encoded(text[:mid]) <= limit else (low, mid - 1)
    return low
