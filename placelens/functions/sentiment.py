"""Lexicon sentiment scoring as array expressions.

Scoring rules:

1. Lower-case the text and take its tokens (``functions.text.TOKEN_PATTERN``).
2. A token equal to a lexicon word is a hit, scored with the means of that
   word's rows.  A word with an intensity is an intensifier, never a hit.
3. If the token before a hit is an intensifier, both scores are multiplied by
   its factor and clamped to [-1, 1] and [0, 1].
4. If the token before the hit, or before that intensifier, is a negator
   (``not``, ``no``, ``never`` or a word ending in ``n't``), polarity is
   multiplied by -0.5.
5. Each score is the mean over hits; no hits gives 0.0; NULL text gives NULL.

``add_scores`` is one pass over each row's token array with the lexicon as a
constant map, so the same expression scores a batch table or a stream without
shuffling or keeping state.
"""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.text import col_of, tokens

# Negating words; any token ending in n't negates as well.
NEGATORS = ("not", "no", "never")
NEGATION_FACTOR = -0.5

# The lexicon is held in every task as many small constant maps.  A lookup in one
# is linear, so words are spread over them by hash.
_MAPS = 4096

_STRUCT_TYPE = "struct<p:double,s:double,i:double>"
_ENTRY_TYPE = f"map<string,{_STRUCT_TYPE}>"


@dataclass(frozen=True)
class Lexicon:
    """Merged lexicon: word -> (polarity, subjectivity, intensity)."""

    entries: dict

    def lookup(self, toks: Column) -> Column:
        """The entry of each token, NULL for words that the lexicon lacks."""
        maps: list[dict] = [{} for _ in range(_MAPS)]
        for word, entry in sorted(self.entries.items()):
            maps[zlib.crc32(word.encode()) % _MAPS][word] = entry
        # from_json of a literal is folded to a constant when the plan is optimised.
        held = F.from_json(F.lit(json.dumps(maps)), f"array<{_ENTRY_TYPE}>")
        part = lambda t: F.pmod(F.crc32(t.cast("binary")), F.lit(_MAPS)).cast("int")
        return F.transform(toks, lambda t: F.try_element_at(F.get(held, part(t)), t))


def merge_senses(lexicon: DataFrame) -> DataFrame:
    """One row per word: polarity and subjectivity means over all its rows,
    intensity the mean of its non-null intensities."""
    return lexicon.groupBy("word").agg(
        F.avg("polarity").alias("p"), F.avg("subjectivity").alias("s"),
        F.avg("intensity").alias("i"), F.count(F.lit(1)).alias("senses"))


def load_lexicon(lexicon: DataFrame) -> Lexicon:
    """Merges senses and brings the lexicon, a word list, to the driver."""
    merged = merge_senses(lexicon.where(F.col("word").isNotNull()))
    return Lexicon({r["word"]: {"p": r["p"], "s": r["s"], "i": r["i"]} for r in merged.collect()})


def _is_negator(tok: Column) -> Column:
    return F.coalesce(tok.isin(*NEGATORS) | tok.endswith("n't"), F.lit(False))


def _clamp(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def sentiment_totals(toks: Column, lexicon: Lexicon, finish=None) -> Column:
    """``struct(p, s, n)``: summed hit scores and hit count; NULL for NULL tokens.

    Each token is looked up once.  The token before and the one before that are
    brought alongside by zipping the arrays with copies shifted by one and two,
    so scoring stays a single linear pass over the text.
    """
    entries = lexicon.lookup(toks)
    zipped = F.arrays_zip(
        entries.alias("e"),
        F.concat(F.array_repeat(F.lit(None).cast(_STRUCT_TYPE), 1), entries).alias("pe"),
        F.concat(F.array_repeat(F.lit(None).cast("string"), 1), toks).alias("pt"),
        F.concat(F.array_repeat(F.lit(None).cast("string"), 2), toks).alias("pt2"))

    def score(z: Column) -> Column:
        e, prev = z["e"], z["pe"]
        intens = prev.isNotNull() & prev["i"].isNotNull()
        factor = F.when(intens, prev["i"]).otherwise(F.lit(1.0))
        negated = _is_negator(z["pt"]) | (intens & _is_negator(z["pt2"]))
        p = _clamp(e["p"] * factor, -1.0, 1.0) * F.when(negated, F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))
        sc = _clamp(e["s"] * factor, 0.0, 1.0)
        return F.when(e.isNotNull() & e["i"].isNull(), F.struct(p.alias("p"), sc.alias("s")))

    zero = F.struct(F.lit(0.0).alias("p"), F.lit(0.0).alias("s"), F.lit(0).alias("n"))

    def add(acc: Column, x: Column) -> Column:
        return F.when(x.isNull(), acc).otherwise(F.struct(
            (acc["p"] + x["p"]).alias("p"), (acc["s"] + x["s"]).alias("s"), (acc["n"] + 1).alias("n")))

    hits = F.transform(zipped, score)
    # aggregate() of a NULL array is NULL, so NULL text gives NULL scores.
    if finish is None:
        return F.aggregate(hits, zero, add)
    return F.aggregate(hits, zero, add, finish)


def polarity_score(text: Column | str, lexicon: Lexicon) -> Column:
    """Mean polarity as a single expression, the mean taken at the end of the
    pass; for conditions the optimizer may copy into a pushed-down filter."""
    def mean(acc: Column) -> Column:
        return F.when(acc["n"] > 0, acc["p"] / acc["n"]).otherwise(F.lit(0.0))

    return sentiment_totals(tokens(col_of(text)), lexicon, finish=mean)


def sentiment_struct(text: Column | str, lexicon: Lexicon) -> Column:
    """``struct(polarity, subjectivity, hits)`` of a text column.

    Use ``add_scores`` when more than one field is needed: Spark does not share
    work between copies of an expression that holds lambda functions.
    """
    return finish_totals(sentiment_totals(tokens(col_of(text)), lexicon))


def finish_totals(totals: Column) -> Column:
    """``struct(polarity, subjectivity, hits)`` from summed totals: means over hits, 0.0
    without hits, NULL for NULL text."""
    n = totals["n"]

    def mean(f: str) -> Column:
        return F.when(n > 0, totals[f] / n).otherwise(F.lit(0.0))

    return F.when(totals.isNotNull(), F.struct(
        mean("p").alias("polarity"), mean("s").alias("subjectivity"), n.alias("hits")))


def add_scores(df: DataFrame, lexicon: Lexicon, text_col: str = "text",
               columns=("polarity", "subjectivity", "hits")) -> DataFrame:
    """Adds the chosen score columns of ``text_col``, keeping every row.

    The token pass runs once per row: its totals are a column of their own,
    which the optimizer keeps as a separate projection because later
    expressions read it several times.
    """
    with_totals = df.withColumn("_totals", sentiment_totals(tokens(F.col(text_col)), lexicon))
    scores = finish_totals(F.col("_totals"))
    return with_totals.withColumns({c: scores[c] for c in columns}).drop("_totals")


def with_sentiment(df: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Adds ``polarity`` and ``subjectivity`` of ``text_col``, keeping every row."""
    return add_scores(df, lexicon, text_col, ("polarity", "subjectivity"))
