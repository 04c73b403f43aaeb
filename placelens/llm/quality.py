"""Quality rules whose thresholds follow the corpus.

Each document is measured with built-in expressions.  Per language and source,
a mergeable quantile sketch of each measure gives the usual range; a document
far outside the range of its own group is rejected, together with those that
fail two fixed base rules (under 50 words, or over half of the words in
repeated three-word windows).

A NULL text counts as empty.  Documents without a language or source form
groups of their own.  Repeated rows are judged alike; an empty table stays
empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.session import run_folder

#: The least number of words, and the most percent of them in repeated windows.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: A document is rejected beyond the upper quartile by so many quartile ranges ...
FENCE = 4.0
#: ... or by the measure's least margin, where a group hardly varies.
MARGINS = {"symbol_rate": 0.2, "loud_rate": 0.2, "dup_line_rate": 0.5, "repeat_rate": 0.2}

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")


def _repeat_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    A window's hash and its position share one number, so that sorting plain
    numbers brings equal windows together.
    """
    def packed(h: Column, bits: Column) -> Column:
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        at = F.sequence(F.lit(0).cast("long"), F.size(h).cast("long") - 3)
        keys = F.transform(at, lambda i: F.xxhash64(
            F.get(h, i.cast("int")), F.get(h, i.cast("int") + 1), F.get(h, i.cast("int") + 2))
            .bitwiseAND(F.bitwise_not(low)).bitwiseOR(i))
        return _let(F.sort_array(keys), lambda k: spans(k, bits, low))

    def spans(k: Column, bits: Column, low: Column) -> Column:
        same = lambda a, b: F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0
        twice = F.filter(k, lambda x, j: F.coalesce(same(x, F.get(k, j - 1)), F.lit(False))
                         | F.coalesce(same(x, F.get(k, j + 1)), F.lit(False)))
        return _let(F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(low))), lambda p: _total(
            F.transform(p, lambda x, j: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, j + 1) - x, F.lit(3))))))

    def counted(h: Column) -> Column:
        bits = F.ceil(F.log2(F.size(h) + 1)).cast("int")
        return F.when(F.size(h) < 4, F.lit(0).cast("long")).otherwise(packed(h, bits))

    return _let(F.transform(tokens, lambda w: F.xxhash64(w)), counted)


def measures(text: Column) -> Column:
    """A struct of the counts that the rules use."""
    text = F.coalesce(text, F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]"))),
                        lambda x: F.xxhash64(x))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    return _let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        count(f"[{_SYMBOLS}]").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeat_words(w).alias("n_repeat_words"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        count("[A-Z!]").alias("n_loud"),
    ))


def _rates(m: Callable[[str], Column]) -> dict[str, Column]:
    words_ = F.greatest(m("n_words"), F.lit(1))
    return {"symbol_rate": m("n_symbols") / words_,
            "loud_rate": m("n_loud") / F.greatest(m("word_chars"), F.lit(1)),
            "dup_line_rate": m("n_dup_lines") / F.greatest(m("n_lines"), F.lit(1)),
            "repeat_rate": m("n_repeat_words") / words_}


def judge(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` (all by default) as struct ``doc``, with ``measures``,
    ``base_failed`` and ``kept``.

    Measures are written once to the session's shared folder, because the
    thresholds need all of them before the first document can be judged.
    """
    spark = docs.sparkSession
    at = f"{run_folder(spark, 'quality')}/measured"
    docs.select(F.struct(*(docs[c] for c in (carry or docs.columns))).alias("doc"),
                F.struct(docs["lang"], docs["source"]).alias("group"),
                measures(docs["text"]).alias("m")).write.parquet(at)
    measured = spark.read.parquet(at)
    rates = _rates(lambda c: F.col(f"m.{c}"))
    base_failed = (F.col("m.n_words") < MIN_WORDS) | (
        100 * F.col("m.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("m.n_words"))
    sketches = measured.where(~base_failed).groupBy("group").agg(
        *(F.kll_sketch_agg_double(rate).alias(name) for name, rate in rates.items()))
    quantile = lambda name, q: F.kll_sketch_get_quantile_double(name, F.lit(q))
    limits = sketches.select(F.col("group").alias("of"), *(
        (quantile(name, 0.75) + F.greatest(
            FENCE * (quantile(name, 0.75) - quantile(name, 0.25)), F.lit(MARGINS[name]))).alias(f"max_{name}")
        for name in rates))
    usual = F.lit(True)
    for name, rate in rates.items():
        usual = usual & F.coalesce(rate <= F.col(f"max_{name}"), F.lit(True))
    return (measured.join(limits, F.col("group").eqNullSafe(F.col("of")), "left")
            .select("doc", F.col("m").alias("measures"), base_failed.alias("base_failed"),
                    (~base_failed & usual).alias("kept")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns."""
    return judge(docs).where("kept").select("doc.*")
