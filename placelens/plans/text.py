"""Jobs over review text and the sentiment lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelens.functions.sentiment import Lexicon, load_lexicon
from placelens.operators import text_analysis as TA
from placelens.operators.copies import copied_texts
from placelens.sources.tables import read_table


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """The merged sentiment lexicon of ``data_dir``, for scoring."""
    return load_lexicon(read_table(spark, data_dir, "sentiment_lexicon"))


def _lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_lake")


def score_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every distinct lake text."""
    return TA.score_texts(_lake(spark, data_dir), lexicon(spark, data_dir))


def lexicon_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lexicon word with its senses merged: scores, intensity and whether it is an
    intensifier."""
    return TA.word_scores(read_table(spark, data_dir, "sentiment_lexicon"))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: the share of distinct review texts the lexicon can score at all."""
    return TA.coverage(_lake(spark, data_dir), lexicon(spark, data_dir))


def sentiment_rating_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews whose stars and scored text disagree."""
    return TA.disagreement(_lake(spark, data_dir), lexicon(spark, data_dir))


def frequent_words_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per star rating: the ten words found in most distinct reviews."""
    return TA.frequent_words(_lake(spark, data_dir), 10)


def place_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each place is known for: the ten words that most set its reviews apart from those
    of other places."""
    return TA.keywords(_lake(spark, data_dir), 10)


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """What reviewers like and dislike about each place: its food, service, staff, price and
    atmosphere."""
    return TA.aspects(_lake(spark, data_dir), lexicon(spark, data_dir))


def learned_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the words that the sentiment lexicon lacks, learned from the reviews that use them;
    lexicon words are scored too, each without its own entry, to show how well that works."""
    return TA.learned_polarity(_lake(spark, data_dir), lexicon(spark, data_dir))


def copied_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal or nearly equal texts posted by different reviewers, a sign of paid or automated
    reviews."""
    return copied_texts(_lake(spark, data_dir))


def rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """A classifier of positive (4-5 star) reviews from text alone, trained on reviews before
    2023 and applied to 2023 reviews."""
    return TA.rating_from_text(_lake(spark, data_dir))
