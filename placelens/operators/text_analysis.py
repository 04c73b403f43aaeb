"""Analyses of review text: scores, lexicon coverage, frequent words and a
learned positive-review classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.sentiment import Lexicon, add_scores, polarity_score, sentiment_totals
from placelens.functions.text import tokens
from placelens.operators.ordering import top_k_by_order
from placelens.session import run_folder

REVIEW_KEY = ("place_id", "author_name", "time", "rating", "text")


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct (place, author, time, rating, text) with rating and text present."""
    return (reviews.where(F.col("rating").isNotNull() & F.col("text").isNotNull())
            .select(*REVIEW_KEY).distinct())


def score_texts(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Polarity, subjectivity and hits of every distinct non-null text."""
    return add_scores(reviews.where(F.col("text").isNotNull()).select("text").distinct(), lexicon)


#: What reviewers write about a restaurant.
ASPECTS = ("food", "service", "staff", "price", "atmosphere")


def aspects(reviews: DataFrame, lexicon: Lexicon, names=ASPECTS) -> DataFrame:
    """How positively the sentences of a place's reviews that name an aspect speak of it.

    Each sentence is scored on its own, inside the review's row: only sums are shuffled after repeated rows are dropped.
    """
    wanted = F.array(*[F.lit(a) for a in names])
    texts = reviews.where("text is not null").select("place_id", "author_name", "time", "text").distinct()
    spoken = F.filter(F.transform(F.regexp_extract_all("text", F.lit("[^.!?]+"), 0), tokens), lambda t: F.arrays_overlap(t, wanted))
    scored = F.transform(spoken, lambda t: F.struct(
        F.array_intersect(wanted, t).alias("aspects"),
        sentiment_totals(t, lexicon, lambda s: F.when(s["n"] > 0, s["p"] / s["n"])).alias("polarity")))
    by_aspect = texts.select("place_id", scored.alias("sentences")).select("place_id", "sentences", F.explode(wanted).alias("aspect"))
    polarities = F.transform(F.filter("sentences", lambda s: s["polarity"].isNotNull() & F.array_contains(s["aspects"], F.col("aspect"))),
                             lambda s: s["polarity"])
    per_review = by_aspect.select("place_id", "aspect", F.size(polarities).alias("n"),
                                  F.aggregate(polarities, F.lit(0.0), lambda total, p: total + p).alias("p"))
    return per_review.groupBy("place_id", "aspect").agg(
        F.count_if(F.col("n") > 0).alias("reviews"), F.sum("n").alias("sentences"), (F.sum("p") / F.nullif(F.sum("n"), F.lit(0))).alias("polarity_mean")
    ).where("reviews > 0")


def learned_polarity(reviews: DataFrame, lexicon: Lexicon, least_texts: int = 20) -> DataFrame:
    """Polarity of every common word, learned from the lexicon words of the texts that use it.

    A text passes the mean polarity of its other lexicon words on to each of its words, so no word learns from its own
    entry, and words never meet in pairs.  Reviewers praise more than they blame, so a word's score is its mean over
    texts less that of the average word.  A word that never stands with others from the lexicon scores 0.
    """
    texts = reviews.where("text is not null and text != 'NA'").select("text").distinct()
    words = texts.select(F.array_distinct(tokens("text")).alias("tokens"))
    entries = words.select("tokens", lexicon.lookup(F.col("tokens")).alias("entries"))
    known = F.filter("entries", lambda e: e.isNotNull() & e["i"].isNull())
    told = entries.select(F.size(known).alias("n"), F.aggregate(known, F.lit(0.0), lambda total, e: total + e["p"]).alias("p"),
                          F.explode(F.arrays_zip("tokens", "entries")).alias("word"))
    entry = F.col("word.entries")
    own = entry.isNotNull() & entry["i"].isNull()
    others = F.col("n") - own.cast("int")
    mean = F.when(others > 0, (F.col("p") - F.when(own, entry["p"]).otherwise(0.0)) / others)
    scored = told.groupBy(F.col("word.tokens").alias("token")).agg(
        F.count(F.lit(1)).alias("texts"), F.bool_or(own).alias("in_lexicon"), F.avg(mean).alias("mean"),
        F.bool_or(F.coalesce(entry["i"].isNotNull(), F.lit(False))).alias("intensifier"),
    ).where((F.col("texts") >= least_texts) & ~F.col("intensifier"))
    at = run_folder(reviews.sparkSession, "word_polarity")
    scored.write.parquet(at)
    scored = reviews.sparkSession.read.parquet(at)
    usual = scored.agg(F.avg("mean")).first()[0] or 0.0
    polarity = F.greatest(F.least(F.col("mean") - usual, F.lit(1.0)), F.lit(-1.0))
    return scored.select("token", "texts", "in_lexicon", F.when(F.col("mean").isNull(), 0.0).otherwise(polarity).alias("polarity"))


def word_scores(lexicon: DataFrame) -> DataFrame:
    """Each word's merged senses; intensifiers carry their mean intensity, and
    their polarity and subjectivity come from non-intensity rows only."""
    plain = F.col("intensity").isNull()
    return lexicon.groupBy("word").agg(
        F.count(F.lit(1)).alias("senses"),
        F.avg(F.when(plain, F.col("polarity"))).alias("polarity"),
        F.avg(F.when(plain, F.col("subjectivity"))).alias("subjectivity"),
        F.avg("intensity").alias("intensity")).withColumn(
        "is_intensifier", F.col("intensity").isNotNull())


def coverage(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per city: distinct texts and the share the lexicon can score at all."""
    pairs = reviews.where(F.col("text").isNotNull()).select("city", "text").distinct()
    scored = add_scores(pairs, lexicon, columns=("hits",))
    return scored.groupBy("city").agg(
        F.count(F.lit(1)).alias("texts"), F.count_if(F.col("hits") >= 1).alias("scored")).withColumn(
        "share", F.col("scored") / F.col("texts"))


def disagreement(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Distinct reviews whose stars and scored text disagree.

    The keep condition names polarity once (its sign must match the side the
    stars are on), because the optimizer copies it below the de-duplication
    where it is evaluated per row.
    """
    side = F.when(F.col("rating") >= 4, F.lit(-1.0)).when(F.col("rating") <= 2, F.lit(1.0)).otherwise(F.lit(0.0))
    kept = distinct_reviews(reviews).where(polarity_score("text", lexicon) * side > 0)
    scored = add_scores(kept, lexicon, columns=("polarity",))
    kind = F.when(F.col("rating") >= 4, F.lit("positive_stars")).otherwise(F.lit("negative_stars"))
    return scored.select("place_id", "author_name", "time", "rating", "polarity", kind.alias("kind"))


def frequent_words(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Per rating, the ``k`` tokens found in most distinct reviews."""
    rows = distinct_reviews(reviews)
    words = rows.select("rating", F.explode(F.array_distinct(tokens("text"))).alias("token"))
    counts = words.groupBy("rating", "token").agg(F.count(F.lit(1)).alias("reviews"))
    top = top_k_by_order(counts, ["rating"], [F.desc("reviews"), F.asc("token")], k)
    return top.select("rating", F.col("rank").cast("int").alias("rank"), "token", "reviews")


def keywords(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Per place, the ``k`` tokens with the highest score: the place's reviews that
    hold the token, times the logarithm of how rare the token is among places.

    A review sent again counts once.  Tokens of every place are left out.
    """
    spark, at = reviews.sparkSession, run_folder(reviews.sparkSession, "place_tokens")
    rows = (reviews.where(F.col("text").isNotNull() & (F.col("text") != "NA"))
            .select("place_id", "author_name", "time", "text").distinct())
    (rows.select("place_id", F.explode(F.array_distinct(tokens("text"))).alias("token"))
     .groupBy("place_id", "token").agg(F.count(F.lit(1)).alias("reviews")).write.parquet(at))
    held = spark.read.parquet(at)
    places = held.select("place_id").distinct().count()
    rarity = (held.groupBy("token").agg(F.count(F.lit(1)).alias("d")).where(F.col("d") < places)
              .select("token", F.ln(F.lit(float(places)) / F.col("d")).alias("rarity")))
    scored = held.join(rarity, "token").withColumn("score", F.col("reviews") * F.col("rarity"))
    top = top_k_by_order(scored, ["place_id"], [F.desc(F.round("score", 6)), F.asc("token")], k)
    return top.select("place_id", F.col("rank").cast("int").alias("rank"), "token", "reviews", "score")


def rating_from_text(reviews: DataFrame, cutoff: str = "2023-01-01 00:00:00",
                     num_features: int = 1 << 14) -> DataFrame:
    """Trains on reviews written before ``cutoff`` (UTC) to tell 4-5 star reviews
    from the text alone, then scores every later review.

    Hashed term frequencies of words and word pairs, weighted by inverse
    document frequency, feed a logistic regression; all are Spark ML stages
    that fit and score across the cluster.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, HashingTF, NGram, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from placelens.functions.time import utc_datetime_text

    rows = distinct_reviews(reviews).where(F.col("text") != "NA").select(
        "place_id", "author_name", "time", (F.col("rating") >= 4).alias("label"),
        tokens("text").alias("words"))
    cut = utc_datetime_text(F.lit(cutoff))
    train = rows.where(F.col("time") < cut).withColumn("y", F.col("label").cast("double"))
    test = rows.where(F.col("time") >= cut)
    pipeline = Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features),
        HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=num_features),
        VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf"),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="y", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    return model.transform(test).select(
        "place_id", "author_name", "time", "label",
        vector_to_array("probability")[1].alias("p_positive"))
