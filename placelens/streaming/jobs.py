"""Streaming jobs over the raw and enriched review topics.

Every job reads its topic as a stream and decodes with the same expressions
as the batch jobs, so the final result of a stream over a whole table equals
the batch result over it.  Exact copies of a message (the same topic,
partition and offset), which occur in topic dumps, are collapsed with a
stateful de-duplication wherever they would change a count; a live Kafka
topic has none, and the distinct-review estimate is not changed by them.  No job uses a
watermark on review or broker time: old reviews and late messages are always
counted.  Each query keeps its own checkpoint, so a restart resumes where it
stopped, without losing or repeating output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from placelens.functions.sentiment import Lexicon, with_sentiment
from placelens.functions.wire import FLAG_COLUMNS
from placelens.operators import messages as M
from placelens.operators import serving as SV
from placelens.operators.dialect import direct_messages, printed_reviews
from placelens.operators.flatten import successful
from placelens.operators.registry import reviews_by_name
from placelens.operators.summary import counted_rows
from placelens.sources.topics import TopicSink
from placelens.streaming.sinks import Output, start_changelog, start_fan_out, start_files, start_topic

#: What an enriched record has in common with the raw one it was made from.
SIGHTING_KEY = ("place_id", "author_name", "time")

ENRICHED_COLUMNS = (*M.DECODED_COLUMNS, "polarity", "subjectivity")


@dataclass(frozen=True)
class StreamRun:
    """Folders of one streaming job: outputs under ``root``, checkpoints under
    ``root/_checkpoints`` (one per query)."""

    root: str
    available_now: bool = True
    interval: str | None = None

    def out(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def query_name(self, name: str) -> str:
        # Active query names must be unique in a session; the run folder is.
        return f"{name}-{self.root.rstrip('/').rsplit('/', 1)[-1]}"

    def files(self, df: DataFrame, fmt: str, name: str) -> StreamingQuery:
        return start_files(df, fmt, self.out(name), self.checkpoint(name), self.query_name(name),
                           self.available_now, self.interval)

    def topic(self, df: DataFrame, sink: TopicSink, name: str) -> StreamingQuery:
        return start_topic(df, sink, self.checkpoint(name), self.query_name(name), self.available_now, self.interval)

    def changelog(self, agg: DataFrame, name: str) -> StreamingQuery:
        return start_changelog(agg, self.out(name), self.checkpoint(name), self.query_name(name),
                               self.available_now, self.interval)

    def fan_out(self, df: DataFrame, outputs: dict, name: str) -> StreamingQuery:
        return start_fan_out(df, outputs, self.root, self.checkpoint(name), self.query_name(name),
                             self.available_now, self.interval)


def parsed_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct messages with their parsed payload and reject reason.

    ``dedupe=False`` skips collapsing exact copies, and with it the state of
    one key per message: right for a live Kafka topic, which holds one record
    per (partition, offset); copies occur only in dumps.
    """
    return M.with_parsed(M.distinct_messages(messages) if dedupe else messages)


def scored_records(parsed: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Decoded raw-topic records with the sentiment of their text."""
    return with_sentiment(M.decode_parsed(parsed, extra=("timestamp",)), lexicon)


def enriched_payload(records: DataFrame) -> DataFrame:
    """Enriched records as bare JSON objects for the enriched topic."""
    return M.encode_records(records, wrap_array=False, extra_fields=("polarity", "subjectivity"))


def start_enrich(messages: DataFrame, lexicon: Lexicon, run: StreamRun,
                 dedupe: bool = True, topic: TopicSink | None = None) -> list[StreamingQuery]:
    """Decode and score the raw topic; append to the lake (Parquet), the
    enriched topic (bare JSON objects, one per message) and the quarantine
    (Parquet, with the raw payload and reason).  The enriched topic is a text
    folder beside the lake unless ``topic`` names another, such as a Kafka topic.

    Each sink is its own query with its own checkpoint and file-sink commit
    log.  The enriched topic is fed from the lake's committed files, so every
    text is decoded and scored once and the topic holds exactly the lake's
    rows; it starts once the lake has its first commit.
    """
    parsed = parsed_messages(messages, dedupe)
    records = scored_records(parsed, lexicon).select(*ENRICHED_COLUMNS)
    malformed = M.rejected(parsed)
    lake = run.files(records, "parquet", "lake")
    quarantine = run.files(malformed, "parquet", "quarantine")
    spark = messages.sparkSession
    _await_first_commit(spark, lake, run.out("lake"), run.available_now)
    committed = spark.readStream.schema(records.schema).parquet(run.out("lake"))
    sink = topic or TopicSink(run.out("enriched_topic"))
    return [lake, quarantine, run.topic(enriched_payload(committed), sink, "enriched_topic")]


def _await_first_commit(spark: SparkSession, query: StreamingQuery, path: str, until_done: bool) -> None:
    """Waits until the file sink at ``path`` has committed a batch (or, for a
    run that stops by itself, until it has stopped), and makes sure the sink's
    folder exists even when the run had nothing to write."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    if until_done:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    else:
        # Any entry will do: long runs merge the first ones and delete them.
        log = jvm.org.apache.hadoop.fs.Path(f"{path}/_spark_metadata/[0-9]*")
        fs = log.getFileSystem(conf)
        while not fs.globStatus(log):
            if query.awaitTermination(5):
                if query.exception() is not None:
                    raise query.exception()
                break
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(conf).mkdirs(folder)


def start_refresh(responses: DataFrame, current: DataFrame, run: StreamRun, topic: TopicSink | None = None) -> list[StreamingQuery]:
    """Publish the reviews of every landing response of a tracked place, once for each of the place's names.

    The checkpoints remember which responses were read, so a later run goes
    through new ones only.  Rows go to ``reviews``; the raw topic, by default
    a folder beside it, is fed from its committed files.

    A popular place has many responses and many names.  Its names stay in a
    list until each review is printed, so that is done once for all of them.
    """
    landed = successful(responses).select("response_id", F.col("result.place_id").alias("place_id"), "result")
    names = current.groupBy("place_id").agg(F.collect_list(F.struct("place")).alias("place"))  # structs keep a NULL name
    printed = printed_reviews(reviews_by_name(names, landed))
    rows = printed.select("response_id", F.inline("place"), *[c for c in printed.columns if c not in ("response_id", "place")])
    reviews = run.files(rows, "parquet", "reviews")
    spark = responses.sparkSession
    _await_first_commit(spark, reviews, run.out("reviews"), run.available_now)
    committed = spark.readStream.schema(rows.schema).parquet(run.out("reviews"))
    return [reviews, run.topic(direct_messages(committed), topic or TopicSink(run.out("review_topic")), "review_topic")]


def start_serve(messages: DataFrame, run: StreamRun, dedupe: bool = True, index_format: str | None = None,
                index_options: dict | None = None) -> list[StreamingQuery]:
    """Turn the enriched topic into search documents (JSON lines, the record
    under ``data``), keeping rejected records and malformed messages aside.

    With ``index_format`` the documents also go to a search index through that
    connector.  Their column ``id`` is the same when a batch is sent again;
    equal records of a topic without offsets share one.
    """
    parsed = parsed_messages(messages, dedupe)
    decoded = (SV.with_reject_reason(M.decode_parsed(parsed, with_scores=True))
               .withColumn("kind", F.lit("record")))
    bad = M.rejected(parsed).withColumn("kind", F.lit("malformed"))
    rows = decoded.unionByName(bad, allowMissingColumns=True)

    def rec(b: DataFrame) -> DataFrame:
        return b.where(F.col("kind") == "record").drop("kind", "timestamp", "value", "reason")

    def documents(b: DataFrame) -> DataFrame:
        return SV.nest_documents(SV.to_search_docs(rec(b)), keys=("partition", "offset", "item"))

    outputs = {
        "documents": Output("json", documents),
        "rejects": Output("parquet", lambda b: rec(b).where(F.col("reject_reason").isNotNull())),
        "malformed": Output("parquet", lambda b: b.where(F.col("kind") == "malformed").select(
            "partition", "offset", "timestamp", "value", "reason")),
    }
    if index_format:
        document_id = F.sha2(F.to_json(F.struct("partition", "offset", "item", "data")), 256)
        outputs["index"] = Output(index_format, lambda b: documents(b).select(document_id.alias("id"), "data"),
                                  index_options or {})
    return [run.fan_out(rows, outputs, "serve")]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents written by ``start_serve``, flattened back to columns."""
    schema = T.StructType([
        T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
        T.StructField("item", T.IntegerType()), T.StructField("data", T.StructType(
            [T.StructField(c, t) for c, t in _DOC_TYPES if c not in ("lat", "lon")]
            + [T.StructField("geometry", T.StructType([T.StructField("location", T.StructType([
                T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]))]))]))])
    raw = spark.read.schema(schema).json(path)
    cols = []
    for c in SV.DOC_COLUMNS:
        if c in ("partition", "offset", "item"):
            cols.append(F.col(c))
        elif c in ("lat", "lon"):
            cols.append(F.col(f"data.geometry.location.{c}").alias(c))
        else:
            cols.append(F.col(f"data.{c}").alias(c))
    return raw.select(*cols)


def _doc_types():
    kinds = {"user_ratings_total": T.IntegerType(), "rating": T.IntegerType(), "time": T.TimestampType(),
             "polarity": T.DoubleType(), "subjectivity": T.DoubleType()}
    for f in FLAG_COLUMNS:
        kinds[f] = T.BooleanType()
    return [(c, kinds.get(c, T.StringType())) for c in SV.DOC_COLUMNS
            if c not in ("partition", "offset", "item")]


_DOC_TYPES = _doc_types()


def place_summary_updates(messages: DataFrame, lexicon: Lexicon,
                          dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Running per-place totals, and the distinct (place, author) pairs.

    As for every builder here, pass ``dedupe=False`` for a source whose
    messages carry no (partition, offset), such as a folder of JSON lines.
    """
    records = scored_records(parsed_messages(messages, dedupe), lexicon).where(F.col("place_id").isNotNull())
    totals = records.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"), F.sum("polarity").alias("polarity_sum"),
        F.count("polarity").alias("polarity_n"))
    authors = (records.where(F.col("author_name").isNotNull()).select("place_id", "author_name")
               .dropDuplicates(["place_id", "author_name"]))
    return totals, authors


def counted_row_updates(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Running choice of the row that counts for each place and reviewer.

    A newer review replaces the reviewer's row, an older one that arrives later
    changes nothing, and neither does a copy, so copies need no state.
    """
    return counted_rows(scored_records(M.with_parsed(messages), lexicon).where(F.col("place_id").isNotNull()))


def start_sightings(messages: DataFrame, run: StreamRun, name: str) -> StreamingQuery:
    """Notes when each record of a topic was sent: its place, author and review time with the message's
    coordinates and timestamp.

    A watermark would drop messages that are later than it allows; these files keep them all.
    """
    records = M.decode_parsed(M.with_parsed(messages), extra=("timestamp",))
    return run.files(records.select(*SIGHTING_KEY, "partition", "offset", "item", "timestamp"), "parquet", name)


def unique_review_updates(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Running first sighting, sightings and first rating of each review identity."""
    records = M.decode_parsed(parsed_messages(messages, dedupe), extra=("timestamp",))
    keyed = records.where(F.col("place_id").isNotNull() & F.col("time").isNotNull())
    return keyed.groupBy("place_id", "author_name", "time").agg(
        F.min("timestamp").alias("first_seen"), F.count(F.lit(1)).alias("sightings"),
        F.min(F.struct("timestamp", "partition", "offset", "item", "rating")).alias("first"))


def arrivals_updates(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Running hourly counts of messages, decoded records and malformed messages."""
    parsed = parsed_messages(messages, dedupe)
    per_message = parsed.select(
        "timestamp", F.when(F.col("parsed").isNull(), F.lit(0)).otherwise(F.size("parsed")).alias("records"),
        F.col("reason").isNotNull().alias("malformed"))
    return per_message.groupBy(F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("records").alias("records"),
        F.count_if("malformed").alias("malformed"))


def reject_count_updates(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Running counts of rejected enriched records by reason, plus malformed messages."""
    parsed = parsed_messages(messages, dedupe)
    decoded = SV.with_reject_reason(M.decode_parsed(parsed, with_scores=True))
    reasons = decoded.where(F.col("reject_reason").isNotNull()).select(F.col("reject_reason").alias("reason"))
    bad = M.rejected(parsed).select(F.lit("malformed").alias("reason"))
    return reasons.unionByName(bad).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def distinct_review_estimates(messages: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Running HyperLogLog++ estimate of distinct (author, time) per place.

    The only state is a fixed-size sketch per place.  Exact copies of a message
    carry the same reviews and a sketch ignores repeats, so copies are not
    collapsed first; that would keep a state key for every message.
    """
    records = M.decode_parsed(M.with_parsed(messages)).where(F.col("place_id").isNotNull())
    return records.groupBy("place_id").agg(
        F.approx_count_distinct(F.struct("author_name", "time"), rsd).alias("reviews_estimate"))
