"""Review topic messages: decoding, quarantine, encoding and topic hygiene.

A message is identified by (topic, partition, offset); a dump may hold exact
copies of one, which count once.  Its payload is the value as UTF-8 with a
leading byte-order mark and all line feeds removed.  A payload that is a JSON
object or an array of objects decodes to one record per object; everything
else is set aside with a reason.  Every function here works on batch and on
streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions import wire as W
from placelens.functions.wire import FLAG_COLUMNS

MESSAGE_KEY = ("topic", "partition", "offset")

DECODED_COLUMNS = (
    "partition", "offset", "item", "city", "place_id", "name", "types", "user_ratings_total",
    "lat", "lon", *FLAG_COLUMNS, "time", "author_name", "author_url", "text", "rating",
)
SCORE_COLUMNS = ("polarity", "subjectivity")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message; exact copies collapse.

    Messages without an offset, such as lines of a text folder, have no key to
    be copies by; each stays.
    """
    own = F.when(F.col("offset").isNull(), F.uuid())
    return messages.withColumn("_own", own).dropDuplicates([*MESSAGE_KEY, "_own"]).drop("_own")


def with_parsed(messages: DataFrame) -> DataFrame:
    """Adds ``parsed`` (array of wire records or NULL) and ``reason`` (NULL when
    the message is accepted, else ``empty``, ``invalid_utf8`` or ``invalid_json``).

    The payload is parsed once into a column of its own; the check that it is
    one value reads that column several times, which keeps the optimizer from
    merging the two steps and parsing twice.
    """
    v = F.col("value")
    ok_bytes = v.isNotNull() & W.valid_utf8(v)
    raw = messages.withColumn("_raw", F.when(ok_bytes, W.parse_json_payload(W.payload_text(v))))
    parsed = raw.withColumn("parsed", W.one_value(F.col("_raw"))).drop("_raw")
    reason = (F.when(v.isNull(), F.lit("empty"))
              .when(~W.valid_utf8(v), F.lit("invalid_utf8"))
              .when(F.col("parsed").isNull(), F.lit("invalid_json")))
    return parsed.withColumn("reason", reason)


def decode_parsed(parsed: DataFrame, with_scores: bool = False, extra=()) -> DataFrame:
    """Typed records of accepted messages, ``item`` being the position in the payload.

    Rejected messages have a NULL ``parsed`` array.  The outer explode and a
    filter on the generated ``item`` drop them; a filter on ``parsed`` itself
    (also the one Spark infers for a plain explode) would be pushed below the
    parse and repeat it.
    """
    rows = (parsed.select(*extra, "partition", "offset", F.posexplode_outer("parsed").alias("item", "r"))
            .where(F.col("item").isNotNull()))
    cols = W.typed_record(F.col("r"))
    if with_scores:
        cols += [W.decimal_to_double(F.col("r")[c]).alias(c) for c in SCORE_COLUMNS]
    return rows.select(*extra, "partition", "offset", F.col("item").cast("int").alias("item"), *cols)


def rejected(parsed: DataFrame) -> DataFrame:
    """Messages that ``with_parsed`` gave a reason, with their original bytes.

    The filter is on a generated column, as in ``decode_parsed``.  On ``reason``
    itself it would be pushed below the parse and repeat it several times.
    """
    return (parsed.select("partition", "offset", "timestamp", "value", F.explode(F.array("reason")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def decode_messages(messages: DataFrame, with_scores: bool = False) -> DataFrame:
    """Decodes a topic dump into typed review records (see module docs)."""
    return decode_parsed(with_parsed(distinct_messages(messages)), with_scores)


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with their original bytes and a reason."""
    return rejected(with_parsed(distinct_messages(messages)))


def encode_records(records: DataFrame, wrap_array: bool = True, keys=(), extra_fields=()) -> DataFrame:
    """JSON payloads of typed records in the ``nearby`` dialect.

    Lists stay JSON arrays, totals and ratings numbers, flags print as
    ``True``/``False``/``Unknown`` and ``time`` as epoch seconds.
    """
    body = F.struct(
        "city", "place_id", "name", "types", "user_ratings_total",
        F.struct(F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon")).alias("location")).alias("geometry"),
        *[W.flag_word(f).alias(f) for f in FLAG_COLUMNS],
        F.unix_seconds("time").alias("time"), "author_name", "author_url", "text", "rating",
        *extra_fields,
    )
    value = F.to_json(F.array(body) if wrap_array else body)
    return records.select(*keys, value.alias("value"))


# Offsets per block when comparing each record with the one before it; a block
# is the largest group one task sorts.
OFFSET_BLOCK = 1 << 20


def _previous_timestamp(records: DataFrame) -> DataFrame:
    """Adds ``prev_ts``: the timestamp of the record with the next smaller offset
    in the same topic partition.

    Records are cut into offset blocks so no task holds a whole partition: a
    window gives the predecessor inside a block, and the last record of the
    nearest earlier block supplies it for each block's first record.
    """
    part = ["topic", "partition"]
    blocked = records.withColumn("block", F.floor(F.col("offset") / OFFSET_BLOCK))
    inner = Window.partitionBy(*part, "block").orderBy("offset")
    blocked = blocked.withColumn("prev_in_block", F.lag("timestamp").over(inner))
    ends = blocked.groupBy(*part, "block").agg(
        F.min("offset").alias("first_offset"),
        F.max(F.struct("offset", "timestamp")).alias("last"))
    ends = ends.withColumn(
        "prev_block_ts", F.lag("last.timestamp").over(Window.partitionBy(*part).orderBy("block")))
    joined = blocked.join(ends.select(*part, "block", "first_offset", "prev_block_ts"), [*part, "block"])
    prev = F.when(F.col("offset") == F.col("first_offset"), F.col("prev_block_ts")).otherwise(F.col("prev_in_block"))
    return joined.withColumn("prev_ts", prev).drop("block", "prev_in_block", "first_offset", "prev_block_ts")


def duplicate_report(*dumps: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct records, extra copies, re-sent payloads,
    first and last broker time, and records that arrived out of offset order.

    Payloads are compared by their SHA-256 digest, taken before any shuffle, so
    no step moves whole payloads across the network.  A record is re-sent
    unless its offset is the least among records with the same payload in its
    topic; that least offset comes from one row per (payload, partition), so
    the count needs no join.
    """
    cols = ["topic", "partition", "offset", "timestamp"]
    rows = dumps[0].select(*cols, F.sha2("value", 256).alias("digest"))
    for d in dumps[1:]:
        rows = rows.unionByName(d.select(*cols, F.sha2("value", 256).alias("digest")))
    part = ["topic", "partition"]
    row_stats = rows.groupBy(*part).agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))
    records = distinct_messages(rows)
    per_partition = (records.where(F.col("digest").isNotNull())
                     .groupBy("topic", "digest", "partition")
                     .agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("first")))
    per_payload = per_partition.groupBy("topic", "digest").agg(
        F.collect_list(F.struct("partition", "n", "first")).alias("parts"))
    least = F.array_min(F.transform("parts", lambda p: p["first"]))
    resent = (per_payload.select("topic", F.explode("parts").alias("p"), least.alias("least"))
              .select("topic", F.col("p.partition").alias("partition"),
                      (F.col("p.n") - F.when(F.col("p.first") == F.col("least"), 1).otherwise(0)).alias("resent"))
              .groupBy(*part).agg(F.sum("resent").alias("resent")))
    ordered = _previous_timestamp(records.select(*part, "offset", "timestamp"))
    record_stats = ordered.groupBy(*part).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("timestamp") < F.col("prev_ts")).alias("out_of_order"))
    return (row_stats.join(record_stats, part).join(resent, part, "left")
            .select(*part, "rows", "records", (F.col("rows") - F.col("records")).alias("copies"),
                    F.coalesce("resent", F.lit(0)).cast("long").alias("resent"),
                    "first_ts", "last_ts", "out_of_order"))
