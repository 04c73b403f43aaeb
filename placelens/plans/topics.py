"""Jobs over the review topics and the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelens.operators import messages as M
from placelens.operators import serving as SV
from placelens.session import run_folder
from placelens.sources.tables import read_table


def decode_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw review topic decoded into typed review records."""
    return M.decode_messages(read_table(spark, data_dir, "review_messages"))


def quarantine_malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review messages that cannot be decoded, with their payload and the reason."""
    return M.quarantine(read_table(spark, data_dir, "review_messages"))


def decode_enriched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched topic decoded into typed records with their stored sentiment scores."""
    return M.decode_messages(read_table(spark, data_dir, "enriched_messages"), with_scores=True)


def split_servable(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each enriched record, the first missing field that stops it being served (NULL when
    it can be)."""
    return SV.with_reject_reason(decode_enriched_messages(spark, data_dir)).select(
        "partition", "offset", "item", "place_id", "reject_reason")


def to_search_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servable enriched records shaped as search documents: first category only and a lat/lon
    point."""
    return SV.to_search_docs(decode_enriched_messages(spark, data_dir))


def rebuild_search_index(spark: SparkSession, data_dir: str, index_format: str = "json",
                         index_options: dict | None = None) -> DataFrame:
    """Rebuilds the search index from the enriched topic: each review once, in its
    latest version.  Returns the documents.

    They are written as JSON lines, or sent through the connector
    ``index_format`` with ``index_options``, which should name ``doc_id`` as the
    document's id (``es.mapping.id`` for Elasticsearch).
    """
    parsed = M.with_parsed(M.distinct_messages(read_table(spark, data_dir, "enriched_messages")))
    at = run_folder(spark, "search_index")
    SV.latest_documents(M.decode_parsed(parsed, with_scores=True, extra=("timestamp",))).write.parquet(f"{at}/rows")
    docs = spark.read.parquet(f"{at}/rows")
    writer = SV.nest_documents(docs, keys=("doc_id",)).write.format(index_format)
    if index_options is None:
        writer.save(f"{at}/documents")
    else:
        writer.mode("append").options(**index_options).save()
    return docs


def conform_search_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search-index dump read with the index's declared field types and date formats."""
    return SV.conform_documents(read_table(spark, data_dir, "search_docs"))


def search_docs_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place: what the search index holds, typed means and time parse problems."""
    return SV.docs_by_place(conform_search_docs(spark, data_dir))


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic hygiene per topic partition: records, extra copies, re-sent payloads and out-of-
    order arrivals."""
    return M.duplicate_report(read_table(spark, data_dir, "review_messages"),
                              read_table(spark, data_dir, "enriched_messages"))
