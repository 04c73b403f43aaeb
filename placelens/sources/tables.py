"""Table readers.

Each table is a Parquet dataset named ``<name>.parquet`` under a data folder.
Readers return lazy DataFrames, so Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "places", "place_responses", "tracked_places", "review_messages",
    "enriched_messages", "review_lake", "sentiment_lexicon", "search_docs",
    "chat_requests", "lake_offsets",
)

#: File bytes that a micro-batch reads, so that a long dump isn't one batch.
BATCH_BYTES = 1 << 40


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one named table."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one named table."""
    return stream_parquet(spark, table_path(data_dir, name), max_files_per_trigger)


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams a Parquet dataset with the schema of what is there now.

    A folder is watched for new files, which come in micro-batches of at most
    ``max_files_per_trigger`` files, or of about ``BATCH_BYTES``.  A single file is read through a
    one-file glob, because the streaming file source needs a folder as its
    base path.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, base = path.rsplit("/", 1)
    return reader.option("basePath", parent).parquet(f"{parent}/{base[:-1]}[{base[-1]}]")


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """The review lake: a whole folder of part files or a single part file."""
    return spark.read.parquet(path)


def read_registry(spark: SparkSession, path: str, columns=("place", "place_id")) -> DataFrame:
    """Registry rows with only the columns asked for."""
    return spark.read.parquet(path).select(*columns)


def place_details_schema() -> T.StructType:
    """Schema of a landed place-details response: status plus the nested result."""
    review = T.StructType([
        T.StructField("time", T.LongType()), T.StructField("author_name", T.StringType()),
        T.StructField("author_url", T.StringType()), T.StructField("text", T.StringType()),
        T.StructField("rating", T.IntegerType())])
    component = T.StructType([
        T.StructField("long_name", T.StringType()), T.StructField("short_name", T.StringType()),
        T.StructField("types", T.ArrayType(T.StringType()))])
    flags = ["serves_beer", "serves_breakfast", "serves_brunch", "serves_dinner", "serves_lunch",
             "serves_vegetarian_food", "serves_wine"]
    result = T.StructType(
        [T.StructField("place_id", T.StringType()), T.StructField("name", T.StringType()),
         T.StructField("adr_address", T.StringType()),
         T.StructField("address_components", T.ArrayType(component)),
         T.StructField("geometry", T.StructType([T.StructField("location", T.StructType([
             T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())]))])),
         T.StructField("types", T.ArrayType(T.StringType())),
         T.StructField("user_ratings_total", T.IntegerType()), T.StructField("rating", T.DoubleType())]
        + [T.StructField(f, T.BooleanType()) for f in flags]
        + [T.StructField("reviews", T.ArrayType(review))])
    return T.StructType([
        T.StructField("response_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
        T.StructField("producer", T.StringType()), T.StructField("status", T.StringType()), T.StructField("result", result)])


def read_place_details(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Landed place-details responses (JSON documents with ``status``,
    ``result`` and what the fetch added: ``response_id``, ``fetched_at`` and ``producer``), with an explicit schema so nothing is inferred per file."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(place_details_schema()).json(path)


def damaged_details(spark: SparkSession, path: str) -> DataFrame:
    """Lines of landed responses that are not a whole JSON document of their format, as ``value``."""
    mark = T.StructField("_damaged", T.StringType())
    doc = F.from_json("value", T.StructType([*place_details_schema().fields, mark]),
                      {"columnNameOfCorruptRecord": "_damaged"})
    lines = spark.read.text(path).where(F.trim("value") != "")
    return lines.where(doc.isNull() | doc["_damaged"].isNotNull())


def has_files(spark: SparkSession, path: str) -> bool:
    """True when the folder ``path`` exists and holds anything."""
    jvm = spark.sparkContext._jvm
    inside = jvm.org.apache.hadoop.fs.Path(f"{path}/*")
    return bool(inside.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(inside))


def read_search_docs(spark: SparkSession, path: str) -> DataFrame:
    """Documents written by the serving job: the fields under ``data``."""
    from placelens.streaming.jobs import read_documents
    return read_documents(spark, path)
