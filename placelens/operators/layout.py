"""A file layout for the lake that lets lookups by area, place or name skip most files.

Rows are sorted along a curve that keeps near locations together: the bits of
latitude and longitude take turns in one number.  Each file holds one stretch of
the curve, so its Parquet statistics bound a small area, and a Bloom filter tells
which names it lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The least number of files, so that small lakes can be skipped in parts too.
LEAST_FILES = 64

# Each step moves the upper half of every group of bits away from the lower half.
_SPREAD = ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333),
           (1, 0x5555555555555555))


def along_curve(lat: Column, lon: Column) -> Column:
    """The place of a location on the curve; NULL when a coordinate is missing."""
    def spread(share: Column) -> Column:
        bits = (F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * (2**31 - 1)).cast("long")
        for by, mask in _SPREAD:
            bits = bits.bitwiseOR(F.shiftleft(bits, by)).bitwiseAND(F.lit(mask))
        return bits

    located = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    return F.when(located, F.shiftleft(spread((lat + 90) / 180), 1).bitwiseOR(spread((lon + 180) / 360)))


def write_by_area(lake: DataFrame, target: str, rows_per_file: int = 2_000_000) -> None:
    """Writes every row of ``lake``, a table read from files, to the new folder ``target``.

    One location may hold most rows: rows of a location are ordered by name and by where they were read, so they
    spread over as many files as they fill.
    """
    files = max(LEAST_FILES, -(-lake.count() // rows_per_file))
    at = F.col("geometry.location")
    order = ["_curve", "name", "_file", "_row"]
    keyed = lake.select("*", along_curve(at["lat"], at["lon"]).alias("_curve"), F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row"))
    (keyed.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_curve", "_file", "_row")
     .write.option("parquet.bloom.filter.enabled#name", "true").option("parquet.bloom.filter.adaptive.enabled", "true").parquet(target))


def file_areas(written: DataFrame) -> DataFrame:
    """Rows and bounds of each file of a written lake."""
    lat, lon = F.col("geometry.location.lat"), F.col("geometry.location.lon")
    return written.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(lat).alias("lat_min"), F.max(lat).alias("lat_max"),
        F.min(lon).alias("lon_min"), F.max(lon).alias("lon_max"))
