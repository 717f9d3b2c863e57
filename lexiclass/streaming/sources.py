"""Streaming sources and time helpers.

Arriving data is a folder of Parquet files; each new file is picked up by
the next micro-batch.  Time buckets are computed from microseconds since
the epoch, so hours and days are UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def read_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the tables of ``folder`` whose names match ``pattern``.

    A table may be one Parquet file or a folder of part files.  The schema is
    taken from what is present when the stream starts; it is an error if nothing is.
    """
    folder = folder.rstrip("/")
    schema = spark.read.parquet(f"{folder}/{pattern}").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a single file only as the match of a glob.
    return reader.parquet(f"{folder}/{pattern}*")


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(F.floor(micros / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of ``ts``."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))
