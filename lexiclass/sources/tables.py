"""Parquet tables used by the jobs.

All readers take the folder that holds the tables; column pruning and
filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table written as one large row group is read by a single task; text
    work on it (tokenizing, exploding) would then run on one core.  Rows are
    hashed by their position in the scan, so copies of one line still land
    on different cores, and no sort is needed as round-robin would.  Inputs
    of many files already have enough partitions and are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, F.monotonically_increasing_id())
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base_dir``."""
    return spread(spark.read.parquet(table_path(base_dir, name)))


def train_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw training lines, ``(value string)``."""
    return read_table(spark, base_dir, "train_lines")


def test_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines to classify, ``(value string)``."""
    return read_table(spark, base_dir, "test_lines")
