"""Joins to tables with one row per key, which split the rows of a frequent key over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_grouped(rows: DataFrame, grouped: DataFrame, on: list[str], key: str, how: str = "inner") -> DataFrame:
    """Join rows to a table that was grouped by the keys ``on``, one of which is ``key``.

    A key that most rows hold overloads its partition.  Spark can split such a
    partition unless one side was grouped by the very keys of the join, so a hash of
    ``key`` is added to them: the grouped table is then shuffled like any other.
    """
    def hashed(frame: DataFrame) -> DataFrame:
        return frame.withColumn(f"{key}_hash", F.xxhash64(key))

    return hashed(rows).join(hashed(grouped), [f"{key}_hash", *on], how).drop(f"{key}_hash")


def join_words(terms: DataFrame, words: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join term rows to a table with one row per word (and any other keys in ``on``)."""
    return join_grouped(terms, words, on, "word", how)
