"""Connected components of a link table, computed as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.session import work_dir


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, as ``id`` and ``component``.

    ``links`` has two id columns, ``a`` and ``b``; ids without a link to another id
    are left out.  Each round points every id at the smallest neighbour of its
    neighbours, first for larger and then for smaller ones, until the table of
    links is a set of stars.  Rounds grow with the logarithm of the longest
    chain.  Every round is written to the shared work folder, so a lost executor
    costs one round, and an id with very many links is only ever one side of a
    join or a pre-aggregated minimum.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")

    def settle(table: DataFrame, number: int) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{number}"
        table.where("a != b").distinct().write.parquet(path)
        written = spark.read.parquet(path)
        state = written.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return written, tuple(state)

    # Each link as larger id ``a`` and smaller id ``b``.
    held, state = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0)
    number = 0
    while state[0]:
        both = held.unionByName(held.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        moved = small.select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
        number += 1
        held, now = settle(moved, number)
        if now == state:
            break
        state = now
    stars = held.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
