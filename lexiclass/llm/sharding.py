"""Uniform random shards of exactly equal size, drawn through a communication matrix.

Each part of the input first learns how many of its rows go to each shard.  These
counts follow the multivariate hypergeometric distribution, as they would after
shuffling all rows at once, and add up to the exact size of every part and every
shard.  So each part permutes its own rows and deals them out by those counts, the
rows travel once, and each shard permutes what it received.

The matrix is drawn down a tree: a node hands the shard sizes it was given on to at
most :data:`FANOUT` children.  All steps are built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.session import work_dir

FANOUT = 32
BLOCK = 200_000
TRIES = 99


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def unit(*key: Column) -> Column:
    """A number above 0, up to 1, that follows from ``key``."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + 1) / F.lit(float(1 << 53))


def log_factorial(x: Column) -> Column:
    """``ln x!`` by Stirling's series, taken at ``x + 8``, where its error is below 1e-10."""
    z = x + 8.0
    series = (z - 0.5) * F.ln(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z * z * z)
    return series - F.ln(reduce(lambda a, b: a * b, [x + float(i) for i in range(1, 8)]))


def hypergeometric(good: Column, bad: Column, n: Column, *key: Column) -> Column:
    """How many of ``n`` rows drawn from ``good`` and ``bad`` ones are good; ``key`` is the seed.

    Ratio of uniforms: a point of a box around the distribution is accepted if it lies
    below the density.  More than half of all tries are accepted, whatever the sizes.
    """
    total = (good + bad).cast("double")
    mean = n * (good / total)
    variance = mean * (bad / total) * ((total - n) / (total - 1))

    def weight(k: Column) -> Column:
        parts = F.array(k, good - k, n - k, bad - n + k)
        return -F.aggregate(parts, F.lit(0.0), lambda sum_, x: sum_ + log_factorial(x))

    def draw(box: Column) -> Column:
        def attempt(number: Column) -> Column:
            u = unit(*key, number)
            x = box["center"] + box["width"] * (unit(*key, -number) - 0.5) / u
            inside = F.floor(F.least(F.greatest(x, box["low"] - 1.0), box["high"] + 1.0))
            return let(inside, lambda k: F.when(
                k.between(box["low"], box["high"]) & (2 * F.ln(u) <= weight(k) - box["top"]), k
            ).otherwise(F.lit(-1)))

        found = F.aggregate(F.sequence(F.lit(1), F.lit(TRIES)), F.lit(-1).cast("bigint"),
                            lambda k, number: F.when(k >= 0, k).otherwise(attempt(number)))
        return let(found, lambda k: F.when(k >= 0, k).otherwise(box["mode"]))

    mode = F.floor((n + 1.0) * (good + 1.0) / (total + 2))
    box = F.struct(
        (mean + 0.5).alias("center"), (1.7155277699214135 * F.sqrt(variance + 0.5) + 0.8989161620588988).alias("width"),
        F.greatest(F.lit(0), n - bad).alias("low"), F.least(good, n).alias("high"),
        mode.alias("mode"), weight(mode).alias("top"),
    )
    return F.when((n == 0) | (good == 0), F.lit(0)).when(n == good + bad, good).when(bad == 0, n).otherwise(let(box, draw))


def dealt(sizes: Column, room: Column, *key: Column) -> Column:
    """One row of the matrix per element of ``sizes``: how many of its rows go to each shard.

    ``room`` holds the rows that each shard takes from all elements together.
    """
    empty = F.array().cast("array<bigint>")

    def one(size: Column, room: Column, number: Column) -> Column:
        start = F.struct(size.alias("rest"), F.aggregate(room, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("pool"), empty.alias("row"))

        def step(state: Column, free: Column) -> Column:
            count = hypergeometric(free, state["pool"] - free, state["rest"], *key, number, F.size(state["row"]))
            return let(count.cast("bigint"), lambda n: F.struct(
                (state["rest"] - n).alias("rest"), (state["pool"] - free).alias("pool"),
                F.concat(state["row"], F.array(n)).alias("row")))

        return F.aggregate(room, start, step, lambda state: state["row"])

    def next_(state: Column, size: Column) -> Column:
        return let(one(size, state["room"], F.size(state["rows"])), lambda row: F.struct(
            F.zip_with(state["room"], row, lambda a, b: a - b).alias("room"),
            F.concat(state["rows"], F.array(row)).alias("rows")))

    start = F.struct(room.alias("room"), F.array().cast("array<array<bigint>>").alias("rows"))
    return F.aggregate(sizes, start, next_, lambda state: state["rows"])


def communication_matrix(parts: DataFrame, shards: list[int], seed: int) -> DataFrame:
    """``(part, counts)``: the rows of each part that go to each shard.

    ``parts`` has ``part``, numbered from 0, and ``n``; the shard sizes add up to all ``n``.
    """
    highest = parts.agg(F.max("part")).first()[0] or 0
    nodes, levels = parts.select(F.col("part").cast("bigint").alias("node"), "n"), []
    while highest or not levels:
        highest //= FANOUT
        grouped = nodes.groupBy(F.floor(F.col("node") / FANOUT).alias("parent")).agg(
            F.array_sort(F.collect_list(F.struct("node", "n"))).alias("children"), F.sum("n").alias("n"))
        levels.append(grouped.select("parent", "children"))
        nodes = grouped.select(F.col("parent").alias("node"), "n")
    found = nodes.select("node", F.array(*[F.lit(n).cast("bigint") for n in shards]).alias("counts"))
    for depth, level in enumerate(reversed(levels)):
        rows = dealt(F.col("children.n"), F.col("counts"), F.lit(seed), F.lit(depth), F.col("node"))
        found = found.join(level, F.col("node") == F.col("parent")).select(
            F.inline(F.arrays_zip(F.col("children.node").alias("node"), rows.alias("counts"))))
    return found.withColumnRenamed("node", "part")


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """All rows of ``docs`` in a uniform random order, cut into ``shards`` of equal size.

    Adds ``shard`` from 0 and ``slot``, the place in the shard, gapless from 0; columns of
    these names are replaced.  Shard sizes differ by one row at most, and the first shards
    take the rows left over.  Rows with nulls and repeated rows count like all others; an
    empty table gives no rows.  The permuted input is written once, so that a lost executor
    can't change what was drawn.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "shards")
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.rand(seed).alias("draw"))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    permuted = own.sortWithinPartitions("draw").select("row", F.spark_partition_id().alias("part"), place.alias("place"))
    permuted.write.parquet(f"{path}/permuted")
    permuted = spark.read.schema(permuted.schema).parquet(f"{path}/permuted")

    parts = permuted.groupBy("part").agg(F.count("*").alias("n"))
    total = parts.agg(F.sum("n")).first()[0] or 0
    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = communication_matrix(parts, sizes, seed)
    # A row's shard is the number of shards whose share of the part ends at or before the row.
    ends = F.transform(F.sequence(F.lit(1), F.size("counts")), lambda i: F.aggregate(
        F.slice("counts", 1, i), F.lit(0).cast("bigint"), lambda a, b: a + b))
    matrix = matrix.select("part", ends.alias("ends"))
    matrix.write.parquet(f"{path}/matrix")
    matrix = spark.read.schema(matrix.schema).parquet(f"{path}/matrix")

    blocks = max(1, -(-total // (shards * BLOCK)))
    sent = permuted.join(matrix, "part").select(
        "row", F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), "part", "place"), F.lit(blocks)).alias("block"),
        F.xxhash64(F.lit(seed + 1), "place", "part").alias("order"), "part", "place")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "block").agg(F.count("*").alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "block").orderBy("order", "part", "place")
    return sent.withColumn("number", F.row_number().over(inside)).join(starts, ["shard", "block"]).select(
        "row.*", "shard", (F.col("first") + F.col("number") - 1).alias("slot"))
