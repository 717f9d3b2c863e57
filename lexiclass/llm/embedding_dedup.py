"""Near duplicates among embeddings by tiled comparison in principal-component order.

Vectors are turned onto the principal axes of a sample, where the first few
coordinates hold most of every product.  Sorted along the first axis, they
form tiles, apart for each length of vectors; a pair of tiles is compared only if their ranges come close enough.
Neighbouring tiles travel in groups: a task compares all tiles of two groups, so a vector
is sent once for each group and not for each tile.
Within a pair, the products of the leading coordinates are summed first, and
the norms of what is left bound the rest: a pair that can't reach the threshold
any more is dropped.  The others are decided on the exact vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from lexiclass.llm.components import components
from lexiclass.session import work_dir

TILE = 4096
LEADING = 16
CHUNK = 512
# Most tiles of a group, which a task holds in memory, and the fewest groups that large tables form.
GROUP, GROUPS = 32, 8


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def leading(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The first coordinates of unit vectors, and the norm of the others as one more.

    The product of two such rows is at least that of the vectors themselves.
    """
    first = vectors @ axes[:, :LEADING]
    rest = np.sqrt(np.maximum(0, 1 - (first**2).sum(axis=1, keepdims=True)))
    return np.hstack([first, rest]).astype(np.float32)


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> np.ndarray:
    """Which rows of unit vectors ``a`` and ``b`` have a cosine of ``least`` or more."""
    links = np.zeros((len(a), len(b)), bool)
    first_a, first_b = leading(a, axes), leading(b, axes).T.copy()
    for low in range(0, len(a), CHUNK):
        part = a[low : low + CHUNK]
        # Short floats make the bound twice as fast; their error is far below the margin.
        bound = first_a[low : low + CHUNK] @ first_b >= least - 1e-4
        n = np.count_nonzero(bound)
        if n > bound.size // 8:
            links[low : low + CHUNK] = part @ b.T >= least
        elif n:
            i, j = np.divmod(np.flatnonzero(bound), len(b))
            for at in range(0, n, 1 << 16):
                x, y = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
                links[low + x, y] = np.einsum("ij,ij->i", part[x], b[y]) >= least
    return links


def weights(links: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """The number of vectors, copies included, that each row links to."""
    return np.concatenate([links[i : i + CHUNK] @ copies for i in range(0, len(links), CHUNK)])


def joined_groups(links: np.ndarray) -> np.ndarray:
    """The smallest position connected to each row and then to each column of a link matrix.

    Columns are numbered on from the rows.  Only a few rows are expanded at a time.
    """
    rows, label = len(links), np.arange(sum(links.shape))

    def nearest(matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
        parts = [np.where(matrix[i : i + CHUNK], labels, len(label)).min(axis=1) for i in range(0, len(matrix), CHUNK)]
        return np.concatenate(parts)

    while True:
        first = np.minimum(label[:rows], nearest(links, label[rows:]))
        near = np.concatenate([first, np.minimum(label[rows:], nearest(links.T, first))])
        near = near[near]
        if (near == label).all():
            return label
        label = near


def similar_vectors(table: DataFrame, least: float = 0.95, sample: int = 20_000) -> DataFrame:
    """Links and connected group of every vector.

    Returns ``vec_id``, ``n_links`` (other vectors with a cosine of ``least`` or more),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether it stands for
    its group).  Null and zero vectors, and those with null or non-finite components,
    link with nothing.  Only vectors of the same length link.  The principal axes of each
    length come from at most ``sample`` vectors in all; they only steer the order of work,
    never the result.  Equal vectors take part once, so a vector with very many copies costs
    no more than a single one.
    """
    spark = table.sparkSession
    folder = work_dir(spark, "embeddings")
    # Vectors travel in the precision they came in and are compared in double precision.
    kind = "<f4" if table.schema["embedding"].dataType.elementType == FloatType() else "<f8"
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    marked = table.select(F.col("vec_id").cast("long"), F.when(usable, vector).alias("embedding"))
    classes = marked.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    chosen = classes.select("first").orderBy(F.xxhash64("first"), "first").limit(sample)
    drawn = classes.join(F.broadcast(chosen), "first", "left_semi").select("embedding").toPandas()["embedding"]
    axes = {}
    for width in set(map(len, drawn)):
        known = unit(np.array([v for v in drawn if len(v) == width], float))
        axes[width] = np.linalg.eigh(known.T @ known)[1][:, ::-1].copy()
    shared = spark.sparkContext.broadcast(axes)

    def axes_of(width: int) -> np.ndarray:
        """The principal axes for a length; those of the vectors themselves if the sample has none."""
        found = shared.value.get(width)
        return np.eye(width) if found is None else found

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2).to_pylist()
            widths = np.array([len(v) for v in vectors], np.int32)
            for width in np.unique(widths).tolist():
                at = np.flatnonzero(widths == width)
                x = unit(np.array([vectors[i] for i in at], float))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(widths[at]), batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)),
                     pa.array(x @ axes_of(width)[:, 0]), pa.array([np.array(vectors[i], kind).tobytes() for i in at], pa.binary())],
                    ["width", "first", "copies", "lead", "vector"],
                )

    rows = classes.select("first", "copies", "embedding")
    turned = rows.mapInArrow(turn, "width int, first bigint, copies bigint, lead double, vector binary")

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of neighbours of one length in order of the first axis, each one row."""
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            widths, ids, copies, lead, vectors = zip(*held)
            held.clear()
            return pa.RecordBatch.from_pydict({
                "width": pa.array([widths[0]], pa.int32()), "tile": pa.array([ids[0]], pa.int64()), "low": [min(lead)], "high": [max(lead)],
                "ids": [np.array(ids, np.int64).tobytes()], "copies": [np.array(copies, np.int64).tobytes()], "vectors": [b"".join(vectors)],
            })

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (len(held) == TILE or row[0] != held[-1][0]):
                    yield block()
                held.append(row)
        if held:
            yield block()

    parts = max(1, -(-rows.count() // (4 * TILE)))
    schema = "width int, tile bigint, low double, high double, ids binary, copies binary, vectors binary"
    turned.repartitionByRange(parts, "width", "lead", "first").sortWithinPartitions("width", "lead", "first").mapInArrow(tile, schema).write.parquet(f"{folder}/tiles")
    tiles = spark.read.parquet(f"{folder}/tiles")

    # Unit vectors whose coordinates differ by more than this along any axis are too far apart.
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-9
    size = min(GROUP, -(-tiles.count() // GROUPS)) or 1
    number = F.row_number().over(Window.orderBy("width", "low", "tile")) - 1
    numbers = tiles.select("tile", "width", "low", "high", number.alias("number")).withColumn("group", F.floor(F.col("number") / size))
    spans = numbers.groupBy("group").agg(
        F.min("width").alias("narrow"), F.max("width").alias("wide"), F.min("low").alias("low"), F.max("high").alias("high"))
    # Groups of one length are pruned by their ranges; their tiles are checked again in the task.
    far = "a.wide = b.narrow AND a.narrow = b.wide AND (b.low - a.high > {0} OR a.low - b.high > {0})".format(reach)
    pairs = spans.alias("a").join(spans.alias("b"), F.expr(f"a.group <= b.group AND a.wide >= b.narrow AND NOT ({far})")).select(
        F.col("a.group").alias("one"), F.col("b.group").alias("two"))
    sides = pairs.select("one", "two", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("one").alias("group")), F.struct(F.lit(1).alias("side"), F.col("two").alias("group")))).alias("s"))
    sent = (
        tiles.join(numbers.select("tile", "number", "group"), "tile")
        .join(F.broadcast(sides.select("one", "two", "s.*")), "group")
        .select("one", "two", "side", "number", "width", "low", "high", "ids", "copies", "vectors")
        .repartition(2 * pairs.count() or 1, "one", "two").sortWithinPartitions("one", "two", "side", "number")
    )

    def tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Ids, copies and unit vectors of two tiles, and whether they are one and the same."""
        pair, held = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                one, two, side, number, width, low, high, *blobs = (c[i].as_py() for c in batch.columns)
                if pair != (one, two):
                    pair, held = (one, two), []
                ids, copies = (np.frombuffer(blob, np.int64) for blob in blobs[:2])
                new = number, width, low, high, ids, copies, unit(np.frombuffer(blobs[2], kind).reshape(len(ids), -1).astype(float))
                if side == 0:
                    held.append(new)
                    continue
                for old in held:
                    if old[0] <= number and old[1] == width and old[2] - reach <= high and low - reach <= old[3]:
                        yield *old[4:], *new[4:], old[0] == number

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids_a, copies_a, a, ids_b, copies_b, b, same in tile_pairs(batches):
            links = close_pairs(a, b, axes_of(a.shape[1]), least)
            if same:
                np.fill_diagonal(links, False)
                ids, counts = ids_a, weights(links, copies_a)
                low = high = found = np.flatnonzero(counts)
                # Rows and columns are the same vectors, so each is joined to itself.
                np.fill_diagonal(links, True)
            else:
                ids, counts = np.concatenate([ids_a, ids_b]), np.concatenate([weights(links, copies_b), weights(links.T, copies_a)])
                found = np.flatnonzero(counts)
                low, high = found[found < len(a)], found[found >= len(a)] - len(a)
            if not len(found):
                continue
            label = found[joined_groups(links[np.ix_(low, high)])[: len(found)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[found]), pa.array(counts[found]), pa.array(ids[label])], ["a", "n", "b"]
            )

    sent.mapInArrow(compare, "a bigint, n bigint, b bigint").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    joined = components(links.select("a", "b")).select(F.col("id").alias("first"), "component")
    result = classes.join(counts, "first", "left").join(joined, "first", "left").select(
        "embedding", F.coalesce("component", "first").alias("component_id"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    found = marked.join(result, "embedding", "left")
    return found.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
