"""A labelled corpus kept as a revision log ``(doc_id, label, text, revised_at)``.

The current state of a document is its latest revision.  Revisions of one
document are ordered by ``revised_at``, then label, then text, with NULLs
lowest, so the current state is the maximum of that order: merging batches
in any order, or a batch twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REVISION_COLUMNS = ["doc_id", "label", "text", "revised_at"]


def _order_key() -> F.Column:
    return F.struct(F.col("revised_at"), F.col("label"), F.col("text"))


def current_state(log: DataFrame) -> DataFrame:
    """One row per ``doc_id``: its latest revision, values as stored.

    ``max_by`` is a partial aggregate, so each task reduces its share of a
    document before the shuffle, however many revisions it has.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in REVISION_COLUMNS[1:]]), _order_key())
    return log.groupBy("doc_id").agg(latest.alias("r")).select("doc_id", "r.*")


def merge_revisions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The current-state table after applying a batch of revisions."""
    return current_state(current.select(*REVISION_COLUMNS).unionByName(batch.select(*REVISION_COLUMNS)))


def revision_history(log: DataFrame) -> DataFrame:
    """``(doc_id, n_revisions, n_label_changes, first_label, current_label)``.

    Exact copies count once.  A label change is a consecutive pair of
    revisions whose labels differ, NULL being a value of its own.  Revisions are
    compared hour by hour, then the last label of each hour with the first of the
    next, so a document with very many revisions is spread over tasks.
    """
    distinct = log.select(*REVISION_COLUMNS).distinct().withColumn("hour", F.floor(F.unix_seconds("revised_at") / 3600))
    inside = Window.partitionBy("doc_id", "hour").orderBy(
        F.col("revised_at").asc(), F.col("label").asc_nulls_first(), F.col("text").asc_nulls_first()
    )
    changed = (F.row_number().over(inside) > 1) & ~F.col("label").eqNullSafe(F.lag("label").over(inside))
    hours = distinct.withColumn("changed", changed).groupBy("doc_id", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("changed").alias("changes"),
        F.min_by("label", _order_key()).alias("first"),
        F.max_by("label", _order_key()).alias("last"),
    )
    across = Window.partitionBy("doc_id").orderBy("hour")
    border = (F.row_number().over(across) > 1) & ~F.col("first").eqNullSafe(F.lag("last").over(across))
    return hours.withColumn("border", border).groupBy("doc_id").agg(
        F.sum("n").alias("n_revisions"),
        (F.sum("changes") + F.count_if("border")).cast("bigint").alias("n_label_changes"),
        F.min_by("first", "hour").alias("first_label"),
        F.max_by("last", "hour").alias("current_label"),
    )
