"""Tables that are replaced or appended to as a whole, never half.

Data is written to a fresh attempt folder, then one commit row naming the
attempt is appended to ``<root>/_commits``.  Readers see only committed
attempts: a job stopped half-way leaves an attempt nobody reads, and a
rerun writes a new attempt rather than deleting the old files.  Nothing is
ever overwritten or removed.

* A *snapshot* table keeps the rows of its latest commit (a saved model,
  the output of a batch job).
* A *log* table keeps one attempt per batch number (a streaming sink fed
  by ``foreachBatch``): replaying a batch after a restart replaces that
  batch's rows instead of adding them twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
COMMIT_SCHEMA = "batch_id bigint, attempt string, committed_ns bigint, parts array<string>"


def _attempt_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, root: str, parts: dict[str, DataFrame], batch_id: int | None = None,
           based_on: str | None = None) -> str:
    """Write each named part into a new attempt, then commit it.

    Returns the attempt id.  Without ``batch_id`` the attempt becomes the
    latest snapshot.  A snapshot derived from an earlier one names it in
    ``based_on``: if another commit has come in between, this one is refused,
    as it would undo the other.  The check comes right before the commit row is
    written; writers that reach that point at the same moment need a lock of their own.
    """
    attempt = _attempt_id()
    for name, frame in parts.items():
        frame.write.mode("errorifexists").parquet(f"{root}/{name}/attempt={attempt}")
    if based_on is not None and (latest := latest_attempt(spark, root)) != based_on:
        raise RuntimeError(f"{root} has moved on from {based_on} to {latest}; read it again and retry")
    if batch_id is None:
        batch_id = time.time_ns()
    row = [(int(batch_id), attempt, time.time_ns(), sorted(parts))]
    spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{COMMITS}")
    return attempt


def _commits(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/{COMMITS}")


def has_commits(spark: SparkSession, root: str) -> bool:
    """Whether anything was ever committed; a commit that can't be read is an error."""
    try:
        commits = _commits(spark, root)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return commits.agg(F.count("attempt")).first()[0] > 0


def latest_attempt(spark: SparkSession, root: str) -> str | None:
    """The attempt of the most recent commit, or None."""
    if not has_commits(spark, root):
        return None
    row = _commits(spark, root).agg(F.max_by("attempt", "committed_ns").alias("a")).first()
    return row["a"] if row else None


def log_position(spark: SparkSession, root: str) -> tuple[str, int] | None:
    """What identifies a log table, wherever it is stored, and its latest batch number; None if it has no batch."""
    if not has_commits(spark, root):
        return None
    row = _commits(spark, root).agg(F.min_by("attempt", "committed_ns").alias("log"), F.max("batch_id").alias("batch_id")).first()
    return row["log"], row["batch_id"]


def has_part(spark: SparkSession, root: str, name: str, attempt: str) -> bool:
    """Whether a committed attempt holds the part ``name``."""
    return not _commits(spark, root).where((F.col("attempt") == attempt) & F.array_contains("parts", name)).isEmpty()


def read_snapshot(spark: SparkSession, root: str, name: str, attempt: str | None = None) -> DataFrame:
    """Rows of part ``name`` in the latest (or the given) committed attempt."""
    attempt = attempt or latest_attempt(spark, root)
    if attempt is None:
        raise FileNotFoundError(f"no committed table under {root}")
    return spark.read.parquet(f"{root}/{name}/attempt={attempt}")


def read_log(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Rows of part ``name`` over all batches, one committed attempt per batch."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema + ", attempt string")
    if not has_commits(spark, root):
        if schema is None:
            raise FileNotFoundError(f"no committed batch under {root}")
        return spark.createDataFrame([], schema)
    chosen = (
        _commits(spark, root)
        .where(F.array_contains("parts", name))
        .groupBy("batch_id")
        .agg(F.max_by("attempt", "committed_ns").alias("attempt"))
        .select("attempt")
    )
    data = reader.option("basePath", f"{root}/{name}").parquet(f"{root}/{name}/attempt=*")
    return data.join(chosen, "attempt", "left_semi").drop("attempt")
