"""Session settings and the shared working folder.

Jobs that write intermediate tables, saved models or streaming checkpoints
place them under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``).  Each call of :func:`work_dir` returns a
new folder below it, so runs never collide and nothing has to be cleared.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the classifier at any scale: adaptive execution
# re-plans joins from real sizes, coalesces small shuffle partitions and
# splits skewed join partitions (a frequent word can sit in most documents).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "lexiclass", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a local session may leave both unset: it gets a private folder.  On a
    cluster such a folder would differ from machine to machine, so that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="lexiclass-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/lexiclass/{name}-{uuid.uuid4().hex}"
