"""Shared working folders for jobs that write intermediate tables.

Jobs write their lakes and lineage cuts below the folder the cluster names in
``spark.checkpoint.dir``: a shared file system that every executor and the
driver can reach, so a lost executor never takes written work with it.  Only
a local-mode session with no checkpoint folder configured gets a fresh folder
of its own; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="pricelake-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/pricelake/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_parquet(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet to a fresh shared work folder and read it back.

    Later steps read the typed, columnar copy (only the columns they use)
    instead of recomputing ``df``.  Returns the reread frame and its folder,
    which the caller removes with ``remove_staged`` when done.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path), path


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a folder made by ``stage_parquet`` in this run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Has Spark delete the shuffle files of every query as soon as it ends.

    Otherwise they stay on disk until the driver collects garbage.  For jobs of
    several steps that each stage their result.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


# Largest row count and size, as JSON text, of a side that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 512 << 20


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast hint for ``df`` only when it is proven small.

    The side is kept (memory, spilling to disk) while at most
    ``max_rows + 1`` of its rows are measured; it gets the hint when it holds
    at most ``max_rows`` rows and ``max_bytes``, and is then broadcast from the kept copy.  A
    larger side is released and returned unhinted, leaving Spark to plan a
    shuffle join (with adaptive skew-join splitting) instead.  A lost
    executor's share of the kept side is recomputed from its lineage.
    """
    small = df.persist(StorageLevel.MEMORY_AND_DISK)
    width = F.octet_length(F.to_json(F.struct("*"))).cast("long").alias("width")
    held = small.select(width).limit(max_rows + 1).agg(F.count("*").alias("rows"), F.sum("width").alias("bytes")).first()
    if held["rows"] <= max_rows and (held["bytes"] or 0) <= max_bytes:
        return F.broadcast(small)
    small.unpersist()
    return df
