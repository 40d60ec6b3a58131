"""Where jobs that write keep their output when the caller gives no location."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory).  Only a local-mode session without one gets a fresh private
    folder, which is also registered as its checkpoint directory; a cluster
    session without one is an error, since a machine-local folder would not be
    visible to executors.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return (sc.getCheckpointDir() or root).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs that write need one"
        )
    root = tempfile.mkdtemp(prefix="jobmarket-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(table: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """The table from scratch files of its own, so that later steps know its size and do not compute it again.

    They lie below ``folder``, if given, so that the caller can delete those of several steps together.
    """
    path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}" if folder else scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark removes a query's shuffle files when the query ends, not when the driver next collects garbage.

    For jobs of several written steps, so that they need disk for the largest step instead of all together.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
