"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shedflow.sources.files import OwnedFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below the folder named by ``spark.checkpoint.dir``, in a subfolder for this application."""
    folder = (
        _scope.get()
        or f"{_get_checkpoint_dir(spark)}/shedflow-{spark.sparkContext.applicationId}"
    )
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written in this context on exit, so they do not accumulate during long runs."""
    folder = OwnedFolder(spark, _get_checkpoint_dir(spark))
    token = _scope.set(folder.uri)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize_to_parquet(
    df: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back with ``spark``.

    Unlike a checkpoint, the table supports column pruning and has a known size. The planner therefore
    broadcasts it if, and only if, it is below ``spark.sql.autoBroadcastJoinThreshold``, and does so
    without first shuffling the other side of the join. ``compression`` overrides the session's codec.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shedflow-"))
    return sc.getCheckpointDir()
