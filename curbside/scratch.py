"""Shared scratch directory for intermediate results that must survive executor loss."""

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Small row groups reduce writer memory usage and increase read parallelism.
_SCRATCH_PARQUET = {"compression": "zstd", "parquet.block.size": 16 << 20}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="curbside-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        scratch_dir = temp_dir.name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{get_scratch_root(spark)}/curbside-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage and avoid recomputing it on reuse."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet so Spark has accurate size statistics.

    A checkpoint retains its plan's size estimate. In iterative joins those estimates multiply
    until computing them takes longer than running the query.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.options(**_SCRATCH_PARQUET).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
