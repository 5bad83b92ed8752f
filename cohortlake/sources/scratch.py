"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import atexit
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlake.sources import formats

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    removed when Python exits.
    """
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None):
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        temp_dir = tempfile.TemporaryDirectory(
            prefix="cohortlake-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path."""
    return f"{get_checkpoint_dir(spark)}/cohortlake/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Downstream steps benefit from column pruning and accurate size statistics for query planning.
    """
    path = new_folder(df.sparkSession, "step")
    formats.create_writer(df).save(path)
    return formats.read(df.sparkSession, path, df.schema)
