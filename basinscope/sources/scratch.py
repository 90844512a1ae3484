"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from basinscope.sources.folders import create_run_folder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's configured checkpoint directory.

    Only a local session may leave it unset, in which case the system temp directory is used.
    """
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared storage. Data written there is retained until the application ends."""
    checkpoint_dir = get_checkpoint_folder(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if run_key not in _run_folders:
        _run_folders[run_key] = create_run_folder(spark, checkpoint_dir)
    return f"{_run_folders[run_key]}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back to truncate lineage and avoid recomputation."""
    path = generate_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint. Unlike `materialize`, this preserves partitions and row order."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(
            generate_scratch_path(rows.sparkSession, "checkpoints")
        )
    return rows.checkpoint()
