"""Scratch storage in the checkpoint directory shared by all executors."""

import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.files import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_copies: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/starmart-{label}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the checkpoint directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins
    accurate size statistics. The files are kept until they are released or the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    scratch_dir = Location(spark, path)
    scratch_dir.make_temporary_folder()
    df.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _copies[materialized_df] = scratch_dir
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        _copies.pop(df).remove_temporary_folder()
