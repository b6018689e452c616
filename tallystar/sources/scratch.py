"""Scratch storage under the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallystar.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = (
    WeakKeyDictionary()
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallystar-"))
    return context.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> files.TemporaryFolder:
    return files.TemporaryFolder(spark, get_checkpoint_folder(spark), "tallystar")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that lasts until the application exits."""
    return _create_temp_folder(spark).path


def resolve_workspace(spark: SparkSession, root: str | None, name: str) -> str:
    """Return the path ``root/name``, using a scratch folder for trial runs with no ``root``."""
    return f"{root or create_scratch_folder(spark)}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for planning the next join.
    """
    spark = df.sparkSession
    folder = _create_temp_folder(spark)
    df.write.parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing results of ``materialize``, which must not be read afterwards."""
    for df in materialized_dfs:
        _MATERIALIZED_FOLDERS.pop(df).remove()


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's DataFrame, then release the one it was derived from."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df
