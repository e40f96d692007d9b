"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sitebeacon.session import is_local
from sitebeacon.sources.files import Files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_live_folders: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Local sessions fall back to a subfolder of the SQL warehouse."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/sitebeacon-work"


def allocate_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/sitebeacon-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and read them back, truncating the lineage.

    The result survives executor loss. It also gives the optimizer accurate size statistics, whereas a Spark
    checkpoint would carry over an estimate that compounds with every join in a loop.
    """
    spark = rows.sparkSession
    folder = allocate_folder(spark, "step")
    _live_folders.add(folder)
    rows.write.parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _checkpoint_folders[materialized_df] = folder
    return materialized_df


def materialize_measured(
    rows: DataFrame, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result with the SQL aggregate metrics observed in the same pass."""
    observation = Observation()
    aggregates = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in measures.items()
    ]
    return materialize(rows.observe(observation, *aggregates)), observation.get


def discard(copy: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by `materialize`. It must not be read afterwards."""
    _remove_folder(copy.sparkSession, _checkpoint_folders.pop(copy))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the block and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this process materialized in the block. Results must be used within the block."""
    existing_folders = set(_live_folders)
    try:
        yield
    finally:
        for folder in _live_folders - existing_folders:
            _remove_folder(spark, folder)


def _remove_folder(spark: SparkSession, own_folder: str) -> None:
    _live_folders.remove(own_folder)
    Files(spark, own_folder).remove_folder(own_folder)
