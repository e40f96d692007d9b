"""Helpers for reading source tables as streams and writing streams to the warehouse.

Each run processes all available data and then stops. Checkpoints and state are stored alongside the output tables,
so a run with the same output folder resumes where the previous one finished or was interrupted.

No stream sets a watermark, because source rows can arrive months late and must not be dropped.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sitebeacon.session import ROCKSDB_STATE_SETTINGS, is_local, settings
from sitebeacon.sources.files import Files
from sitebeacon.sources.keyed_table import KeyedTable
from sitebeacon.sources.reader import read_source, source_path
from sitebeacon.sources.schemas import source_ddl
from sitebeacon.sources.warehouse import Table, Warehouse

DEFAULT_BATCHES = 3

# By default, Spark skips files with a modification time more than a week older than the newest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_MAX_FILES_PER_BATCH = 10_000
_BYTES_PER_REPLAY_FILE = 2**20


def read_stream(
    warehouse: Warehouse, source: str, table_name: str, batches: int
) -> DataFrame:
    """Read a source table as a stream, spreading its current files over roughly `batches` micro-batches.

    A folder is read in place, and files added later are picked up by subsequent runs.
    A single-file table is first split into multiple files in the warehouse. The split happens only once.
    """
    spark = warehouse.spark
    folder = source_path(source, table_name)
    if not Files(spark, folder).is_folder(folder):
        folder = _split_for_replay(warehouse, source, table_name, batches)
    files_per_batch = math.ceil(Files(spark, folder).count_data_files(folder) / batches)
    return (
        spark.readStream.schema(source_ddl(table_name))
        .option(
            "maxFilesPerTrigger", min(max(files_per_batch, 1), _MAX_FILES_PER_BATCH)
        )
        .options(**NO_FILE_AGE_LIMIT_OPTIONS)
        .parquet(folder)
    )


def drop_repeats(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream within and across micro-batches.

    Spark's streaming deduplication has no map-side step, so it would shuffle every duplicate of a row to the one
    task that holds its state. To avoid this, each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.Table.from_batches([batch])
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def run_stream(
    warehouse: Warehouse,
    table: Table,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    *,
    mode: str = "append",
    cache: bool = False,
) -> None:
    """Run the streaming query for `table`, calling `process_batch` with each micro-batch and its unique label.

    After a restart, the last batch may be replayed with the same rows and label. Set `cache` for stateful streams
    where `process_batch` may read a batch twice or not at all, since evaluating the batch is what updates the state.
    """
    # Spark disables adaptive query execution (AQE) for stateful stream batches, so skewed joins would not be split.
    # A union is planned by the session of its first operand, so start from an empty DataFrame with AQE enabled.
    empty_aqe_df = warehouse.spark.createDataFrame([], stream.schema).limit(0)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            if cache:
                batch.persist().count()
            process_batch(empty_aqe_df.union(batch), f"batch-{batch_id}")
        finally:
            batch.unpersist()

    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{table.name}")
        .foreachBatch(run_batch)
        .trigger(availableNow=True)
    )
    with settings(warehouse.spark, get_state_store_defaults(warehouse.spark)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregation(
    warehouse: Warehouse, table: Table, keys: Sequence[str], aggregation: DataFrame
) -> DataFrame:
    """Run a streaming aggregation, upsert each batch's updated groups into `table`, and return the table."""
    keyed_table = KeyedTable(warehouse, table, keys)
    run_stream(
        warehouse, table, aggregation, keyed_table.upsert, mode="update", cache=True
    )
    return keyed_table.read()


def get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the state store settings that the session has not configured.

    Clusters keep state on disk in RocksDB. Local sessions use one state partition per core instead of Spark's
    default of 200, since every partition commits files in every batch.
    """
    local_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    defaults = local_defaults if is_local(spark) else ROCKSDB_STATE_SETTINGS
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def _split_for_replay(
    warehouse: Warehouse, source: str, table_name: str, batches: int
) -> str:
    spark = warehouse.spark
    path = source_path(source, table_name)
    files = Files(spark, path)
    replay_table = Table(f"{table_name}_replay", source_ddl(table_name))
    size = files.size(path)
    version = f"{size} bytes at {files.modified_at(path)}"
    split_version = warehouse.last_commit(replay_table).label
    if split_version is None:
        files_per_batch = min(
            math.ceil(size / batches / _BYTES_PER_REPLAY_FILE),
            spark.sparkContext.defaultParallelism,
        )
        df = read_source(spark, source, table_name)
        rows_per_file = math.ceil(df.count() / batches / files_per_batch)
        warehouse.append(
            replace(replay_table, rows_per_file=rows_per_file), df, label=version
        )
    elif split_version != version:
        raise ValueError(
            f"{path} has changed since it was streamed. Deliver new rows as further files in a folder."
        )
    return warehouse.locations(replay_table)[0]
