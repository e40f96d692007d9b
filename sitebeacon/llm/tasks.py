"""Helpers for running vectorized functions on size-limited Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitebeacon.sources.files import Files
from sitebeacon.sources.workspace import allocate_folder

BATCH_BYTES = 2**21

# Spark's default 64 MiB batches are buffered off-heap several times over, and get split into small ones here anyway.
_TRANSFER_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 7 * 2**20

Columns = Sequence[Sequence]
"""Result columns in schema order, as Arrow arrays, NumPy arrays or lists."""

_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_library_lock = Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to batches of `df` without a shuffle. Only a single-row batch can exceed `batch_bytes`."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like `map_batches`, but `func` iterates over a partition's batches and can keep state between them."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(batches):
        sub_batches = (
            sub_batch
            for batch in batches
            for sub_batch in _split_batch(batch, batch_bytes)
        )
        for columns in func(sub_batches):
            yield _to_record_batch(columns, arrow_schema)
        # The Python worker is reused, and its next task may need the memory for something other than Arrow.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group of `df` as a single batch. The caller must choose `keys` that bound the group size."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_group(group):
        return pa.Table.from_batches(
            [
                _to_record_batch(
                    func(pa.concat_batches(group.to_batches())), arrow_schema
                )
            ]
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def rows_to_columns(rows: Iterator[tuple]) -> Columns:
    """Transpose row tuples into result columns."""
    return list(zip(*rows))


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch.slice(0, len(batch) // 2), max_bytes)
        yield from _split_batch(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(
            columns or [[]] * len(arrow_schema), arrow_schema, strict=True
        )
    ]
    return pa.record_batch(arrays, schema=arrow_schema)


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    if spark.conf.get(_TRANSFER_BYTES_SETTING, None) is None:
        spark.conf.set(_TRANSFER_BYTES_SETTING, _TRANSFER_BYTES)
    with _library_lock:
        if spark.sparkContext not in _contexts_with_library:
            _distribute_library(spark)
            _contexts_with_library.add(spark.sparkContext)
    return to_arrow_schema(StructType.fromDDL(schema))


def _distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip in the shared folder, so they do not need it installed."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{allocate_folder(spark, 'library')}.zip"
    files = Files(spark, zip_path)
    files.write_bytes(zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualified(zip_path))
