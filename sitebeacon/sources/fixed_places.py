"""Publish tables at fixed paths and catalog names, for tools that do not use this library.

Each table is a plain folder `<root>/<table>` registered as the external table `<database>.<table>`. New data is staged
under `<root>/_staged` and swapped in by renaming, so readers see either a complete table or, briefly, no table.
This requires a file system with atomic directory renames, such as HDFS or a local disk.

Versions written by this run are deleted once superseded. Versions from earlier runs are moved to
`<root>/_superseded`, which a retention policy may empty at any time.
"""

import uuid
from collections.abc import Callable
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.sources.catalog import require_external_or_absent, show_folder
from sitebeacon.sources.files import Files
from sitebeacon.sources.warehouse import WRITE_OPTIONS, Table, resolve_output_root

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION = "version"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"
_UTC_ALIASES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00"}


class FixedPathPublisher:
    """Publishes tables under `root`. As a context manager, it deletes unpublished staging data on exit."""

    def __init__(self, spark: SparkSession, root: str | None, database: str):
        self.spark = spark
        self.root = resolve_output_root(spark, root)
        self._database = database
        self._files = Files(spark, self.root)
        self._staged: dict[Table, str] = {}
        self._prepared: list[tuple[Table, str]] = []
        self._own_places: set[str] = set()
        # ORC timestamps are wall-clock times, which Spark derives from instants using the JVM time zone.
        self._zone = spark._jvm.java.time.ZoneId.systemDefault().getId()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        while self._staged:
            self._files.remove_folder(self._staged.popitem()[1])
        while self._prepared:
            self._files.remove_folder(self._prepared.pop()[1])

    def name(self, table: Table) -> str:
        """Return the qualified catalog name of `table`."""
        return f"{self._database}.{table.name}"

    def stage(self, table: Table, df: DataFrame) -> DataFrame:
        """Write the next version of `table` to a staging folder and read it back for downstream tables."""
        folder = self._staged[table] = self._hidden_folder(table)
        output_df = _convert_orc_timestamps(table, table.conform(df), self._as_instant)
        output_df.write.save(folder, table.format, **WRITE_OPTIONS[table.format])
        return self._finish_staging(table)

    def prepare(self, table: Table, df: DataFrame, version_expr: str) -> None:
        """Write several future versions of `table` in one pass, partitioned by `version_expr` (a SQL date or number)."""
        folder = self._hidden_folder(table)
        self._prepared.append((table, folder))
        output_df = _convert_orc_timestamps(
            table,
            table.conform(df).withColumn(_VERSION, F.expr(version_expr)),
            self._as_instant,
        )
        output_df.write.save(
            folder, table.format, partitionBy=_VERSION, **WRITE_OPTIONS[table.format]
        )

    def stage_prepared(self, table: Table, version: date | int) -> DataFrame | None:
        """Move the prepared partition for `version` to staging and return its rows, or None if it does not exist."""
        partition_paths = [
            f"{folder}/{_VERSION}={version}"
            for prepared_table, folder in self._prepared
            if prepared_table == table
        ]
        if not partition_paths or not self._files.exists(partition_paths[-1]):
            return None
        folder = self._staged[table] = self._hidden_folder(table)
        self._files.rename(partition_paths[-1], folder)
        self._files.write_text(f"{folder}/_SUCCESS", "")
        return self._finish_staging(table)

    def publish(self) -> None:
        """Move all staged tables to their target paths. Nothing moves if any path or name belongs to something else."""
        for table in self._staged:
            require_external_or_absent(self.spark, self.name(table))
            if (
                entries := self._files.names(self._place(table))
            ) and _PUBLISHED_MARKER not in entries:
                raise FileExistsError(
                    f"{self._place(table)} was not published by this job, so it is not replaced."
                )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database}")
        for table in list(self._staged):
            self._swap(table)

    def _hidden_folder(self, table: Table) -> str:
        return f"{self.root}/_staged/{table.name}-{uuid.uuid4().hex}"

    def _finish_staging(self, table: Table) -> DataFrame:
        self._files.write_text(f"{self._staged[table]}/{_PUBLISHED_MARKER}", "")
        staged_df = self.spark.read.load(
            self._staged[table], table.format, _get_storage_schema(table)
        )
        return _convert_orc_timestamps(table, staged_df, self._as_wall_clock)

    def _session_shares_zone(self) -> bool:
        """Return whether the session and JVM time zones match, making a plain cast equivalent and much cheaper."""
        zones = {self._zone, self.spark.conf.get("spark.sql.session.timeZone")}
        return len(zones) == 1 or zones <= _UTC_ALIASES

    def _as_instant(self, column: str) -> str:
        if self._session_shares_zone():
            return f"CAST({column} AS timestamp_ltz)"
        return f"timestamp_seconds(CAST(convert_timezone('{self._zone}', 'UTC', {column}) - {_EPOCH} AS decimal(20, 6)))"

    def _as_wall_clock(self, column: str) -> str:
        if self._session_shares_zone():
            return f"CAST({column} AS timestamp_ntz)"
        return f"convert_timezone('UTC', '{self._zone}', {_EPOCH} + INTERVAL 1 MICROSECOND * unix_micros({column}))"

    def _place(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _swap(self, table: Table) -> None:
        target_path = self._place(table)
        superseded_path = f"{self.root}/_superseded/{table.name}-{uuid.uuid4().hex}"
        if self._files.exists(target_path):
            self._files.rename(target_path, superseded_path)
        self._files.rename(self._staged[table], target_path)
        del self._staged[table]
        show_folder(
            self.spark,
            self.name(table),
            _get_storage_schema(table),
            table.format,
            self._files.qualified(target_path),
        )
        if target_path in self._own_places:
            self._files.remove_folder(superseded_path)
        self._own_places.add(target_path)


def _get_storage_schema(table: Table) -> str:
    """Return the on-disk schema. Spark would write `timestamp_ntz` to ORC as an integer; Parquet has a native type."""
    return (
        table.schema.replace("timestamp_ntz", "timestamp_ltz")
        if table.format == "orc"
        else table.schema
    )


def _convert_orc_timestamps(
    table: Table, df: DataFrame, convert: Callable[[str], str]
) -> DataFrame:
    timestamp_columns = [
        name for name, data_type in table.types.items() if data_type == "timestamp_ntz"
    ]
    return (
        df.withColumns({name: F.expr(convert(name)) for name in timestamp_columns})
        if table.format == "orc"
        else df
    )
