"""Output tables with atomic commits.

Each write goes to a new data folder. Once it completes, a small numbered commit file records the folders that
make up the table, so an interrupted job leaves the previous version intact:

    <root>/<table>/data-<id>/...         plain ORC or Parquet files
    <root>/<table>/commit-00000007.json  the highest-numbered commit is current

Concurrent writes to a table are not supported. A run that commits repeatedly, such as a stream, deletes its own
stale folders as it goes. Data from earlier runs is never deleted; `superseded` lists the paths that can be expired.

If `spark.sitebeacon.database` is set, each table is also registered in that database: as an external table if it
is a single folder, and otherwise as a view. The catalog is updated after each commit.
"""

import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from sitebeacon.sources.catalog import show_folder
from sitebeacon.sources.files import Files
from sitebeacon.sources.reader import Source, validate_source_schemas
from sitebeacon.sources.workspace import allocate_folder

DATABASE_SETTING = "spark.sitebeacon.database"

_UNPARTITIONED_KEY = "all"
_PARTITION_COLUMN = "part"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MANAGED_ENTRY_PATTERN = re.compile(
    r"data-[0-9a-f]{32}|commit-\d{8}\.json|_draft-[0-9a-f]{32}\.json"
)
_VARCHAR_PATTERN = re.compile(r"varchar\((\d+)\)")

# Maximum write tasks per partition when `gather` is set, unless Spark splits oversized tasks further.
_WRITERS_PER_PARTITION = 8

# ORC dictionary encoding of IDs and names takes much of the write time, so limit it to low-cardinality columns.
# Hash dictionary lookups are faster than the default tree implementation.
WRITE_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "orc": {
        "compression": "snappy",
        "orc.dictionary.key.threshold": "0.05",
        "orc.dictionary.implementation": "hash",
    },
}


@dataclass(frozen=True)
class Table:
    """An output table definition.

    `columns` is a comma-separated list of 'name type' pairs. `partition_by` is a SQL expression that evaluates to
    a date or an integer. `gather` rebalances rows by partition before writing, which costs a shuffle but avoids
    small files in tables with many partitions. `view` is the SQL template for the catalog view, with `{}` as the
    placeholder for the stored data.
    """

    name: str
    columns: str
    format: str = "parquet"
    partition_by: str | None = None
    gather: bool = False
    rows_per_file: int | None = None
    view: str = "SELECT * FROM {}"

    @property
    def schema(self) -> str:
        """The storage schema, with varchar types replaced by string."""
        return _VARCHAR_PATTERN.sub("string", self.columns)

    @property
    def types(self) -> dict[str, str]:
        """The declared type of each column, in order."""
        return dict(declaration.split() for declaration in self.columns.split(","))

    def stored_form(self, column: str, expr: str | None = None) -> str:
        """Return SQL that casts `expr` (default: the column itself) to the type of `column`, truncating varchars."""
        data_type = self.types[column]
        if varchar := _VARCHAR_PATTERN.fullmatch(data_type):
            # substring scans and copies the string, so skip it when the byte length is within the limit.
            text = f"CAST({expr or column} AS string)"
            return f"IF(octet_length({text}) > {varchar[1]}, substring({text}, 1, {varchar[1]}), {text}) AS {column}"
        return f"CAST({expr or column} AS {data_type}) AS {column}"

    def conform(self, df: DataFrame, *, pad: bool = False) -> DataFrame:
        """Select the declared columns, cast and truncated for storage. With `pad`, fill missing columns with null."""
        missing = self.types.keys() - df.columns if pad else ()
        return df.selectExpr(
            *[
                self.stored_form(name, "NULL" if name in missing else name)
                for name in self.types
            ]
        )


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its folders by partition, and the `label` of the run or batch that committed it."""

    number: int = 0
    label: str | None = None
    partition_by: str | None = None
    folders: dict[str, str] = field(default_factory=dict)

    @property
    def deliveries(self) -> set[str]:
        """The top-level data folders with at least one partition referenced by this commit."""
        return {folder.split("/")[0] for folder in self.folders.values()}


def resolve_output_root(spark: SparkSession, root: str | None) -> str:
    """Return `root` if given; otherwise allocate and log a new path in the cluster's shared folder."""
    if not root:
        root = allocate_folder(spark, "warehouse")
        logging.getLogger(__name__).info(
            "No output folder was named, so tables go to %s", root
        )
    return str(root).rstrip("/")


class Warehouse:
    """Manages the output tables under `root`, which defaults to a new path in the cluster's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_output_root(spark, root)
        self._files = Files(spark, self.root)
        self._own_deliveries: dict[str, set[str]] = defaultdict(set)

    @classmethod
    def fed_by(
        cls,
        spark: SparkSession,
        source: Source,
        table_names: Iterable[str],
        root: str | None,
    ) -> "Warehouse":
        """Validate the schemas of the given source tables, then open the warehouse."""
        validate_source_schemas(spark, source, *table_names)
        return cls(spark, root)

    def last_commit(self, table: Table) -> Commit:
        """Return the latest commit of `table`, or an empty commit numbered 0 if there is none."""
        filename = self._files.last_name(self._path(table), "commit-")
        return (
            Commit(**json.loads(self._files.read_text(self._path(table, filename))))
            if filename
            else Commit()
        )

    def holds(self, table: Table, label: str) -> bool:
        """Return whether the latest commit has `label`. If so, sync the catalog in case a failure left it stale."""
        if self.last_commit(table).label != label:
            return False
        self.show_in_catalog(table)
        return True

    def locations(self, table: Table, partitions: Iterable | None = None) -> list[str]:
        """Return the data paths of `table` or the given partitions. Any ORC or Parquet reader can open them."""
        folders = self.last_commit(table).folders
        selected = (
            folders.keys()
            if partitions is None
            else _format_partition_names(partitions)
        )
        return [
            self._path(table, folder)
            for name, folder in folders.items()
            if name in selected
        ]

    def size(self, table: Table, partitions: Iterable | None = None) -> int:
        """Return the size in bytes of the committed data in `table` or the given partitions."""
        return sum(map(self._files.size, self.locations(table, partitions)))

    def read(self, table: Table, partitions: Iterable | None = None) -> DataFrame:
        """Read the committed rows of `table` or the given partitions. The result is empty before the first commit."""
        locations = self.locations(table, partitions)
        df = self.spark.read.format(table.format).schema(table.schema).load(locations)
        # The optimizer cannot tell that a scan is empty; limit(0) lets it prune downstream joins and shuffles.
        return df if locations else df.limit(0)

    def replace(
        self, table: Table, df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Overwrite `table` with `df` and return the committed table."""
        previous = self.last_commit(table)
        written = self._write(table, df)
        self._commit(table, previous, written, label)
        return self.read(table)

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable,
        label: str | None = None,
    ) -> None:
        """Overwrite only the given partitions with `df`, clearing any of them for which `df` has no rows."""
        previous = self.last_commit(table)
        written = self._write(table, df)
        replaced = _format_partition_names(partitions)
        if unexpected := written.keys() - replaced:
            raise ValueError(
                f"{table.name}: rows lie outside the partitions to replace, in {sorted(unexpected)}"
            )
        retained = {
            name: folder
            for name, folder in previous.folders.items()
            if name not in replaced
        }
        self._commit(table, previous, retained | written, label)

    def append(self, table: Table, df: DataFrame, label: str) -> None:
        """Append `df` to an unpartitioned table, replacing any earlier append with the same label."""
        previous = self.last_commit(table)
        folder = self._write(table, df)[_UNPARTITIONED_KEY]
        self._commit(table, previous, previous.folders | {label: folder}, label)

    def consolidate(
        self, table: Table, df: DataFrame, old_labels: Collection[str], label: str
    ) -> None:
        """Compact the appends in `old_labels` by replacing them with `df`, at the position of the earliest one."""
        previous = self.last_commit(table)
        folder = self._write(table, df)[_UNPARTITIONED_KEY]
        first = next(name for name in previous.folders if name in old_labels)
        retained = {
            name: path
            for name, path in previous.folders.items()
            if name == first or name not in old_labels
        }
        self._commit(table, previous, retained | {first: folder}, label)

    def show_in_catalog(self, table: Table) -> None:
        """Register the latest commit of `table` in the catalog, if a database is configured."""
        database = self.spark.conf.get(DATABASE_SETTING, None)
        if not database:
            return
        name = f"{database}.{table.name}"
        folders = self.last_commit(table).folders
        root = self._files.qualified(self._path(table))
        if _UNPARTITIONED_KEY in folders:
            show_folder(
                self.spark,
                name,
                table.schema,
                table.format,
                f"{root}/{folders[_UNPARTITIONED_KEY]}",
            )
            return
        empty_query = f"(SELECT {', '.join(table.stored_form(column, 'NULL') for column in table.types)} WHERE false)"
        relation = (
            f"{table.format}.`{root}/{{{','.join(folders.values())}}}`"
            if folders
            else empty_query
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS {table.view.format(relation)}"
        )

    def superseded(self) -> list[str]:
        """List unreferenced data folders and commit files that a retention policy can expire between runs."""
        unused = []
        for table in (Table(name, columns="") for name in self._files.names(self.root)):
            commit = self.last_commit(table)
            in_use = {*commit.deliveries, _format_commit_filename(commit)}
            names = filter(
                _MANAGED_ENTRY_PATTERN.fullmatch, self._files.names(self._path(table))
            )
            unused += [self._path(table, name) for name in names if name not in in_use]
        return unused

    def _path(self, table: Table, *segments: str) -> str:
        return "/".join([self.root, table.name, *segments])

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        folder = f"data-{uuid.uuid4().hex}"
        self._own_deliveries[table.name].add(folder)
        path = self._path(table, folder)
        df = table.conform(df)
        file_limit = (
            {"maxRecordsPerFile": table.rows_per_file} if table.rows_per_file else {}
        )
        options = WRITE_OPTIONS[table.format] | file_limit
        if table.partition_by is None:
            df.write.save(path, table.format, **options)
            return {_UNPARTITIONED_KEY: folder}
        df = df.selectExpr("*", f"{table.partition_by} AS {_PARTITION_COLUMN}")
        if table.gather:
            salted_df = df.selectExpr(
                "*", f"pmod(hash(*), {_WRITERS_PER_PARTITION}) AS _lane"
            )
            df = salted_df.hint("rebalance", _PARTITION_COLUMN, "_lane").drop("_lane")
        df.write.save(path, table.format, partitionBy=_PARTITION_COLUMN, **options)
        prefix = f"{_PARTITION_COLUMN}="
        names = [name for name in self._files.names(path) if name.startswith(prefix)]
        return {name.removeprefix(prefix): f"{folder}/{name}" for name in names}

    def _commit(
        self, table: Table, previous: Commit, folders: dict[str, str], label: str | None
    ) -> None:
        commit = Commit(previous.number + 1, label, table.partition_by, folders)
        temp_path = self._path(table, f"_draft-{uuid.uuid4().hex}.json")
        self._files.write_text(temp_path, json.dumps(asdict(commit)))
        self._files.rename(
            temp_path, self._path(table, _format_commit_filename(commit))
        )
        self.show_in_catalog(table)

        # Retain the previous commit's data for in-flight readers.
        owned_folders = self._own_deliveries[table.name]
        for stale_folder in owned_folders - commit.deliveries - previous.deliveries:
            self._files.remove_folder(self._path(table, stale_folder))
            owned_folders.remove(stale_folder)


def _format_commit_filename(commit: Commit) -> str:
    return f"commit-{commit.number:08d}.json"


def _format_partition_names(values: Iterable) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in values}
