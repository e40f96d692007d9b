"""Upserts whose write cost scales with batch size rather than table size."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebeacon.operators.skew import skew_aware_join
from sitebeacon.sources.warehouse import Table, Warehouse

MAX_BATCH_FOLDERS = 16


class KeyedTable:
    """A merge-on-read table stored as a changelog, where `copies` is 1 for an insert and -1 for a delete.

    Each batch appends its changes, and reads sum them. The newest log folders are periodically compacted into one.
    An older folder is included only once the newer ones reach its size, which limits write amplification.

    Each batch has a `label`. Replaying the last batch after a restart is idempotent.
    """

    def __init__(self, warehouse: Warehouse, table: Table, keys: Sequence[str]):
        self._warehouse = warehouse
        self._keys = list(keys)
        self._columns = list(table.types)
        view = f"SELECT {', '.join(self._columns)} FROM {{}} GROUP BY ALL HAVING sum(copies) > 0"
        self._log = replace(table, columns=f"{table.columns}, copies bigint", view=view)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in `keys_df`. Key matching is null-safe."""
        return self.read_counted(keys_df).drop("copies")

    def read_counted(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Like `read`, but include each row's net count in the `copies` column."""
        log = self._warehouse.read(self._log)
        if keys_df is not None:
            join_key = F.struct(*self._keys).alias("_key")
            log = skew_aware_join(
                log.select("*", join_key),
                keys_df.select(join_key).distinct(),
                ["_key"],
                "left_semi",
            )
        return self._fold(log)

    def has_applied(self, label: str) -> bool:
        """Return whether `label` identifies the last applied batch."""
        return self._warehouse.holds(self._log, label)

    def merge(
        self,
        incoming: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        label: str,
    ) -> DataFrame:
        """Replace the existing rows for the keys in `incoming` with `combine(existing, incoming)`."""
        return self.revise(
            self.read(incoming), lambda existing: combine(existing, incoming), label
        )

    def upsert(self, incoming: DataFrame, label: str) -> DataFrame:
        """Insert the `incoming` rows, replacing any existing rows with the same keys."""
        return self.revise(self.read(incoming), lambda _: incoming, label)

    def revise(
        self,
        existing: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str,
    ) -> DataFrame:
        """Replace the `existing` rows with `transform(existing)`. Only the net changes are written and returned."""
        if not self.has_applied(label):
            inserts = transform(existing).selectExpr(*self._columns, "1L AS copies")
            self.add(inserts.union(existing.selectExpr(*self._columns, "-1L")), label)
        return self._warehouse.read(self._log, [label])

    def add(self, changes: DataFrame, label: str) -> None:
        """Append changes that already have a `copies` column, without looking up existing rows."""
        if not self.has_applied(label):
            self._warehouse.append(self._log, self._fold(changes), label)
            self._compact(label)

    def _fold(self, changes: DataFrame) -> DataFrame:
        return (
            changes.groupBy(*self._columns)
            .agg(F.sum("copies").alias("copies"))
            .filter("copies <> 0")
        )

    def _compact(self, label: str) -> None:
        """Compact the log if needed, excluding the last batch because downstream tables may still need its changes."""
        *older_folders, _ = self._warehouse.last_commit(self._log).folders
        if len(older_folders) < MAX_BATCH_FOLDERS:
            return
        to_compact = [older_folders.pop(), older_folders.pop()]
        while older_folders and self._warehouse.size(
            self._log, older_folders[-1:]
        ) <= self._warehouse.size(self._log, to_compact):
            to_compact.append(older_folders.pop())
        self._warehouse.consolidate(
            self._log,
            self._fold(self._warehouse.read(self._log, to_compact)),
            to_compact,
            label,
        )
