"""Deduplicate rows across snapshots of a table so that shared rows are processed only once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_MASK = 64


def pack_snapshots(
    df: DataFrame, column: str, snapshot_ids: Sequence[Column]
) -> DataFrame:
    """Deduplicate rows, replacing `column` with a bitmask of the snapshots in which each row occurs.

    `snapshot_ids` must list all values of `column`. Any number is supported: a row is kept once per block of 64.
    """
    indexed = df.withColumn(
        "_place",
        (F.array_position(F.array(*snapshot_ids), F.col(column)) - 1).cast("int"),
    )
    data_columns = [name for name in df.columns if name != column]
    grouped = indexed.groupBy(
        *data_columns, F.expr(f"_place - _place % {_BITS_PER_MASK} AS _first_place")
    )
    return grouped.agg(
        F.expr(f"bit_or(shiftleft(1L, _place % {_BITS_PER_MASK})) AS _places")
    )


def unpack_snapshots(
    packed: DataFrame, column: str, snapshot_ids: Sequence[Column]
) -> DataFrame:
    """Expand rows derived from `pack_snapshots` to one row per snapshot they occur in, restoring `column`."""
    block = F.slice(F.array(*snapshot_ids), F.col("_first_place") + 1, _BITS_PER_MASK)
    exploded = packed.select("*", F.posexplode(block).alias("_bit", column))
    return exploded.filter("getbit(_places, _bit) = 1").drop(
        "_first_place", "_places", "_bit"
    )
