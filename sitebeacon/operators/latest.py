"""Select the latest records for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the `order_by` columns of each key's maximum row (nulls sort lowest), plus any extra `aggregates`.

    Partial aggregation means each input partition shuffles one row per key, however many versions it holds. Spark
    uses a sort-based aggregate here; grouping by a hash of the key first avoids most string comparisons.
    """
    grouped = df.groupBy(F.hash(*keys), *keys).agg(
        F.expr(f"max(struct({', '.join(order_by)})) AS _row"), *aggregates
    )
    return grouped.selectExpr(*keys, "_row.*", *grouped.columns[len(keys) + 2 :])


def get_latest_with_ties(
    df: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return the distinct rows with the latest `time_column` per key. Null times are kept only if all are null.

    A key's full history is never shuffled to one task. The aggregate deduplicates map-side, and Spark applies the
    rank limit both before and after the window's shuffle, so only each partition's top-ranked rows are shuffled.
    """
    other_columns = [column for column in df.columns if column != time_column]
    newest_first = Window.partitionBy(F.hash(*keys), *keys).orderBy(F.desc(time_column))
    return (
        df.groupBy(*other_columns)
        .agg(F.max(time_column).alias(time_column))
        .withColumn("_rank", F.rank().over(newest_first))
        .filter("_rank = 1")
        .selectExpr(*df.columns)
    )
