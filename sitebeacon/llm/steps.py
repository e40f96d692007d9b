"""Materialize intermediate results to shared storage so that they survive executor loss."""

from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebeacon.session import settings
from sitebeacon.sources.workspace import discard, materialize_measured

MAX_BROADCAST_BYTES_SETTING = "spark.sitebeacon.llm.maxBroadcastBytes"

_DEFAULT_MAX_BROADCAST_BYTES = 2**24
# Shuffle files are not read again once a step is materialized, but Spark would otherwise keep them until a GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class StepStore:
    """Materializes an operator's intermediate results. When used as a context manager, deletes them on exit."""

    def __init__(self):
        self._copies: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        while self._copies:
            discard(self._copies.pop())

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and return a DataFrame that reads the stored result."""
        return self.measure(df, "count(*)")[0]

    def measure(self, df: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
        """Like `store`, but also return a numeric SQL aggregate computed in the same pass (0 for empty input)."""
        with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            materialized_df, metrics = materialize_measured(df, value=agg_expr)
        self._copies.append(materialized_df)
        return materialized_df, metrics["value"] or 0

    def lookup(self, df: DataFrame, row_bytes: str = "32") -> DataFrame:
        """Materialize a lookup table that will be joined to document text.

        Adds a broadcast hint if the sum of the SQL expression `row_bytes` is within the broadcast limit, which avoids
        shuffling the text. Otherwise the join shuffles both sides and produces the same result.
        """
        return broadcast_if_small(*self.measure(df, f"sum({row_bytes})"))

    def discard(self, materialized_df: DataFrame) -> None:
        """Delete a materialized result before the context exits."""
        self._copies.remove(materialized_df)
        discard(materialized_df)


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Return `df`, with a broadcast hint if `size_bytes` is within the session's limit."""
    max_bytes = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    return F.broadcast(df) if size_bytes <= max_bytes else df
