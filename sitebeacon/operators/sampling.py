"""Random sampling with exact sample sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebeacon.operators.ordered import OrderedGroups, group_size, running_count
from sitebeacon.sources.workspace import materialize


def stratified_sample(
    df: DataFrame, *, key: str, stratum: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) of each stratum's n rows without replacement, adding n as `stratum_size`.

    Rows are ranked by a hash of their unique `key` and the seed, and those with the lowest hashes are selected. The
    sample is therefore independent of row order and partitioning.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, not {one_in}")
    hashed = materialize(df).withColumn("_ticket", F.xxhash64(F.lit(seed), key))
    strata = OrderedGroups(hashed, [stratum], ["_ticket", key])
    return (
        strata.annotate(
            hashed, _place=running_count(F.lit(True)), stratum_size=group_size()
        )
        .filter(f"(_place - 1) * {one_in} < stratum_size")
        .drop("_ticket", "_place")
    )
