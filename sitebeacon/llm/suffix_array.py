"""Distributed generalized suffix array, with longest common prefixes (LCP) and the longest earlier repeat per position.

Implemented with joins, sorts and window functions over one row per position. No task needs to hold more than one
sequence or one block of the array.
"""

from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitebeacon.llm.steps import StepStore, broadcast_if_small
from sitebeacon.llm.tasks import Columns, map_groups
from sitebeacon.operators.skew import skew_aware_join

SUFFIXES_PER_BLOCK = 2**16

_POSITION_COLUMNS = ["doc_id", "place"]
_ROW_NUMBER_BITS = 33


def rank_suffixes(steps: StepStore, symbols: DataFrame) -> DataFrame:
    """Rank suffixes by prefix doubling.

    `symbols` has one row per position: `doc_id`, `place`, `symbol`, the `length` of the suffix that starts there, and
    the `sequence_length`. Each suffix is returned with `ranks`, where element k is the global rank of its first 2**k
    symbols, up to the first k that covers the whole suffix. These arrays sort in the same order as the suffixes.

    Fully ranked sequences drop out of the loop, so a few very long ones do not force extra passes over the rest.
    """
    position_window = Window.partitionBy("doc_id").orderBy("place")
    prefix_length = 1
    finished = []
    active = symbols.withColumn("ranks", F.array().cast("array<bigint>"))
    keys = ["symbol"]
    while True:
        tail_rank = F.when(
            F.col("length") > prefix_length,
            F.lead("head", prefix_length).over(position_window),
        ).otherwise(-1)
        ranked, max_length = steps.measure(
            _append_rank(active, keys).withColumn("tail", tail_rank),
            "max(sequence_length)",
        )
        finished.append(ranked.filter(F.col("sequence_length") <= prefix_length))
        if max_length <= prefix_length:
            num_ranks_expr = "IF(length = 1, 1, length(bin(length - 1)) + 1)"
            suffixes = reduce(DataFrame.union, finished)
            return steps.store(
                suffixes.selectExpr(
                    *_POSITION_COLUMNS,
                    "length",
                    f"slice(ranks, 1, {num_ranks_expr}) AS ranks",
                )
            )
        active = ranked.filter(F.col("sequence_length") > prefix_length)
        keys = ["head", "tail"]
        prefix_length = 2 * prefix_length


def find_longest_earlier_repeats(steps: StepStore, suffixes: DataFrame) -> DataFrame:
    """Return `doc_id`, `place` and `repeat`, the length of the longest match that starts at an earlier position.

    Positions without a match are omitted. A duplicate of an earlier suffix matches in full. The first occurrences of
    the distinct suffixes form the suffix array, in which an entry's longest earlier match is the nearest entry with
    an earlier position on either side, within its LCP intervals.
    """
    distinct_suffixes = suffixes.groupBy("ranks").agg(
        F.expr("min(struct(doc_id, place)) AS first")
    )
    suffix_array, size = _add_row_numbers(
        steps, distinct_suffixes.select("ranks", "first.*").orderBy("ranks")
    )
    duplicates = suffixes.join(suffix_array, _POSITION_COLUMNS, "left_anti").selectExpr(
        *_POSITION_COLUMNS, "length AS repeat"
    )
    matches = _find_nearest_earlier_matches(
        steps, _with_common_prefixes(steps, suffix_array, suffixes), size
    )
    return (
        duplicates.union(matches.filter("repeat > 0"))
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.max("repeat").alias("repeat"))
    )


def _append_rank(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Append each suffix's rank by `keys`. Sorts only distinct keys to avoid skew; ranks increase but have gaps."""
    key_ranks = (
        suffixes.select(*keys)
        .distinct()
        .orderBy(*keys)
        .withColumn("rank", F.monotonically_increasing_id())
    )
    return skew_aware_join(suffixes, key_ranks, keys).selectExpr(
        *_POSITION_COLUMNS,
        "length",
        "sequence_length",
        "array_append(ranks, rank) AS ranks",
        "rank AS head",
    )


def _add_row_numbers(steps: StepStore, sorted_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a consecutive `number`, and their count. The global window has one row per partition."""
    df, row_count = steps.measure(
        sorted_df.withColumn("id", F.monotonically_increasing_id()), "count(*)"
    )
    df = df.withColumn("part", F.shiftright("id", _ROW_NUMBER_BITS))
    preceding_rows = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = steps.lookup(
        df.groupBy("part").count().select("part", preceding_rows.alias("earlier"))
    )
    row_number = F.expr(f"earlier + id - shiftleft(part, {_ROW_NUMBER_BITS})")
    return (
        df.join(offsets, "part")
        .withColumn("number", row_number)
        .drop("part", "id", "earlier"),
        row_count,
    )


def _with_common_prefixes(
    steps: StepStore, suffix_array: DataFrame, suffixes: DataFrame
) -> DataFrame:
    """Return each entry with `common`, the length of its longest common prefix with the previous entry.

    Two suffixes that agree in exactly their first k ranks share at least 2**(k - 1) symbols and fewer than 2**k.
    Advancing both by 2**(k - 1) and comparing again yields the length bit by bit, most significant first.
    """
    previous = suffix_array.selectExpr(
        "number + 1 AS number",
        "doc_id AS other_id",
        "place AS other_place",
        "ranks AS others",
    )
    pairs = suffix_array.join(previous, "number")
    skips = suffix_array.selectExpr("number", "0 AS skip")
    match_count_expr = "size(filter(zip_with(ranks, others, (rank, other) -> rank = other), equal -> equal))"
    while True:
        advanced = (
            pairs.withColumn(
                "skip", F.expr(f"int(shiftleft(1L, {match_count_expr}) div 2)")
            )
            .filter("skip > 0")
            .selectExpr(
                "number",
                "skip",
                "doc_id",
                "place + skip AS place",
                "other_id",
                "other_place + skip AS other_place",
            )
        )
        advanced, num_unresolved = steps.measure(advanced, "count_if(skip > 1)")
        skips = skips.union(advanced.select("number", "skip"))
        if not num_unresolved:
            lcp_df = skips.groupBy("number").agg(F.expr("int(sum(skip)) AS common"))
            return suffix_array.select("number", *_POSITION_COLUMNS).join(
                lcp_df, "number"
            )
        pairs = _with_ranks(
            advanced.filter("skip > 1").drop("skip"), num_unresolved, suffixes
        )


def _with_ranks(pairs: DataFrame, num_pairs: int, suffixes: DataFrame) -> DataFrame:
    """Join ranks onto both sides of each pair, dropping pairs where either side is past the end of its sequence."""
    positions = pairs.selectExpr(
        "number", "stack(2, doc_id, place, other_id, other_place) AS (doc_id, place)"
    )
    joined = suffixes.join(
        broadcast_if_small(positions, 256 * num_pairs), _POSITION_COLUMNS
    )
    return (
        joined.groupBy("number")
        .agg(F.expr("collect_list(struct(doc_id, place, ranks)) AS sides"))
        .filter("size(sides) = 2")
        .selectExpr("number", "get(sides, 0) AS one", "get(sides, 1) AS other")
        .select("number", "one.*", "other.*")
        .toDF(
            "number", *_POSITION_COLUMNS, "ranks", "other_id", "other_place", "others"
        )
    )


def _find_nearest_earlier_matches(
    steps: StepStore, entries: DataFrame, size: int
) -> DataFrame:
    """Find nearest earlier matches per block, retrying the few entries unresolved on either side in larger blocks."""
    schema = (
        "number long, doc_id long, place int, common int, repeat int, is_open boolean"
    )
    matches = entries.limit(0).selectExpr(*_POSITION_COLUMNS, "0 AS repeat")
    block_size = 1
    while block_size < size:
        block_size *= SUFFIXES_PER_BLOCK
        blocks = entries.withColumn(
            "block", F.expr(f"number div {min(block_size, size)}")
        )
        block_results = steps.store(
            map_groups(blocks, ["block"], _search_block, schema)
        )
        matches = matches.union(block_results.select(*_POSITION_COLUMNS, "repeat"))
        entries = block_results.filter("is_open").select(
            "number", *_POSITION_COLUMNS, "common"
        )
    return matches


def _search_block(block: pa.RecordBatch) -> Columns:
    block = block.sort_by("number")
    row_numbers, doc_ids, positions, lcp = (
        block[name].to_numpy() for name in ("number", *_POSITION_COLUMNS, "common")
    )
    position_ranks = np.argsort(np.lexsort((positions, doc_ids))).tolist()
    left_lengths = _match_nearest_earlier(position_ranks, lcp.tolist())
    right_lengths = _match_nearest_earlier(
        position_ranks[::-1], [0, *lcp[:0:-1].tolist()]
    )[::-1]
    is_unresolved = np.minimum(left_lengths, right_lengths) < 0
    # For the next pass, each unresolved entry needs its LCP with the previous unresolved entry.
    unresolved_indices = np.flatnonzero(is_unresolved)
    next_lcp = lcp.copy()
    next_lcp[unresolved_indices] = np.minimum.reduceat(
        lcp, np.append(0, unresolved_indices[:-1] + 1)
    )
    return (
        row_numbers,
        doc_ids,
        positions,
        next_lcp,
        np.maximum(left_lengths, right_lengths),
        is_unresolved,
    )


def _match_nearest_earlier(
    position_ranks: Iterable[int], lcp: Iterable[int]
) -> np.ndarray:
    """Return each entry's LCP with the nearest preceding entry of smaller position rank, or -1 if there is none."""
    stack, match_lengths = [], []
    for rank, prefix_length in zip(position_ranks, lcp):
        while stack and stack[-1][0] > rank:
            prefix_length = min(prefix_length, stack.pop()[1])
        match_lengths.append(prefix_length if stack else -1)
        stack.append((rank, prefix_length))
    return np.array(match_lengths, np.int32)
