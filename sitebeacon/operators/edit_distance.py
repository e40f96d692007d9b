"""Similarity self-join that finds all pairs of strings within edit distance 2 without a cross join.

Strings are compared only if they share a signature (blocking key). Two signature schemes ensure no match is missed.

Coarse signatures drop about half of the alphabet. Each character maps to one of 31 classes, treated as the
non-zero 5-bit vectors. Two edits involve at most four characters, and any four such vectors lie in one of the 31
hyperplanes, so the two strings are equal once that hyperplane's characters are removed (covering hashing, after
Pagh 2016). This produces 31 rows per string, regardless of its length or the words it shares with other strings.

Strings with the same coarse signature form a bucket. Buckets too large for pairwise comparison use deletion
signatures instead: every variant with up to two characters deleted. Only near-duplicates can share one of those.
A bucket's common prefix and suffix need no edits, so deletions are generated only between them: names that differ
only in a number produce a few rows each, regardless of their length.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebeacon.operators.skew import skew_aware_join, get_parallelism
from sitebeacon.sources.workspace import discard, materialize, materialize_measured

_MAX_EDITS = 2
_CLASSES = range(1, 2 ** (2 * _MAX_EDITS + 1))
_CLASS_LETTERS = string.ascii_letters[: len(_CLASSES)]


def find_pairs_within_two_edits(texts: DataFrame, crowd: int = 64) -> DataFrame:
    """Return the string pairs `a` < `b` from a single-column DataFrame whose Levenshtein `distance` is 1 or 2.

    The result is exact. `crowd` only sets the bucket size above which strings that share a coarse signature are
    matched by deletion signatures instead.
    """
    num_partitions = get_parallelism(texts.sparkSession)
    signatures = materialize(
        _build_coarse_signatures(
            texts.toDF("text").distinct().repartition(num_partitions)
        )
    )
    sizes = (
        signatures.groupBy("signature")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    buckets, metrics = materialize_measured(
        skew_aware_join(signatures, sizes, ["signature"]), largest="max(size)"
    )
    discard(signatures)

    pairs = _filter_by_edit_distance(
        _meeting(buckets.filter(f"size <= {crowd}"), "text")
    )
    if (metrics["largest"] or 0) > crowd:
        large_buckets = materialize(
            _with_common_affixes(buckets.filter(f"size > {crowd}")).repartition(
                num_partitions
            )
        )
        pairs = pairs.union(_match_large_buckets(large_buckets))
    return pairs.distinct()


def _build_coarse_signatures(texts: DataFrame) -> DataFrame:
    """Build one signature per hyperplane, encoding each class as a letter so that `translate` can remove it."""
    class_letter = (
        f"substring('{_CLASS_LETTERS}', ascii(letter) % {len(_CLASSES)} + 1, 1)"
    )
    signatures = []
    for plane in _CLASSES:
        excluded = "".join(
            _CLASS_LETTERS[vector - 1]
            for vector in _CLASSES
            if (vector & plane).bit_count() % 2 == 0
        )
        signatures.append(f"xxhash64({plane}, translate(classes, '{excluded}', ''))")
    return texts.selectExpr(
        "text",
        f"array_join(transform(split(text, ''), letter -> {class_letter}), '') AS classes",
    ).selectExpr("text", f"explode(array({', '.join(signatures)})) AS signature")


def _with_common_affixes(buckets: DataFrame) -> DataFrame:
    """Return each string with an `id` and the prefix (`head`) and suffix (`tail`) lengths common to all its buckets.

    The common prefix of a bucket equals the common prefix of its lexicographic minimum and maximum.
    """

    def prefix_length_sql(text: str) -> str:
        char_matches = f"zip_with(split(min({text}), ''), split(max({text}), ''), (one, other) -> one <=> other)"
        return f"int(array_position({char_matches}, false)) - 1"

    affix_lengths = buckets.groupBy("signature").agg(
        F.expr(f"{prefix_length_sql('text')} AS head"),
        F.expr(f"{prefix_length_sql('reverse(text)')} AS tail"),
        F.expr("min(length(text)) AS shortest"),
    )
    return (
        skew_aware_join(buckets, affix_lengths, ["signature"])
        .groupBy("text")
        .agg(
            F.min("head").alias("head"),
            F.expr("min(least(tail, shortest - head)) AS tail"),
        )
        .withColumn("id", F.xxhash64("text"))
    )


def _build_deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash every variant with up to two deletions between the common affixes. Position 0 means no deletion."""

    def delete_char_sql(text: str, position: str) -> str:
        return f"IF({position} = 0, {text}, overlay({text}, '', {position}, 1))"

    def explode_positions_sql(last: str) -> str:
        return f"explode(IF(head < {last}, array_append(sequence(head + 1, {last}), 0), array(0)))"

    return (
        texts.selectExpr(
            "*", f"{explode_positions_sql('length(text) - tail')} AS later"
        )
        .selectExpr("*", f"{explode_positions_sql('later - 1')} AS earlier")
        .selectExpr(
            "id",
            f"xxhash64({delete_char_sql(delete_char_sql('text', 'later'), 'earlier')}) AS signature",
        )
        .distinct()
    )


def _match_large_buckets(texts: DataFrame) -> DataFrame:
    """Match on deletion signatures. Only ids are shuffled with them; strings are joined back once per distinct pair."""
    pairs = (
        _meeting(_build_deletion_signatures(texts), "id")
        .distinct()
        .toDF("a_id", "b_id")
    )
    for side in ("a", "b"):
        pairs = skew_aware_join(
            pairs,
            texts.selectExpr(f"id AS {side}_id", f"text AS {side}"),
            [f"{side}_id"],
        )
    return _filter_by_edit_distance(
        pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )


def _meeting(signed: DataFrame, column: str) -> DataFrame:
    """Self-join on signature to get candidate pairs `a` < `b` of `column` values.

    Spark underestimates the size of exploded rows, so the merge hints prevent a broadcast join.
    """
    left, right = (
        signed.selectExpr("signature", f"{column} AS {side}").hint("merge")
        for side in ("a", "b")
    )
    return skew_aware_join(left, right, ["signature"]).filter("a < b").select("a", "b")


def _filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "a", "b", f"levenshtein(a, b, {_MAX_EDITS}) AS distance"
    ).filter("distance > 0")
