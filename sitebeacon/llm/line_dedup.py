"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first occurrence.

A line that occurs only once in the corpus cannot be part of a repeat. These lines only split documents into
sequences, and the suffix array is built over the remaining lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitebeacon.llm.corpus import select_unique_texts, join_findings
from sitebeacon.llm.steps import StepStore
from sitebeacon.llm.suffix_array import find_longest_earlier_repeats, rank_suffixes
from sitebeacon.operators.skew import skew_aware_join

# Don't split before a blank line, so blank lines are kept or removed along with the preceding line.
_LINE_BREAK_PATTERN = r"\n(?=[ \t\r\f\x0B]*+\S)"
_TRIM_SQL_TEMPLATE = r"btrim({}, ' \t\n\r\u000B\u000C')"


def remove_repeated_lines(
    docs: DataFrame, *, min_lines: int = 1, min_chars: int = 20
) -> DataFrame:
    """Remove runs of lines that also start earlier in the same document or in a document with a smaller id.

    A run needs at least `min_lines` lines and `min_chars` characters, so a closing brace or short heading is kept
    unless the surrounding lines also repeat. Lines are trimmed before comparison, and blank lines belong to the
    preceding line. Runs are detected on the original input. Returns one row per document with `doc_id`, `n_lines`,
    `n_removed` and the remaining `text`.

    Null text is treated as empty. Blank text has no lines and is returned unchanged. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns are ignored, and empty
    input produces empty output.
    """
    doc_lines = _split_lines(docs)
    runs = _find_repeated_runs(doc_lines).filter(F.col("n_lines") >= min_lines)
    runs_by_doc = runs.groupBy("doc_id").agg(
        F.expr("collect_list(struct(first_line, n_lines)) AS runs")
    )
    run_prefix = f"slice(lines, run.first_line + 1, least(run.n_lines, {min_chars}))"
    has_min_chars = f"aggregate({run_prefix}, 0L, (chars, line) -> chars + length({_TRIM_SQL_TEMPLATE.format('line')})) >= {min_chars}"
    run_indices = "sequence(run.first_line, run.first_line + run.n_lines - 1)"
    drop_indices = f"coalesce(flatten(transform(filter(runs, run -> {has_min_chars}), run -> {run_indices})), array())"
    return (
        join_findings(doc_lines, runs_by_doc)
        .withColumn(
            "kept",
            F.expr(f"array_except(sequence(0, size(lines) - 1), {drop_indices})"),
        )
        .selectExpr(
            "doc_id",
            f"bigint(size(lines) - int({_TRIM_SQL_TEMPLATE.format('lines[0]')} = '')) AS n_lines",
            "bigint(size(lines) - size(kept)) AS n_removed",
            r"array_join(transform(kept, place -> lines[place]), '\n') AS text",
        )
    )


def find_repeated_line_runs(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `first_line` (0-based) and `n_lines` for each maximal run of lines that also occurs earlier."""
    return _find_repeated_runs(_split_lines(docs))


def _split_lines(docs: DataFrame) -> DataFrame:
    return select_unique_texts(docs).select(
        "doc_id", F.split("text", _LINE_BREAK_PATTERN).alias("lines")
    )


def _find_repeated_runs(doc_lines: DataFrame) -> DataFrame:
    with StepStore() as steps:
        repeats = find_longest_earlier_repeats(
            steps, rank_suffixes(steps, _build_line_sequences(steps, doc_lines))
        )
        window = Window.partitionBy("doc_id").orderBy("place")
        end = F.col("place") + F.col("repeat")
        maximal_runs = repeats.withColumn(
            "goes_further", end > F.lag(end, 1, 0).over(window)
        ).filter("goes_further")
        return StepStore().store(
            maximal_runs.selectExpr(
                "doc_id", "place AS first_line", "repeat AS n_lines"
            )
        )


def _build_line_sequences(steps: StepStore, doc_lines: DataFrame) -> DataFrame:
    """Build the `rank_suffixes` input: lines that occur more than once, each with a 128-bit hash as `symbol`."""
    lines = doc_lines.selectExpr("doc_id", "posexplode_outer(lines) AS (place, line)")
    lines = lines.selectExpr(
        "doc_id", "place", f"{_TRIM_SQL_TEMPLATE.format('line')} AS line"
    ).filter("line <> ''")
    lines = steps.store(
        lines.selectExpr(
            "doc_id", "place", "unhex(left(sha2(line, 256), 32)) AS symbol"
        )
    )
    repeated = skew_aware_join(
        lines,
        lines.groupBy("symbol").count().filter("count > 1"),
        ["symbol"],
        "left_semi",
    )
    sequence_id = F.col("place") - F.row_number().over(
        Window.partitionBy("doc_id").orderBy("place")
    )
    repeated = repeated.withColumn("sequence", sequence_id)
    sequence_window = Window.partitionBy("doc_id", "sequence")
    suffix_length = (F.max("place").over(sequence_window) - F.col("place") + 1).alias(
        "length"
    )
    return steps.store(
        repeated.select(
            "*",
            suffix_length,
            F.count("*").over(sequence_window).alias("sequence_length"),
        )
    )
