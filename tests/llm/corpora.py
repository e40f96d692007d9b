"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "count key size digest tokens label score lines place spans file shard bucket row site ids".split()

LONG_TEXT = "\n".join(f"line {number} of a very long text" for number in range(40_000))
REPEATED_SENTENCE = (
    "The same sentence of more than thirteen words stands in several of these odd rows."
)

EDGE_CASE_ROWS = [
    (None, "a row without an id"),
    (None, None),
    (-5, REPEATED_SENTENCE),
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, REPEATED_SENTENCE),
    (4, REPEATED_SENTENCE),
    (5, "the lesser text of one id"),
    (5, "the superior text of one id"),
    (6, "nul \x00 no-break space 🙂️ 漢字 é İ"),
    (7, "12 + 34 = 46 ..."),
    (2**62, LONG_TEXT),
]
EDGE_CASE_DOCUMENTS = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}
"""The expected document text by ID after normalizing `EDGE_CASE_ROWS`."""


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    return (
        create_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})
    )


def collect_by_id(df: DataFrame) -> dict[int, tuple]:
    """Collect `df` into a dict mapping the first column, which must be unique, to the remaining values."""
    rows = df.collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int, vocabulary: int = 5000
) -> list[str]:
    """Return a copy of `words` with random insertions, deletions and replacements."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(2), vocabulary
        )
    return words


def assign_random_ids(rng: random.Random, texts: list[str]) -> dict[int, str]:
    return dict(zip(rng.sample(range(100, 100 + 3 * len(texts)), len(texts)), texts))
