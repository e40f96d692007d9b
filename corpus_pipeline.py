"""Training-data pipeline: language filtering, exact and near deduplication, decontamination and tokenization.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
the retained documents with the input schema. Rows with a null id are dropped, and duplicate ids resolve to the row
with the maximum text value. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from sitebeacon.llm.corpus import read_table
from sitebeacon.llm.decontamination import drop_contaminated
from sitebeacon.llm.exact_dedup import drop_exact_duplicates
from sitebeacon.llm.jaccard_join import drop_near_duplicates
from sitebeacon.llm.language_id import filter_by_language, train_language_model
from sitebeacon.llm.queries import PIECE_MODEL, get_tokenizer_path
from sitebeacon.llm.sentence_pieces import encode_pieces
from sitebeacon.llm.steps import StepStore


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, or where no language learned from `lang` covers at least half of the words."""
    return filter_by_language(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (the first on ties)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a question from the `benchmark` table, even with different numbers, names or units."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify them with a round-trip decode."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    step_store = StepStore()
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = step_store.store(stage(spark, docs, sf_dir))
        if stage_index:
            step_store.discard(previous_docs)
    return docs
