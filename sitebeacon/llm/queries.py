"""Queries that run each operator on the full tables of a source directory with production settings.

The directory contains the Parquet tables `documents` (doc_id, text, lang), `benchmark` (item_id, text), `labels`
(doc_id, toxic) and `pages` (page_id, url, html). Tokenizer files are loaded from `tokenizer_dir`, which defaults to
the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.llm.corpus import read_table
from sitebeacon.llm.decontamination import flag_contaminated
from sitebeacon.llm.exact_dedup import stream_exact_duplicates
from sitebeacon.llm.jaccard_join import jaccard_join
from sitebeacon.llm.language_id import identify_languages, train_language_model
from sitebeacon.llm.line_dedup import remove_repeated_lines
from sitebeacon.llm.sentence_pieces import encode_pieces
from sitebeacon.llm.site_templates import extract_main_text
from sitebeacon.llm.substring_dedup import remove_repeated_substrings
from sitebeacon.llm.token_records import read_token_records, write_token_records
from sitebeacon.llm.toxicity import score_toxicity, train_toxicity_model
from sitebeacon.sources.reader import source_path
from sitebeacon.sources.workspace import allocate_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
TOXICITY_THRESHOLD = 0.3


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark question, verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. One third of the documents are `held_out` from training for evaluation."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(1, folds=3)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    n_spans = F.size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate component and degree, at 0.8 Jaccard similarity on five-word shingles."""
    return jaccard_join(read_table(spark, source, "documents"))


def page_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, source, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "template_chars"
    )


def token_record_checksums(
    spark: SparkSession,
    source: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token records, read them back, and return each record's offset and checksum."""
    records_dir = output_dir or allocate_folder(spark, "tokens")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_records(
        read_table(spark, source, "documents"),
        records_dir,
        tokenizer_path,
        end_id=END_ID,
    )
    return read_token_records(spark, records_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def exact_copy_groups(
    spark: SparkSession, source: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group. Reruns with the same `output_dir` ingest only new files."""
    groups = stream_exact_duplicates(
        spark, source_path(source, "documents"), output_dir
    )
    return groups.withColumnRenamed("digest", "text_sha256")


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity. One quarter of the documents are `held_out` from training for evaluation."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(2, folds=4)
    scored = score_toxicity(
        docs,
        train_toxicity_model(
            docs, read_table(spark, source, "labels").filter(~held_out)
        ),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_clauses",
    )


def repeated_substring_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove word 13-grams seen in an earlier document, and return word counts and a hash of the remaining text."""
    cleaned = remove_repeated_substrings(read_table(spark, source, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def sentence_piece_ids(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_pieces(
        read_table(spark, source, "documents"),
        get_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def repeated_line_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove line sequences that occur earlier in the corpus from each document, with no minimum length."""
    return remove_repeated_lines(read_table(spark, source, "documents"), min_chars=0)


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold
