"""Exact deduplication as a stateful stream.

The state store keeps one entry per digest, on disk and with no TTL: the id and file path of the first document seen
with that digest. A later document with the same digest is a candidate duplicate. Its bytes are compared with those of
the first document, re-read from that file, so a hash collision never causes a document to be dropped.

Every document is recorded in a ledger table alongside the state. Each run ingests only the files that have landed
since the previous run, so source files must remain in place.
"""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.llm.corpus import select_unique_texts, sanitise_text, exclude_documents
from sitebeacon.llm.steps import StepStore
from sitebeacon.operators.skew import skew_aware_join
from sitebeacon.session import ROCKSDB_STATE_SETTINGS, settings
from sitebeacon.sources.files import Files
from sitebeacon.sources.warehouse import Table, Warehouse
from sitebeacon.sources.workspace import allocate_folder
from sitebeacon.streaming.runtime import NO_FILE_AGE_LIMIT_OPTIONS, run_stream

# `first_id` is the first document seen with the digest. `other_content` is null unless there is a hash collision.
LEDGER = Table(
    "exact_dedup_ledger",
    "doc_id bigint, digest string, length int, first_id bigint, other_content string",
)

_WHITESPACE_PATTERN = "[\\x20\\x09-\\x0D]+"


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as lowercase hex."""
    return F.sha2(content, 256)


def stream_exact_duplicates(
    spark: SparkSession,
    path: str,
    state_dir: str | None = None,
    *,
    batch_bytes: int = 2**35,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Ingest new Parquet files from `path` and return the exact duplicate groups across all documents seen so far.

    Texts are duplicates if they are identical after removing all ASCII whitespace. Each group keeps the text with
    the most code points, breaking ties by smallest id. Returns `doc_id`, `keep_id`, `group_size`, `kept` and
    `digest` for each document. `state_dir` holds the state and the ledger; if omitted, the stream starts with empty
    state in the shared folder. Each micro-batch reads about `batch_bytes` of files.

    Null text is treated as empty, so null, empty and blank texts form one group. Rows with a null id are dropped.
    If rows with the same id have duplicate texts, only the longest counts; if their texts differ, each is reported.
    Other columns are ignored. Empty input produces empty output.
    """
    warehouse = Warehouse(spark, state_dir or allocate_folder(spark, "dedup"))
    new_docs = _read_stream(spark, path, batch_bytes).filter("doc_id IS NOT NULL")
    new_docs = new_docs.select(
        digest(_text_without_whitespace()).alias("digest"),
        "doc_id",
        "file",
        F.length("text").alias("length"),
    )
    # Partial aggregation combines duplicates before the shuffle, avoiding skew even if one text is a third of the input.
    # Ordering by batch time first ensures that an entry never changes once it is in the state store.
    first_seen = (
        new_docs.withColumn("batch_time", F.current_timestamp())
        .groupBy("digest")
        .agg(F.expr("min(struct(batch_time, doc_id, file)) AS first"))
        .select("digest", "first.doc_id", "first.file")
    )
    stream = new_docs.unionByName(first_seen, allowMissingColumns=True)
    with settings(spark, ROCKSDB_STATE_SETTINGS):
        run_stream(
            warehouse,
            LEDGER,
            stream,
            partial(_write_batch_to_ledger, warehouse),
            mode="update",
        )
    return _build_duplicate_groups(warehouse.read(LEDGER))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that `stream_exact_duplicates` keeps, deduplicated by id and with all their columns.

    The texts are first staged in the shared folder so that each has a file it can be re-read from.
    """
    spark = docs.sparkSession
    landing_dir = allocate_folder(docs.sparkSession, "landing")
    try:
        select_unique_texts(docs).write.parquet(landing_dir)
        return exclude_documents(
            docs, stream_exact_duplicates(spark, landing_dir).filter("NOT kept")
        )
    finally:
        Files(spark, landing_dir).remove_folder(landing_dir)


def _text_without_whitespace() -> Column:
    return F.regexp_replace("text", _WHITESPACE_PATTERN, "")


def _select_with_file_path(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", F.col("_metadata.file_path").alias("file"), sanitise_text("text")
    )


def _read_stream(spark: SparkSession, path: str, batch_bytes: int) -> DataFrame:
    if not Files(spark, path).is_folder(path):
        # The streaming file source only accepts a single file if its path is a glob pattern.
        path = re.sub(r".$", r"[\g<0>]", path)
    reader = spark.readStream.schema("doc_id long, text string").option(
        "maxBytesPerTrigger", batch_bytes
    )
    return _select_with_file_path(
        reader.options(**NO_FILE_AGE_LIMIT_OPTIONS).parquet(path)
    )


def _write_batch_to_ledger(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
    """Append the new documents in `batch` to the ledger. Rows with a null `length` carry the state of their digests."""
    with StepStore() as steps:
        batch = steps.store(batch)
        first_seen = batch.filter("length IS NULL").selectExpr(
            "digest", "doc_id AS first_id", "file AS first_file"
        )
        new_docs = steps.store(
            skew_aware_join(batch.filter("length IS NOT NULL"), first_seen, ["digest"])
        )
        collisions = _differing(steps, new_docs.filter("doc_id <> first_id"))
        warehouse.append(
            LEDGER, new_docs.join(collisions, ["doc_id", "digest"], "left"), label=label
        )


def _differing(steps: StepStore, candidates: DataFrame) -> DataFrame:
    """Compare each candidate to the first document with its digest, setting `other_content` if their bytes differ."""
    locators = candidates.selectExpr(
        "stack(2, doc_id, file, first_id, first_file) AS (doc_id, file)"
    ).distinct()
    locators = steps.store(locators)
    # As with any scan, only file paths are collected to the driver, never per-document data.
    path_rows = (
        locators.selectExpr("url_decode(replace(file, '+', '%2B'))")
        .distinct()
        .collect()
    )
    if not path_rows:
        return candidates.limit(0).selectExpr(
            "doc_id", "digest", "string(NULL) AS other_content"
        )
    source_docs = _select_with_file_path(
        candidates.sparkSession.read.schema("doc_id long, text string").parquet(
            *(row[0] for row in path_rows)
        )
    )
    matched_docs = source_docs.join(
        steps.lookup(locators.select("doc_id")), "doc_id", "left_semi"
    )
    contents = steps.store(
        matched_docs.select(
            "doc_id", "file", _text_without_whitespace().alias("content")
        )
    )
    candidate_contents = candidates.distinct().join(contents, ["doc_id", "file"])
    first_contents = contents.toDF("first_id", "first_file", "first_content")
    return (
        skew_aware_join(candidate_contents, first_contents, ["first_id", "first_file"])
        .selectExpr(
            "doc_id", "digest", "nullif(content, first_content) AS other_content"
        )
        .groupBy("doc_id", "digest")
        .agg(F.expr("min(struct(other_content)).other_content AS other_content"))
    )


def _build_duplicate_groups(ledger: DataFrame) -> DataFrame:
    documents = ledger.groupBy(
        "doc_id", "digest", F.struct("other_content").alias("variant")
    ).agg(F.max("length").alias("length"))
    groups = documents.groupBy("digest", "variant").agg(
        F.expr("min(struct(-length, doc_id)).doc_id AS keep_id"),
        F.count("*").alias("group_size"),
    )
    return skew_aware_join(documents, groups, ["digest", "variant"]).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
    )
