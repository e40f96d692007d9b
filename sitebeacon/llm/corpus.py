"""Document input handling shared by all operators.

Operators select only the columns they need, so extra columns never collide with their own. Null text is treated as
empty, and invalid UTF-8 is replaced with U+FFFD. Row-wise operators return one output row per input row, regardless
of its id. Operators that compare documents require unique ids: they drop rows with a null id and deduplicate by id,
keeping the lexicographically greatest text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.llm.steps import StepStore
from sitebeacon.operators.skew import skew_aware_join
from sitebeacon.sources.files import Files
from sitebeacon.sources.reader import source_path

_SMALL_FILE_BYTES = 2**26
_MIN_BYTES_PER_TASK = 2**21


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table `name` from a source folder, repartitioning a small single file that would run as one task."""
    path = source_path(source, name)
    df = spark.read.parquet(path)
    files = Files(spark, path)
    if (
        files.is_folder(path)
        or not 2 * _MIN_BYTES_PER_TASK <= files.size(path) <= _SMALL_FILE_BYTES
    ):
        return df
    return df.repartition(
        min(
            files.size(path) // _MIN_BYTES_PER_TASK,
            spark.sparkContext.defaultParallelism,
        )
    )


def sanitise_text(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitised `text` for every row."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitise_text("text")
    )


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitised `text`, deduplicated by id."""
    return select_texts(deduplicate_by_id(docs.select("doc_id", "text")))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one full row per non-null `doc_id`. Ids are checked first to avoid shuffling texts that have unique ids."""
    docs = docs.filter("doc_id IS NOT NULL")
    if not has_duplicate_ids(docs):
        return docs
    return (
        docs.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), sanitise_text("text")).alias("row"))
        .select("row.*")
    )


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any two rows share a `doc_id`."""
    return docs.selectExpr("count(doc_id) > count(DISTINCT doc_id)").first()[0]


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `rejected`, deduplicated by id and with all their columns."""
    rejected_ids = StepStore().lookup(rejected.select("doc_id"))
    docs = deduplicate_by_id(docs)
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def join_findings(
    texts: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Sort-merge join `texts` on `doc_id` to lists of findings that exist for most documents.

    Broadcasting is ruled out because findings grow with the corpus and Spark would estimate from their compressed size.
    """
    return texts.join(findings.hint("merge"), "doc_id", how)


def sample_training_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Return a roughly class-balanced sample of at most `max_docs` documents, with `text`, `label` and `label_count`.

    `labels` has the columns `doc_id` and `label`; rows with a null in either are ignored. `label_count` is the
    total number of rows with that label. Sampling is based on the ids, so it is deterministic across runs.
    """
    labels = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
    counts = labels.groupBy("label").agg(F.count("*").alias("label_count"))
    expected_rank = F.expr(
        "shiftrightunsigned(xxhash64(doc_id), 11) * double(label_count)"
    )
    sampled_ids = (
        skew_aware_join(labels, counts, ["label"])
        .orderBy(expected_rank, "doc_id", "label")
        .limit(max_docs)
    )
    sample = select_texts(docs).join(F.broadcast(sampled_ids), "doc_id")
    deduplicated = sample.groupBy("doc_id").agg(
        F.expr("max(struct(text, label, label_count)) AS row")
    )
    return deduplicated.select("doc_id", "row.*")
