import hashlib
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sitebeacon.llm.exact_dedup import LEDGER, stream_exact_duplicates
from sitebeacon.llm.queries import exact_copy_groups
from sitebeacon.sources.warehouse import Warehouse
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import assert_matches_statement, sort_rows, collect_sorted


def write_documents(path, rows):
    path.parent.mkdir(exist_ok=True)
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns |= dict.fromkeys(
        ["text", "digest", "file"], pa.array([row[1] for row in rows], pa.string())
    )
    pq.write_table(pa.table(columns), path)


def brute_force(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in {
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    }:
        groups[b"".join(text.encode().split())].append((-len(text), doc_id))
    return sort_rows(
        (
            doc_id,
            min(members)[1],
            len(members),
            doc_id == min(members)[1],
            hashlib.sha256(content).hexdigest(),
        )
        for content, members in groups.items()
        for _, doc_id in members
    )


def test_ties_and_edge_cases_match_brute_force(spark, tmp_path):
    rows = [
        (20, "a b"),
        (21, "a\tb"),
        (22, "ab"),
        (23, "A b"),
        (24, "a b"),
        (25, "é é"),
        (26, " éé "),
        *EDGE_CASE_ROWS,
    ]
    write_documents(tmp_path / "one.parquet", rows)
    assert collect_sorted(
        stream_exact_duplicates(spark, str(tmp_path / "one.parquet"))
    ) == brute_force(rows)


def test_persisted_state_survives_failed_run(
    spark, tmp_path, monkeypatch, no_broadcasts
):
    input_dir = tmp_path / "in box+1"
    state_dir = tmp_path / "state"
    first_batch = [(5, "old text"), (6, "other")]
    second_batch = [(1, "old  text"), (7, "oldtext"), (8, "new")]
    write_documents(input_dir / "a.parquet", first_batch)
    stream_exact_duplicates(spark, str(input_dir), str(state_dir))
    write_documents(input_dir / "b.parquet", second_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("sitebeacon.llm.exact_dedup._differing", None)
        stream_exact_duplicates(spark, str(input_dir), str(state_dir))

    assert collect_sorted(
        stream_exact_duplicates(spark, str(input_dir), str(state_dir))
    ) == brute_force(first_batch + second_batch)
    ledger_df = Warehouse(spark, str(state_dir)).read(LEDGER)
    assert collect_sorted(ledger_df, "doc_id", "first_id") == [
        (1, 5),
        (5, 5),
        (6, 6),
        (7, 5),
        (8, 8),
    ]
    assert any(state_dir.rglob("*.changelog"))


def test_hash_collisions_do_not_merge_distinct_documents(spark, tmp_path):
    rows = [(1, "abc"), (2, "xyz"), (3, "a b c"), (4, "x yz"), (5, "pqr"), (6, "abc")]
    write_documents(tmp_path / "in box" / "a.parquet", rows[:3])
    write_documents(tmp_path / "in box" / "b.parquet", rows[3:])
    groups_df = stream_exact_duplicates(
        spark,
        str(tmp_path / "in box"),
        batch_bytes=1,
        digest=lambda content: F.length(content).cast("string"),
    )
    assert collect_sorted(groups_df.drop("digest")) == [
        row[:-1] for row in brute_force(rows)
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_documents(tmp_path / "none.parquet", [])
    assert stream_exact_duplicates(spark, str(tmp_path)).count() == 0


def test_sample_documents_match_reference_sql(spark, small_tables):
    assert_matches_statement(
        exact_copy_groups(spark, small_tables), "exact_copy_groups", small_tables
    )
