import random

import pytest

import corpus_pipeline
from sitebeacon.llm.queries import PIECE_MODEL, get_tokenizer_path
from sitebeacon.llm.sentence_pieces import decode_pieces
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    REPEATED_SENTENCE,
    documents,
)
from tests.support import create_df, collect_sorted

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
REMOVED_EDGE_CASE_IDS = {
    "language_id": {1, 2, 3, 7},
    "exact_dedup": {1, 2, 4},
    "near_dedup": {4},
    "decontamination": {-5, 4},
    "sentencepiece": set(),
}


@pytest.fixture
def source(spark, tmp_path) -> str:
    create_df(
        spark, [(1, REPEATED_SENTENCE)], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_every_filter_and_preserves_clean_documents(spark, source):
    # Synthetic text in two artificial languages.
    rng = random.Random(0)
    alphabets = {"aa": "aeklmn", "oo": "oupqrs"}
    clean_rows = [
        (
            doc_id,
            " ".join(
                "".join(rng.choices(alphabets[language], k=5)) for _ in range(200)
            ),
            language,
        )
        for doc_id, language in enumerate([*alphabets] * 10)
    ]
    rejected_rows = [
        (20, "12345 ...", "aa"),
        (21, clean_rows[0][1].replace(" ", ""), None),
        (22, f"{clean_rows[1][1]} oupqr", "oo"),
        (23, f"{clean_rows[2][1][::-1]} {REPEATED_SENTENCE}", "aa"),
    ]
    documents(spark, clean_rows + rejected_rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{source}/documents.parquet"
    )
    encoded_df = corpus_pipeline.run(spark, source)
    assert collect_sorted(
        decode_pieces(encoded_df, get_tokenizer_path(PIECE_MODEL))
    ) == [row[:2] for row in clean_rows]


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=REMOVED_EDGE_CASE_IDS
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, source, name, stage):
    docs_df = documents(
        spark,
        [
            (*row, "en" if row[1] == REPEATED_SENTENCE else None)
            for row in EDGE_CASE_ROWS
        ],
        DOCUMENTS_SCHEMA,
    )
    result_df = stage(spark, docs_df, source)
    assert [doc_id for (doc_id,) in collect_sorted(result_df, "doc_id")] == sorted(
        {*EDGE_CASE_DOCUMENTS} - REMOVED_EDGE_CASE_IDS[name]
    )
    assert name == "sentencepiece" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), source).count() == 0
