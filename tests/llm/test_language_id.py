from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitebeacon.llm import chain_crf
from sitebeacon.llm.chain_crf import BLOCK_LENGTH, forward_backward
from sitebeacon.llm.corpus import read_table
from sitebeacon.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from sitebeacon.llm.queries import document_languages
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_id, documents
from tests.support import collect_sorted

PROSE = {
    "en": "the weather was bright and the children were playing in the garden while their mother was reading",
    "de": "das wetter war schön und die kinder spielten in dem garten während ihre mutter zeitung gelesen hat",
    "ru": "погода была ясной и дети играли в саду пока их мама читала газету на старой скамейке",
}


@pytest.fixture(scope="module")
def model():
    return fit_language_model(list(PROSE.values()) * 20, list(PROSE) * 20)


@pytest.mark.parametrize("block_length", [1, 2, 3, BLOCK_LENGTH])
def test_forward_backward_matches_brute_force_marginals(monkeypatch, block_length):
    monkeypatch.setattr(chain_crf, "BLOCK_LENGTH", block_length)
    rng = np.random.default_rng(2)
    lengths = np.array([2, 5, 1, 4])
    scores = rng.normal(size=(3, lengths.sum()))
    transitions = rng.normal(size=(3, 3))
    expected = np.zeros_like(scores)
    expected_pairs = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        weights = np.exp(
            [
                scores[path, positions].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            expected[path, positions] += probability
            np.add.at(expected_pairs, (path[:-1], path[1:]), probability)
    probabilities, pairs = forward_backward(scores, lengths, transitions)
    assert probabilities == pytest.approx(expected)
    assert pairs == pytest.approx(expected_pairs)


def test_evidence_propagates_across_blocks_but_not_across_chains():
    lengths = np.array([0, 5 * BLOCK_LENGTH, 0, 3])
    stay_prob = 0.999
    scores = np.zeros((2, lengths.sum()))
    evidence_position = 2 * BLOCK_LENGTH + 7
    scores[0, evidence_position] = 50
    probabilities, _ = forward_backward(
        scores,
        lengths,
        np.log([[stay_prob, 1 - stay_prob], [1 - stay_prob, stay_prob]]),
    )
    distances = np.abs(np.arange(lengths[1]) - evidence_position)
    assert probabilities[0] == pytest.approx(
        [*(1 + (2 * stay_prob - 1) ** distances) / 2, 0.5, 0.5, 0.5]
    )


def test_ambiguous_word_gets_language_from_context(spark, model):
    parts = [
        "The children were in the garden",
        "und die Mutter war in dem Garten",
        "пока дети играли",
    ]
    text = ", ".join(parts)
    ((language, score, spans),) = collect_by_id(
        identify_languages(documents(spark, [(1, text)]), model)
    ).values()
    assert [(text[span.start : span.end], span.lang) for span in spans] == list(
        zip(parts, PROSE)
    )
    assert (language, score) == ("de", pytest.approx(7 / 16, abs=0.05))


def test_returns_result_for_every_edge_case_row(spark, model):
    result = identify_languages(
        documents(spark, [*EDGE_CASE_ROWS, (8, "🙂️")]), model
    ).collect()
    undetermined = [row for row in result if row.lang_pred == "und"]
    assert len(result) == len(EDGE_CASE_ROWS) + 1
    assert {row.doc_id for row in undetermined} == {None, 1, 2, 3, 7, 8}
    assert all((row.score, row.spans) == (0, []) for row in undetermined)
    assert all(0 <= row.score <= 1 for row in result)


def test_filter_rejects_mixed_excluded_and_non_alphabetic_texts(spark, model):
    docs_df = documents(
        spark,
        [
            *enumerate(PROSE.values()),
            (3, " ".join(PROSE.values())),
            (4, "123"),
            (5, None),
        ],
    )
    assert collect_sorted(filter_by_language(docs_df, model), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted(
        filter_by_language(docs_df, model, languages=["de"]), "doc_id"
    ) == [(1,)]
    assert filter_by_language(docs_df, fit_language_model([], [])).count() == 6


@pytest.mark.parametrize(
    "labelled, expected",
    [
        ([], "und"),
        ([(1, "text", None), (2, None, "en")], "und"),
        ([(1, "text", "en")], "en"),
    ],
)
def test_training_handles_few_or_no_labels(spark, labelled, expected):
    docs_df = documents(spark, labelled, "doc_id bigint, text string, lang string")
    trained_model = train_language_model(docs_df)
    assert identify_languages(docs_df, trained_model).count() == len(labelled)
    assert (
        identify_languages(documents(spark, [(1, "word")]), trained_model)
        .first()
        .lang_pred
        == expected
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, small_tables, tmp_path
):
    docs_df = read_table(spark, small_tables, "documents")
    result_df = document_languages(spark, small_tables)
    evaluation_df = result_df.join(docs_df, "doc_id")
    assert (
        evaluation_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        >= 0.98
    )

    mislabelled_df = evaluation_df.select(
        "doc_id", "text", F.expr("IF(held_out, 'xx', lang) AS lang")
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    rerun_df = document_languages(spark, str(tmp_path))
    assert collect_sorted(rerun_df, "doc_id", "lang_pred", "n_spans") == collect_sorted(
        result_df, "doc_id", "lang_pred", "n_spans"
    )
