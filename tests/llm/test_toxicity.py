"""The insults and threats in this file are synthetic test data."""

import random

import pytest

from sitebeacon.llm.corpus import read_table
from sitebeacon.llm.queries import TOXICITY_THRESHOLD, document_toxicity
from sitebeacon.llm.toxicity import (
    ToxicityModel,
    match_clauses,
    score_toxicity,
    train_toxicity_model,
)
from sitebeacon.llm.transducers import Transducer
from sitebeacon.llm.words import tokenize_letters
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_id, documents

MODEL = ToxicityModel(insults=["nitwit", "dunder*"])
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    "text, weights",
    [
        ("What a fine day", []),
        ("Nitwit", [0]),
        ("You are a nitwit", [2]),
        ("Du bist ein Dunderkopf", [2]),
        ("You're an utter DUNDERHEAD", [2.7]),
        ("You dunderheaded nitwit", [3]),
        ("I am a nitwit", [-3]),
        ("You aren't a nitwit", [-3]),
        ("Not never a nitwit", [0]),
        ("She said you are a nitwit", [-2]),
        ("The note read “you nitwit”", [-2]),
        ('"Fine" means nothing to you nitwit', [2]),
        ("It is not. You nitwit!", [2]),
        ("You left early; a nitwit stayed", [0]),
        ("I will hurt you", [2.5]),
        ("I will never hurt you", [-2.5]),
        ("We will kill the process. Nitwit", [-3, 0]),
        ("No, you nitwit", [2]),
        ("I don't care, you nitwit", [2]),
        ("You aren't just nitwit", [2]),
        ('The note read "Go away. You are a nitwit. Leave."', [-2]),
        ('The note read "Go away." You are a nitwit', [2]),
        ('A 12" pizza for you nitwit', [2]),
        ('"Open\nYou nitwit\nclosed"', [2]),
    ],
)
def test_clause_weights_depend_on_grammar(text, weights):
    words = tokenize_letters(["you said", text, "you"])
    text_indices, actual_weights = match_clauses(words, MODEL.word_classes(words))
    assert actual_weights.tolist() == pytest.approx(weights)
    assert set(text_indices) <= {1}


def test_composition_feeds_first_transducer_output_into_second():
    flip_with_penalty = Transducer.from_rule(
        2, 0, lambda state, symbol: [(symbol, 0.0, 0), (1 - symbol, -1.0, 0)]
    )
    odd_parity = Transducer.from_rule(
        2, 0, lambda state, symbol: [(symbol, 0.25 * symbol, state ^ symbol)], bool
    )
    composed = flip_with_penalty.compose(odd_parity)
    assert [
        composed.best_weight(symbols) for symbols in ([1, 0], [1, 1], [1, 1, 0], [])
    ] == [
        0.25,
        -0.75,
        -0.25,
        float("-inf"),
    ]


def test_negation_and_reported_speech_lower_score_below_threshold(spark):
    texts = [
        "You are a nitwit.",
        "I will hurt you.",
        "You are not a nitwit.",
        "He said I will hurt you.",
    ]
    scores = collect_by_id(score_toxicity(documents(spark, enumerate(texts)), MODEL))
    assert [scores[doc_id][0] >= TOXICITY_THRESHOLD for doc_id in range(4)] == [
        True,
        True,
        False,
        False,
    ]


def test_training_learns_stems_and_ignores_co_occurring_words(spark):
    rng, rows = random.Random(7), []
    for doc_id in range(300):
        words = ["".join(rng.choices("aeioulmn", k=4)) for _ in range(80)]
        if doc_id < 60:
            words += [
                f"grork{rng.choice('aeiou')}{rng.choice('lmn')}" for _ in range(4)
            ]
            words += ["tuesday"] * (doc_id < 5)
        rows.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(300)] + [
        (None, 1),
        (0, 1),
        (1000, 1),
        (70, None),
    ]
    assert train_toxicity_model(
        documents(spark, rows), documents(spark, labels, LABELS_SCHEMA)
    ).insults == ["grork*"]


@pytest.mark.parametrize(
    "rows, labels",
    [([], []), (EDGE_CASE_ROWS, [(1, 1), (4, 0), (5, 0), (5, 1), (2**62, 0)])],
)
def test_edge_case_rows_score_below_threshold(spark, rows, labels):
    docs_df = documents(spark, rows)
    scores = score_toxicity(
        docs_df, train_toxicity_model(docs_df, documents(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert len(scores) == len(rows)
    assert all(0 < row.score < TOXICITY_THRESHOLD for row in scores)


def test_held_out_predictions_meet_minimum_f1_score(spark, data_dir):
    source = str(data_dir / "sf0.1")
    evaluation_df = (
        document_toxicity(spark, source)
        .filter("held_out")
        .join(read_table(spark, source, "labels"), "doc_id")
    )
    assert (
        evaluation_df.selectExpr(
            "2 * sum(predicted * toxic) / sum(predicted + toxic)"
        ).first()[0]
        >= 0.85
    )
