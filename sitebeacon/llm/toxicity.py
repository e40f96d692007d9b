"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Each word is mapped to a class, each clause containing an insult or a violent verb is scored by the grammar, and a
logistic regression combines the clause weights into a document score. Labeled data is used to learn which words are
insults, in any language, and how much matched abuse makes a document toxic.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitebeacon.llm.abuse_grammar import (
    INSULT,
    OTHER,
    QUOTE,
    CONTEXT_WINDOW,
    TURN,
    VIOLENCE,
    WORD_CLASSES,
    abuse_grammar,
)
from sitebeacon.llm.arrays import expand_group_indices, factorize, find_run_offsets
from sitebeacon.llm.corpus import select_texts, sample_training_documents
from sitebeacon.llm.insult_lexicon import (
    STEM_WILDCARD,
    hits_per_hundred_words,
    learn_insults,
)
from sitebeacon.llm.steps import StepStore
from sitebeacon.llm.tasks import Columns, map_batches
from sitebeacon.llm.words import (
    GAP,
    LETTER_BATCH_BYTES,
    LetterWords,
    hash_terms,
    tokenize_letters,
)

_CLAUSE_ENDS = ".!?;\n。！？"
_TURNING_MARKS = ",:–—，"
_QUOTATION_MARKS = '"“”„«»'
_UNINFORMATIVE_RUN = re.compile(re.escape(bytes([OTHER])) + b"{%d,}" % CONTEXT_WINDOW)
_FEATURES = ("ln(1 + density)", "ln(1 + abuse)", "worst_clause")
_PRIOR_STRENGTH = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """An insult lexicon and logistic regression coefficients for scoring toxicity.

    `insults` are words, or stems ending in "*". `coefficients` are the intercept followed by the feature weights.
    The defaults flag a short text with one targeted insult or threat, and serve as the prior in training.
    """

    insults: Sequence[str] = ()
    coefficients: Sequence[float] = (-4.0, 2.0, 0.5, 3.0)

    def word_classes(self, words: LetterWords) -> np.ndarray:
        """Map each word to its input symbol in the grammar."""
        unique_indices, inverse = factorize(words.hashes)
        classes = self._listed.reindex(
            words.hashes[unique_indices], fill_value=OTHER
        ).to_numpy(np.uint8, copy=True)
        starts = words.starts[unique_indices]
        ends = words.ends[unique_indices]
        stems = [
            term.removesuffix(STEM_WILDCARD)
            for term in self.insults
            if term.endswith(STEM_WILDCARD)
        ]
        for length in set(map(len, stems)):
            has_stem = np.isin(
                words.hash_spans(starts, np.minimum(starts + length, ends)),
                hash_terms(stems),
            )
            classes[has_stem & (classes == OTHER)] = INSULT
        return classes[inverse]

    def score(self) -> Column:
        """Return a column expression that scores the output of `measure_abuse`."""
        intercept, *weights = self.coefficients
        log_odds = sum(
            (weight * F.expr(feature) for weight, feature in zip(weights, _FEATURES)),
            F.lit(intercept),
        )
        return 1 / (1 + F.exp(-log_odds))

    @cached_property
    def _listed(self) -> pd.Series:
        classes = {
            term.lower(): INSULT
            for term in self.insults
            if not term.endswith(STEM_WILDCARD)
        }
        classes |= {
            word: symbol
            for symbol, terms in WORD_CLASSES.items()
            for word in terms.split()
        }
        return pd.Series(list(classes.values()), hash_terms(classes))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, *, max_documents: int = 4000
) -> ToxicityModel:
    """Learn insults and coefficients from `labels` with the columns `doc_id` and `toxic` (0 or 1).

    Trains on the full texts of a class-balanced sample of at most `max_documents`, reweighted to the original class
    distribution. Label rows containing nulls are ignored. Returns the default model if there are no usable labels.
    """
    with StepStore() as steps:
        binary_labels = labels.selectExpr("doc_id", "int(int(toxic) > 0) AS label")
        sampled_docs = sample_training_documents(docs, binary_labels, max_documents)
        deduplicated = sampled_docs.groupBy("text").agg(
            F.expr("min(struct(doc_id, label, label_count)) AS first")
        )
        train_df = steps.store(deduplicated.select("text", "first.*"))
        model = ToxicityModel(learn_insults(train_df))
        features_df = measure_abuse(train_df, model).join(
            train_df.drop("text"), "doc_id"
        )
        rows = np.array(
            sorted(
                features_df.selectExpr(
                    "label", "label_count", "1", *_FEATURES
                ).collect()
            ),
            float,
        )
    if not len(rows):
        return model
    targets = rows[:, 0].astype(int)
    weights = rows[:, 1] / np.bincount(targets)[targets]
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            rows[:, 2:], targets, weights / weights.mean(), model.coefficients
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and `n_clauses` (the number of matched clauses) for each row.

    The score depends only on the text. A null or empty text scores the same as one with no matched clauses. Rows with
    null or duplicate ids are scored normally. Other columns are ignored; empty input produces empty output.
    """
    return measure_abuse(docs, model).select(
        "doc_id", model.score().alias("score"), "n_clauses"
    )


def measure_abuse(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute features from each row's matched clauses: `n_clauses`, total `abuse`, `density` and `worst_clause`."""

    def compute_features(batch: pa.RecordBatch) -> Columns:
        words = tokenize_letters(batch["text"].to_pylist())
        doc_indices, weights = match_clauses(words, model.word_classes(words))
        abuse = np.bincount(doc_indices, np.logaddexp(0, weights), len(batch))
        max_scores = np.zeros(len(batch))
        np.maximum.at(max_scores, doc_indices, 1 / (1 + np.exp(-weights)))
        clause_counts = np.bincount(doc_indices, minlength=len(batch))
        return (
            batch["doc_id"],
            clause_counts,
            abuse,
            hits_per_hundred_words(abuse, words.counts),
            max_scores,
        )

    schema = (
        "doc_id long, n_clauses long, abuse double, density double, worst_clause double"
    )
    return map_batches(select_texts(docs), compute_features, schema, LETTER_BATCH_BYTES)


def match_clauses(
    words: LetterWords, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and weight of every clause that the grammar accepts."""
    trigger_positions = words.starts[(classes == INSULT) | (classes == VIOLENCE)]
    punctuation = np.flatnonzero((words.kinds == GAP) & (words.symbols != ord(" ")))
    clause_ends, separators, quotes, line_ends = (
        punctuation[np.isin(words.symbols[punctuation], list(map(ord, chars)))]
        for chars in (_CLAUSE_ENDS, _TURNING_MARKS, _QUOTATION_MARKS, "\n")
    )
    quotes = _find_paired_quotes(
        quotes, np.sort(np.concatenate([line_ends, words.text_bounds]))
    )
    bounds = np.sort(np.concatenate([clause_ends, words.text_bounds]))
    end_indices = np.unique(np.searchsorted(bounds, trigger_positions, side="right"))
    starts = bounds[end_indices - 1]
    ends = bounds[end_indices]

    positions = words.starts
    for mark_positions, symbol in ((quotes, QUOTE), (separators, TURN)):
        insert_at = np.searchsorted(positions, mark_positions)
        positions = np.insert(positions, insert_at, mark_positions)
        classes = np.insert(classes, insert_at, symbol)
    # Prepend the opening quote to any clause that starts inside a quotation.
    symbols = classes.tobytes()
    is_quoted = (np.searchsorted(quotes, starts) % 2).tolist()
    spans = zip(is_quoted, *np.searchsorted(positions, [starts, ends]).tolist())
    clauses = (
        bytes([QUOTE] * quoted) + symbols[start:end] for quoted, start, end in spans
    )
    weights = [
        _score_clause(_UNINFORMATIVE_RUN.sub(bytes([OTHER] * CONTEXT_WINDOW), clause))
        for clause in clauses
    ]
    return np.searchsorted(words.text_bounds, starts, side="right") - 1, np.array(
        weights
    )


def _find_paired_quotes(quotes: np.ndarray, line_bounds: np.ndarray) -> np.ndarray:
    """Return the positions of quotation marks that are paired within a line, ignoring any trailing unmatched one."""
    counts = np.diff(
        find_run_offsets(np.searchsorted(line_bounds, quotes, side="right"))
    )
    line_indices, index_in_line = expand_group_indices(counts)
    return quotes[index_in_line < counts[line_indices] // 2 * 2]


@lru_cache(maxsize=2**14)
def _score_clause(symbols: bytes) -> float:
    return abuse_grammar().best_weight(symbols)


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    prior: Sequence[float],
) -> list[float]:
    """Fit a logistic regression by coordinate ascent, with L2 regularization towards `prior`.

    Feature coefficients are constrained to be non-negative, so more abuse never lowers a score.
    """
    coefficients = np.array(prior)
    curvatures = weights @ features**2 / 4 + _PRIOR_STRENGTH
    for _ in range(500):
        for column, curvature in enumerate(curvatures):
            residuals = targets - 1 / (1 + np.exp(-features @ coefficients))
            gradient = (weights * residuals) @ features[:, column] - _PRIOR_STRENGTH * (
                coefficients[column] - prior[column]
            )
            coefficients[column] = max(
                coefficients[column] + gradient / curvature, 0.0 if column else -np.inf
            )
    return coefficients.tolist()
