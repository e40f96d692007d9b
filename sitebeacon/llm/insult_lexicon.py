"""Learn a lexicon of insult words and stems from labelled documents."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitebeacon.llm.steps import StepStore

STEM_WILDCARD = "*"

_SHORTEST_STEM, _LONGEST_STEM = 3, 8
_MAX_CANDIDATES = 2000
_MIN_RATE_RATIO = 8
_MIN_TOXIC_DOCUMENTS = 3


def hits_per_hundred_words(
    hit_counts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return hits per 100 words, smoothed to avoid extreme values for very short texts."""
    return 100 * hit_counts / (word_counts + 20)


def learn_insults(sample: DataFrame) -> list[str]:
    """Return the terms that predict toxicity in a bounded `sample` with `doc_id`, `text` and `label` columns.

    A term is a word, or a stem followed by `STEM_WILDCARD`. The candidates are the 2,000 terms most strongly
    associated with toxic documents. They are selected greedily by marginal coverage of toxic documents, which
    excludes words that only co-occur with insults.
    """
    with StepStore() as steps:
        words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), 0)
        word_counts = steps.store(
            sample.select("doc_id", "label", words.alias("words"))
            .selectExpr(
                "doc_id", "label", "size(words) AS length", "explode(words) AS word"
            )
            .groupBy("doc_id", "label", "length", "word")
            .agg(F.count("*").alias("hits"))
        )
        candidates = [row.term for row in _find_candidate_terms(word_counts).collect()]
        word_terms = (
            word_counts.select("word")
            .distinct()
            .select("word", _explode_terms())
            .where(F.col("term").isin(candidates))
        )
        grouped_hits = word_counts.join(word_terms, "word").groupBy(
            "term", "doc_id", "label", "length"
        )
        return _select_terms_greedily(
            grouped_hits.agg(F.sum("hits").alias("hits")).toArrow().to_pandas()
        )


def _explode_terms() -> Column:
    stems = [
        f"left(word, {length}) || '{STEM_WILDCARD}'"
        for length in range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    ]
    num_terms = f"greatest(length(word) - {_SHORTEST_STEM} + 2, 1)"
    return F.explode(
        F.expr(f"slice(array(word, {', '.join(stems)}), 1, {num_terms})")
    ).alias("term")


def _find_candidate_terms(word_counts: DataFrame) -> DataFrame:
    count_exprs = ["count_if(label = 1) AS toxic", "count_if(label = 0) AS clean"]
    total_toxic, total_clean = word_counts.selectExpr(*count_exprs).first()
    expected_toxic = f"(clean + 0.5) * {(total_toxic + 1) / (total_clean + 1):.6e}"
    return (
        word_counts.groupBy("word")
        .agg(*map(F.expr, count_exprs))
        .select(_explode_terms(), "toxic", "clean")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(
            f"toxic >= greatest({_MIN_TOXIC_DOCUMENTS}, {_MIN_RATE_RATIO} * {expected_toxic})"
        )
        .orderBy(F.expr(f"toxic * ln(toxic / ({expected_toxic}))").desc(), "term")
        .limit(_MAX_CANDIDATES)
    )


def _select_terms_greedily(term_hits: pd.DataFrame) -> list[str]:
    """Select terms by greedy set cover. Document coverage is 1 - exp(-density), negated for clean documents."""
    term_hits = term_hits.sort_values(["term", "doc_id"])
    (term_idx, terms), (doc_idx, doc_ids) = pd.factorize(
        term_hits["term"]
    ), pd.factorize(term_hits["doc_id"])
    signs = np.where(term_hits["label"] == 1, 1.0, -1.0)
    decay = np.exp(
        -hits_per_hundred_words(
            term_hits["hits"].to_numpy(), term_hits["length"].to_numpy()
        )
    )
    # When gains are similar, prefer the most specific term to limit false positives.
    weights = np.array(
        [
            (
                0.98 ** (_LONGEST_STEM + 2 - len(term))
                if term.endswith(STEM_WILDCARD)
                else 1.0
            )
            for term in terms
        ]
    )
    weights *= np.bincount(term_idx, signs > 0, len(terms)) >= _MIN_TOXIC_DOCUMENTS
    uncovered = np.ones(len(doc_ids))
    min_gain = max(0.4, len(doc_ids) / 1000)
    selected = []
    while weights.any():
        gains = weights * np.bincount(
            term_idx, signs * uncovered[doc_idx] * (1 - decay)
        )
        best_idx = gains.argmax()
        if gains[best_idx] < min_gain:
            break
        selected.append(terms[best_idx])
        uncovered[doc_idx[term_idx == best_idx]] *= decay[term_idx == best_idx]
        weights *= [
            not (_covers(terms[best_idx], term) or _covers(term, terms[best_idx]))
            for term in terms
        ]
    return sorted(selected)


def _covers(term: str, other: str) -> bool:
    return (
        other.startswith(term[:-1]) if term.endswith(STEM_WILDCARD) else other == term
    )
