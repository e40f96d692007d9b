"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored from its affixes, character n-grams and lexicon entry, and learned transition weights let
neighbouring words resolve short or ambiguous ones. A document is assigned the majority language of its words, and
code-switched text produces multiple spans.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebeacon.llm.arrays import (
    counts_to_offsets,
    expand_group_indices,
    factorize,
    to_list_array,
    mix64,
    find_run_offsets,
)
from sitebeacon.llm.chain_crf import split_chain_lengths, forward_backward
from sitebeacon.llm.corpus import (
    select_unique_texts,
    deduplicate_by_id,
    select_texts,
    sample_training_documents,
    exclude_documents,
)
from sitebeacon.llm.tasks import Columns, map_batches
from sitebeacon.llm.words import LETTER_BATCH_BYTES, Words, tokenize_letters

UNDETERMINED = "und"

_NUM_HASH_FEATURES = 2**18
_AFFIX_LENGTHS = (1, 2, 3, 4)
_NGRAM_LENGTHS = (2, 3)
_LEXICON_MIN_DOCUMENTS = 3
_WORDS_BETWEEN_SWITCHES = 24
_TRAINING_CHAIN_WORDS = 32
_WORDS_PER_UPDATE = 4096
_MIN_UPDATES, _EPOCHS, _LEARNING_RATE = 40, 2, 0.3


@dataclass(frozen=True)
class LanguageModel:
    """CRF with one `weights` row per language. `lexicon` maps a word hash to a code for its frequent languages."""

    languages: Sequence[str]
    lexicon: pd.Series
    weights: np.ndarray
    transitions: np.ndarray

    def features(
        self, words: Words, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed feature ids for the words at `indices`, and each feature's word position within `indices`."""
        starts = words.starts[indices]
        ends = words.ends[indices]
        hashes = words.hashes[indices]
        values = [
            hashes,
            self.lexicon.reindex(hashes, fill_value=0).to_numpy(np.uint64),
        ]
        for length in _AFFIX_LENGTHS:
            values.append(words.hash_spans(starts, np.minimum(starts + length, ends)))
            values.append(words.hash_spans(np.maximum(ends - length, starts), ends))
        word_idx = [np.arange(len(indices))] * len(values)
        for length in _NGRAM_LENGTHS:
            ngram_word_idx, offset = expand_group_indices(
                np.maximum(ends - starts - length + 1, 0)
            )
            values.append(
                words.hash_spans(
                    starts[ngram_word_idx] + offset,
                    starts[ngram_word_idx] + offset + length,
                )
            )
            word_idx.append(ngram_word_idx)
        salted = [
            value ^ salt for value, salt in zip(values, mix64(np.arange(len(values))))
        ]
        return (np.concatenate(salted) & (_NUM_HASH_FEATURES - 1)).view(
            np.int64
        ), np.concatenate(word_idx)

    def scores(self, feature_ids: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        """Sum the feature weights into an emission score for each language and word."""
        return np.array(
            [np.bincount(word_idx, row.take(feature_ids)) for row in self.weights],
            np.float32,
        )

    def word_probabilities(self, words: Words) -> np.ndarray:
        """Return per-word language probabilities, treating each text as a single chain regardless of length."""
        unique_idx, inverse_idx = factorize(words.hashes)
        scores = self.scores(*self.features(words, unique_idx)).take(
            inverse_idx, axis=1
        )
        return forward_backward(scores, words.counts, self.transitions)[0]


def train_language_model(
    docs: DataFrame, *, max_documents: int = 1200, excerpt_chars: int = 1000
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, ignoring rows with a null `doc_id` or `lang`.

    Training samples at most `max_documents`, balanced across languages, and takes one excerpt of up to
    `excerpt_chars` from a random offset in each. If there are no labelled words, the model has no languages and
    labels every text as undetermined.
    """
    sample = sample_training_documents(
        docs, docs.selectExpr("doc_id", "string(lang) AS label"), max_documents
    )
    start_sql = f"pmod(hash(text), greatest(length(text) - {excerpt_chars}, 0) + 1) + 1"
    excerpts = sorted(
        sample.selectExpr(
            "label", f"substring(text, {start_sql}, {excerpt_chars})"
        ).collect()
    )
    return fit_language_model(
        [text for _, text in excerpts], [language for language, _ in excerpts]
    )


def fit_language_model(
    texts: Sequence[str], text_languages: Sequence[str]
) -> LanguageModel:
    """Maximise the conditional likelihood of synthetic code-switched sequences built from monolingual `texts`."""
    words = tokenize_letters(texts)
    languages = sorted(
        {language for language, count in zip(text_languages, words.counts) if count}
    )
    labels = np.repeat(
        pd.Index(languages, object).get_indexer(text_languages), words.counts
    )
    num_langs = len(languages)
    model = LanguageModel(
        languages,
        _build_lexicon(words, labels),
        np.zeros((num_langs, _NUM_HASH_FEATURES), np.float32),
        np.zeros((num_langs, num_langs)),
    )
    rng = np.random.default_rng(0)
    params = (model.weights, model.transitions)
    grad_sq_sums = [np.ones_like(param) for param in params]
    batches = []
    while num_langs > 1 and len(batches) < max(
        _MIN_UPDATES, _EPOCHS * len(labels) / _WORDS_PER_UPDATE
    ):
        shuffled_idx = _shuffle_segments(words, rng)
        batches += np.split(
            shuffled_idx, range(_WORDS_PER_UPDATE, len(shuffled_idx), _WORDS_PER_UPDATE)
        )
    for batch in batches:
        for param, sq_sum, grad in zip(
            params, grad_sq_sums, _compute_gradients(model, words, batch, labels[batch])
        ):
            sq_sum += grad**2
            param += _LEARNING_RATE * grad / np.sqrt(sq_sum)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word in each document, using only its text.

    Returns one row per input row with `doc_id`, `lang_pred`, `score` (the expected fraction of words in that
    language) and `spans`: the code point range [`start`, `end`) of each run of words with the same `lang`. Ties
    between languages are broken alphabetically. Texts that are null or have no letters get 'und' with score 0.
    Rows with null or duplicate ids are scored normally. Other columns are ignored, and empty input produces empty
    output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
    return map_batches(
        select_texts(docs),
        lambda batch: _identify_batch(model_bc.value, batch),
        schema,
        LETTER_BATCH_BYTES,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in one of `languages` with at least `min_score`, deduplicated by id.

    `languages` defaults to all of the model's languages. If the model has none, no language filter is applied.
    """
    if not model.languages:
        return deduplicate_by_id(docs)
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    predictions = identify_languages(select_unique_texts(docs), model)
    return exclude_documents(
        docs, predictions.where(~is_allowed | (F.col("score") < min_score))
    )


def _identify_batch(model: LanguageModel, batch: pa.RecordBatch) -> Columns:
    words = tokenize_letters(batch["text"].to_pylist())
    if not model.languages or not len(words.starts):
        return batch["doc_id"], *(
            [value] * len(batch) for value in (UNDETERMINED, 0.0, [])
        )
    probabilities = model.word_probabilities(words)
    text_idx = expand_group_indices(words.counts)[0]
    scores = np.array(
        [np.bincount(text_idx, row, len(batch)) for row in probabilities]
    ) / np.maximum(words.counts, 1)
    lang_names = pa.array([*model.languages, UNDETERMINED])
    predictions = lang_names.take(
        np.where(words.counts > 0, scores.argmax(axis=0), len(model.languages))
    )

    labels = probabilities.argmax(axis=0)
    runs = find_run_offsets(text_idx, labels)
    run_starts = runs[:-1]
    offsets = words.text_bounds[text_idx[runs[:-1]]]
    spans = pa.StructArray.from_arrays(
        [
            words.starts[run_starts] - offsets,
            words.ends[runs[1:] - 1] - offsets,
            lang_names.take(labels[run_starts]),
        ],
        names=["start", "end", "lang"],
    )
    span_lists = to_list_array(np.searchsorted(run_starts, words.bounds), spans)
    return (
        batch["doc_id"],
        predictions,
        scores.max(axis=0).round(5).clip(0, 1),
        span_lists,
    )


def _build_lexicon(words: Words, labels: np.ndarray) -> pd.Series:
    occurrences = set(
        zip(
            words.hashes.tolist(),
            labels.tolist(),
            expand_group_indices(words.counts)[0].tolist(),
        )
    )
    language_codes = mix64(np.arange(labels.max(initial=0) + 1) + 1).tolist()
    word_codes = defaultdict(int)
    for (word_hash, label), doc_count in Counter(
        occurrence[:2] for occurrence in occurrences
    ).items():
        if doc_count >= _LEXICON_MIN_DOCUMENTS:
            word_codes[word_hash] ^= language_codes[label]
    return pd.Series(
        np.array(list(word_codes.values()), np.uint64),
        np.array(list(word_codes), np.uint64),
    )


def _shuffle_segments(words: Words, rng: np.random.Generator) -> np.ndarray:
    """Split the words into short segments, shuffle the segments and return the reordered word indices."""
    switch_points = np.flatnonzero(
        rng.random(len(words.starts)) < 1 / _WORDS_BETWEEN_SWITCHES
    )
    offsets = np.union1d(switch_points, counts_to_offsets(words.counts))
    order = rng.permutation(len(offsets) - 1)
    segment_idx, positions = expand_group_indices(np.diff(offsets)[order])
    return offsets[order][segment_idx] + positions


def _compute_gradients(
    model: LanguageModel, words: Words, indices: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the feature and transition gradients, computed as observed minus expected counts."""
    feature_ids, word_idx = model.features(words, indices)
    lengths = split_chain_lengths(np.array([len(indices)]), _TRAINING_CHAIN_WORDS)
    probabilities, expected_pairs = forward_backward(
        model.scores(feature_ids, word_idx), lengths, model.transitions
    )
    observed = np.eye(len(model.languages))[:, labels]
    same_chain = np.arange(1, len(indices)) % _TRAINING_CHAIN_WORDS > 0
    weight_grad = [
        np.bincount(feature_ids, errors[word_idx], _NUM_HASH_FEATURES)
        for errors in observed - probabilities
    ]
    return [
        np.array(weight_grad, np.float32),
        (observed[:, :-1] * same_chain) @ observed[:, 1:].T - expected_pairs,
    ]
