"""Substring deduplication: use suffix automata to remove passages that appear in an earlier document.

The reference is the corpus itself, so it is far too large for one automaton, and matching every document against
every shard would take quadratic time. Texts are therefore split into overlapping chunks (pieces), and fingerprints
pair candidate duplicates (borrowers) with their possible sources (rows where `lends` is true). Source chunks are
hash-partitioned into shards of bounded size, and each candidate is matched only against the automata of its sources.
The matching statistics, computed on the actual words rather than their hashes, determine what is removed.

A bounded number of automata for the hottest shards, typically boilerplate, are broadcast to avoid shuffling their
candidates. Every other automaton is built in the tasks that its candidates are shuffled to.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebeacon.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    expand_group_indices,
    find_run_offsets,
)
from sitebeacon.llm.corpus import select_unique_texts, join_findings
from sitebeacon.llm.fingerprints import (
    Fingerprints,
    PackedArrayCodec,
    DuplicateFingerprints,
    map_duplicate_fingerprints,
)
from sitebeacon.llm.steps import StepStore
from sitebeacon.llm.suffix_automaton import SuffixAutomaton
from sitebeacon.llm.tasks import (
    Columns,
    rows_to_columns,
    map_batches,
    map_groups,
    map_partitions,
    iter_rows,
)
from sitebeacon.llm.words import tokenize_whitespace
from sitebeacon.operators.skew import skew_aware_join

WINDOWS_PER_PIECE = 128
PIECES_PER_SHARD = 256
BORROWERS_PER_TASK = 2048

_CHUNK_MATCH_CODEC = PackedArrayCodec("doc_id", "piece", "source_id", "source_piece")
_SPAN_SCHEMA = "doc_id long, start long, end long"


def remove_repeated_substrings(
    docs: DataFrame, *, min_words: int = 13, broadcast_shards: int = 16
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that also appears in a document with a smaller id.

    Returns one row per document with `doc_id`, `n_words`, `n_removed` and `text`, the remaining words joined by single
    spaces. Words are split on ASCII whitespace and compared without normalization. Matches are computed on the input,
    so a passage is kept only in its first document, and repeats within one document are not removed. At most
    `broadcast_shards` automata of about a megabyte each are broadcast.

    A null or blank text has no words. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping
    the maximum text. Other columns are ignored; empty input produces empty output.
    """
    texts = select_unique_texts(docs)
    with StepStore() as steps:
        chunks = steps.store(_build_sharded_chunks(steps, texts, min_words))
        spans = _find_duplicate_spans(steps, chunks, min_words, broadcast_shards)
        spans_by_doc = spans.groupBy("doc_id").agg(
            F.expr("collect_set(struct(start, end)) AS spans")
        )
        spans_to_remove = StepStore().store(spans_by_doc)
    schema = "doc_id long, n_words long, n_removed long, text string"
    return map_batches(join_findings(texts, spans_to_remove), _remove_spans, schema)


def _build_sharded_chunks(steps: StepStore, texts: DataFrame, width: int) -> DataFrame:
    """Return each source chunk with its shard, and each candidate chunk once per shard it must be matched against."""
    stride = WINDOWS_PER_PIECE

    def fingerprint_windows(batch: pa.RecordBatch) -> Fingerprints:
        keys, doc_indices, positions = tokenize_whitespace(batch["text"]).windows(width)
        return Fingerprints(
            keys, batch["doc_id"].to_numpy()[doc_indices], positions // stride
        )

    schema = "doc_id long, piece int, source_id long, source_piece int"
    matches = map_duplicate_fingerprints(
        texts,
        fingerprint_windows,
        _find_duplicate_windows,
        _CHUNK_MATCH_CODEC,
        _deduplicate_rows,
        schema,
    )
    matches, num_sources = steps.measure(
        matches, "approx_count_distinct(xxhash64(source_id, source_piece))"
    )
    # Co-locate adjacent chunks in one shard, since an unaligned duplicate overlaps two source chunks at a time.
    shard_expr = f"int(pmod(xxhash64(source_id, source_piece div 16), {math.ceil(num_sources / PIECES_PER_SHARD) or 1}))"
    chunk_roles = matches.selectExpr(
        f"{shard_expr} AS shard",
        "stack(2, doc_id, piece, false, source_id, source_piece, true) AS (doc_id, piece, lends)",
    )
    required_chunks = (
        chunk_roles.distinct()
        .groupBy("doc_id")
        .agg(F.expr("collect_list(struct(piece, shard, lends)) AS wanted"))
    )
    return map_batches(
        join_findings(texts, required_chunks, "inner"),
        partial(_extract_chunks, stride, width),
        "shard int, lends boolean, doc_id long, first_word long, words binary",
    )


def _find_duplicate_windows(repeats: DuplicateFingerprints) -> Columns:
    """Return the windows that appear in an earlier document, sorted by document id for better compression."""
    indices = np.flatnonzero(repeats.source_id < repeats.doc_id)
    indices = indices[np.argsort(repeats.doc_id[indices])]
    return (
        repeats.doc_id[indices],
        repeats.tag[indices],
        repeats.source_id[indices],
        repeats.source_tag[indices],
    )


def _deduplicate_rows(*columns: np.ndarray) -> Columns:
    order = np.lexsort(columns)
    unique_indices = order[
        find_run_offsets(*(column[order] for column in columns))[:-1]
    ]
    return [column[unique_indices] for column in columns]


def _extract_chunks(stride: int, width: int, batch: pa.RecordBatch) -> Columns:
    words = tokenize_whitespace(batch["text"])
    chunk_ids, shards, is_source = batch["wanted"].flatten().flatten()
    doc_indices, _ = expand_group_indices(batch["wanted"].value_lengths().to_numpy())
    word_offsets = chunk_ids.to_numpy().astype(np.int64) * stride
    first_indices = words.bounds[doc_indices] + word_offsets
    last_indices = (
        np.minimum(first_indices + stride + width - 1, words.bounds[doc_indices + 1])
        - 1
    )
    chunks = [
        words.symbols[start:end].tobytes()
        for start, end in zip(words.starts[first_indices], words.ends[last_indices])
    ]
    return shards, is_source, batch["doc_id"].take(doc_indices), word_offsets, chunks


def _find_duplicate_spans(
    steps: StepStore, chunks: DataFrame, min_words: int, broadcast_shards: int
) -> DataFrame:
    """Return the word spans that the automata match in the candidate chunks."""
    candidate_counts = steps.store(
        chunks.filter("NOT lends").groupBy("shard").agg(F.count("*").alias("borrowers"))
    )
    hot_shards = candidate_counts.orderBy(F.desc("borrowers"), "shard").limit(
        broadcast_shards
    )
    is_hot = F.col("shard").isin([row.shard for row in hot_shards.collect()])
    broadcast_spans = _match_by_broadcast(chunks.filter(is_hot), min_words)
    return broadcast_spans.union(
        _match_by_shuffle(chunks.filter(~is_hot), candidate_counts, min_words)
    )


def _match_by_broadcast(chunks: DataFrame, min_words: int) -> DataFrame:
    def build_pickled_automaton(shard: pa.RecordBatch) -> Columns:
        return shard["shard"][:1], [pickle.dumps(_build_automaton(iter_rows(shard)))]

    automata_df = map_groups(
        chunks.filter("lends"),
        ["shard"],
        build_pickled_automaton,
        "shard int, automaton binary",
    )
    automata = chunks.sparkSession.sparkContext.broadcast(dict(automata_df.collect()))

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        load_automaton = lru_cache(maxsize=1)(
            lambda shard: pickle.loads(automata.value[shard])
        )
        for batch in batches:
            yield rows_to_columns(
                span
                for chunk in iter_rows(batch)
                for span in _iter_matching_spans(
                    load_automaton(chunk[0]), chunk, min_words
                )
            )

    return map_partitions(
        chunks.filter("NOT lends").sortWithinPartitions("shard"),
        match_partition,
        _SPAN_SCHEMA,
    )


def _match_by_shuffle(
    chunks: DataFrame, candidate_counts: DataFrame, min_words: int
) -> DataFrame:
    """Match chunks grouped by shard, salting skewed shards so that each replica gets a bounded number of candidates."""

    def match_group(group: pa.RecordBatch) -> Columns:
        automaton = _build_automaton(iter_rows(group))
        candidates = (chunk for chunk in iter_rows(group) if not chunk[1])
        return rows_to_columns(
            span
            for chunk in candidates
            for span in _iter_matching_spans(automaton, chunk, min_words)
        )

    replica_counts = candidate_counts.selectExpr(
        "shard", f"ceil(borrowers / {BORROWERS_PER_TASK}) AS copies"
    )
    salted = skew_aware_join(chunks, replica_counts, ["shard"]).selectExpr(
        *chunks.columns,
        "explode(IF(lends, sequence(0, copies - 1), array(pmod(xxhash64(doc_id, first_word), copies)))) AS copy",
    )
    return map_groups(
        salted,
        ["shard", "copy"],
        lambda group: match_group(group.drop_columns("copy")),
        _SPAN_SCHEMA,
    )


def _build_automaton(chunks: Iterable[tuple]) -> SuffixAutomaton:
    sources = sorted(
        (doc_id, words) for _, is_source, doc_id, _, words in chunks if is_source
    )
    return SuffixAutomaton((doc_id, words.split()) for doc_id, words in sources)


def _iter_matching_spans(
    automaton: SuffixAutomaton, chunk: tuple, min_words: int
) -> Iterator[tuple[int, int, int]]:
    *_, doc_id, word_offset, words = chunk
    for start, end in automaton.maximal_spans(words.split(), doc_id, min_words):
        yield doc_id, word_offset + start, word_offset + end


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = tokenize_whitespace(batch["text"])
    starts, ends = (column.to_numpy() for column in batch["spans"].flatten().flatten())
    offsets = np.repeat(
        words.bounds[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    count_boundaries = partial(np.bincount, minlength=len(words.starts) + 1)
    keep_mask = (
        np.cumsum(
            count_boundaries(offsets + starts) - count_boundaries(offsets + ends)
        )[:-1]
        == 0
    )

    byte_offsets = np.append(
        np.stack([words.starts, words.ends], axis=1), len(words.symbols)
    )
    words_and_separators = to_binary_array(byte_offsets, words.symbols)
    output_offsets = counts_to_offsets(keep_mask)[words.bounds]
    output_words = pa.LargeListArray.from_arrays(
        output_offsets, words_and_separators.take(2 * np.flatnonzero(keep_mask))
    )
    texts = pc.binary_join(output_words, pa.scalar(b" ", pa.large_binary()))
    return batch["doc_id"], words.counts, words.counts - np.diff(output_offsets), texts
