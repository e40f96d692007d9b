"""SentencePiece encoding and decoding, using a max-plus scan to distribute large documents across the cluster.

Long texts are split into chunks at fixed offsets, even mid-word or in scripts without spaces. Each chunk produces a
transfer matrix between the states at its two boundaries. Only these small matrices are aggregated per document, and
their associative product determines the state at every boundary. The chunks are then backtraced independently, and
their concatenated ids match the result of encoding the text without chunking.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebeacon.llm.corpus import select_unique_texts
from sitebeacon.llm.max_plus import find_best_path
from sitebeacon.llm.piece_lattice import PieceLattice
from sitebeacon.llm.steps import StepStore
from sitebeacon.llm.tasks import Columns, rows_to_columns, map_batches, iter_rows
from sitebeacon.operators.skew import get_parallelism

_CHUNK_SCHEMA = (
    "doc_id long, number int, text string, start int, end int, digest binary"
)
_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids array<int>, round_trip boolean"


def encode_pieces(
    docs: DataFrame, model_file: str, *, chunk_chars: int = 16_384
) -> DataFrame:
    """Encode each text with a byte-fallback SentencePiece model. `model_file` only needs to exist on the driver.

    Returns `doc_id`, `n_tokens`, `ids` and `round_trip` for each document. `round_trip` is true if the ids decode to
    the exact input, and false if normalisation changes the text or it contains the space marker U+2581. Texts over
    `chunk_chars` bytes are encoded by the scan, in chunks of `chunk_chars` characters. Chunk size does not affect
    the ids, except that a unigram model may break ties between equally scored segmentations differently.

    Null or empty text produces no token ids. Rows with a null `doc_id` are dropped, and rows that share one are
    deduplicated by keeping the maximum text. Other columns are ignored. Empty input produces empty output.
    """
    spark = docs.sparkSession
    lattice = PieceLattice.load(model_file)
    if chunk_chars < 2 * lattice.longest_piece:
        raise ValueError(
            f"A chunk must hold two of the longest pieces: {2 * lattice.longest_piece} characters."
        )
    model = spark.sparkContext.broadcast(lattice)
    texts = select_unique_texts(docs)
    needs_chunking = F.octet_length("text") > chunk_chars
    single_chunk_df = map_batches(
        texts.filter(~needs_chunking),
        partial(_encode_single_chunk, model),
        _ENCODED_SCHEMA,
    )
    return single_chunk_df.union(
        _encode_by_scan(texts.filter(needs_chunking), model, chunk_chars)
    )


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` and return `doc_id` and `text`. Null or empty `ids` decode to an empty string."""
    model = encoded_df.sparkSession.sparkContext.broadcast(
        PieceLattice.load(model_file)
    )
    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(ids AS array<int>) AS ids"
    )
    return map_batches(
        ids_df,
        lambda batch: (batch[0], model.value.decode(batch[1])),
        "doc_id long, text string",
    )


def _encode_by_scan(texts: DataFrame, model: Broadcast, chunk_chars: int) -> DataFrame:
    n_partitions = get_parallelism(texts.sparkSession)
    chunks = map_batches(
        texts, partial(_split_into_chunks, model, chunk_chars), _CHUNK_SCHEMA
    ).repartition(n_partitions, "doc_id", "number")
    chunks = StepStore().store(
        map_batches(
            chunks,
            partial(_compute_transfer_matrices, model),
            f"{_CHUNK_SCHEMA}, matrix array<array<double>>",
        )
    )
    matrix_chains = chunks.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(number, matrix))).matrix AS chain")
    )
    states = StepStore().lookup(
        map_batches(
            matrix_chains,
            _resolve_boundary_states,
            "doc_id long, number int, entry int, leaving int",
        ),
        "48",
    )
    chunks_with_states = chunks.drop("matrix").join(states, ["doc_id", "number"])
    encoded_chunks = map_batches(
        chunks_with_states,
        partial(_backtrace_chunks, model),
        "doc_id long, number int, digest binary, ids array<int>",
    )
    encoded_docs = encoded_chunks.groupBy("doc_id", "digest").agg(
        F.expr("flatten(sort_array(collect_list(struct(number, ids))).ids) AS ids")
    )
    return map_batches(
        encoded_docs,
        lambda batch: _check_round_trip(
            model, batch[0], batch[1].to_pylist(), batch[2]
        ),
        _ENCODED_SCHEMA,
    )


def _encode_single_chunk(model: Broadcast, batch: pa.RecordBatch) -> Columns:
    """Encode texts that fit in one chunk. Each boundary has a single state, so only the backtrace is needed."""
    texts = batch["text"].to_pylist()
    ids = model.value.encode([model.value.normalise(text) for text in texts])
    return _check_round_trip(
        model, batch["doc_id"], [_digest(text) for text in texts], ids
    )


def _split_into_chunks(
    model: Broadcast, chunk_chars: int, batch: pa.RecordBatch
) -> Columns:
    """Split texts into chunks. Each `text` has enough context around `start` and `end` to find the boundary states."""
    chunks = []
    context_chars = model.value.longest_piece
    for doc_id, raw_text in iter_rows(batch):
        text = model.value.normalise(raw_text)
        digest = _digest(raw_text)
        for chunk_index, start in enumerate(range(0, len(text) or 1, chunk_chars)):
            offset = max(start - context_chars, 0)
            end = min(start + chunk_chars, len(text))
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    text[offset : end + context_chars],
                    start - offset,
                    end - offset,
                    digest,
                )
            )
    return rows_to_columns(chunks)


def _compute_transfer_matrices(model: Broadcast, batch: pa.RecordBatch) -> Columns:
    chunks = iter_rows(batch.select(["text", "start", "end"]))
    return *batch.columns, [
        model.value.transfer_matrix(*chunk).tolist() for chunk in chunks
    ]


def _resolve_boundary_states(batch: pa.RecordBatch) -> Columns:
    chunk_states = []
    for doc_id, matrices in iter_rows(batch):
        states = find_best_path([np.array(matrix) for matrix in matrices])
        chunk_states += [
            (doc_id, i, states[i], states[i + 1]) for i in range(len(matrices))
        ]
    return rows_to_columns(chunk_states)


def _backtrace_chunks(model: Broadcast, batch: pa.RecordBatch) -> Columns:
    """Encode each chunk between its resolved states. A piece that spans a boundary belongs to the later chunk."""
    get_states = model.value.states
    segments = [
        text[
            get_states(text, start)[entry_state][0] : get_states(text, end)[exit_state][
                0
            ]
        ]
        for text, start, end, entry_state, exit_state in iter_rows(
            batch.select(["text", "start", "end", "entry", "leaving"])
        )
    ]
    return (
        batch["doc_id"],
        batch["number"],
        batch["digest"],
        model.value.encode(segments),
    )


def _check_round_trip(
    model: Broadcast, doc_ids: pa.Array, digests: list[bytes], ids: pa.ListArray
) -> Columns:
    round_trips = [
        _digest(text) == digest
        for text, digest in zip(model.value.decode(ids), digests)
    ]
    return doc_ids, ids.value_lengths(), ids, round_trips


def _digest(text: str) -> bytes:
    return xxhash.xxh3_128_digest(text.encode())
