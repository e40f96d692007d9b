"""Find fingerprints, such as hashes of word windows, that occur more than once in a corpus.

A corpus has roughly one fingerprint per word. Fingerprints are partitioned into buckets of bounded size and counted,
then the duplicates are shuffled back by document. Both shuffles use packed arrays, with one row per task and bucket,
which takes half the bytes and a fraction of the time of one row per fingerprint.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebeacon.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    expand_group_indices,
    mix64,
    find_run_offsets,
)
from sitebeacon.llm.steps import StepStore
from sitebeacon.llm.tasks import Columns, map_batches, map_groups
from sitebeacon.operators.skew import get_parallelism

FINGERPRINTS_PER_BUCKET = 1_000_000
PREVIEW_RATE = 1024

_MAX_TASKS_PER_PARTITION = 4
_HOT_KEY_SAMPLE_THRESHOLD = 4
_MAX_HOT_KEYS = 500_000
_HOT_KEY_COUNT_SENTINEL = 2**31 - 1


class Fingerprints(NamedTuple):
    """Fingerprint occurrences. `tag` is a small caller-defined integer that is passed through with each one."""

    key: np.ndarray
    doc_id: np.ndarray
    tag: np.ndarray


class DuplicateFingerprints(NamedTuple):
    """Occurrences of duplicate fingerprints.

    `token` is a fingerprint id that fits in 56 bits. `holders` is the occurrence count, or a large sentinel value
    for hot keys. If the fingerprint occurs in documents with a smaller id, `source_id` is one of them and
    `source_tag` is its tag in that document. Otherwise, `source_id` equals `doc_id`.
    """

    token: np.ndarray
    doc_id: np.ndarray
    tag: np.ndarray
    holders: np.ndarray
    source_id: np.ndarray
    source_tag: np.ndarray


class PackedArrayCodec:
    """Encodes and decodes equal-length integer arrays as one row per bucket.

    Uses frame-of-reference encoding: each array is stored as its minimum plus deltas in the narrowest type that fits.
    """

    def __init__(self, *names: str):
        self._names = names
        self.schema = ", ".join(
            [
                "bucket int, length int",
                *(f"least_{name} long, {name} binary" for name in names),
            ]
        )

    def pack(self, bucket_ids: np.ndarray, *arrays: np.ndarray) -> Columns:
        """Encode `arrays` as one row per bucket, grouping their elements by `bucket_ids`."""
        if not len(bucket_ids):
            return []
        order = np.argsort(_downcast_unsigned(bucket_ids), kind="stable")
        offsets = find_run_offsets(bucket_ids[order])
        columns = [bucket_ids[order[offsets[:-1]]], np.diff(offsets)]
        for array in arrays:
            minimum = array.min()
            columns += [
                np.full(len(offsets) - 1, minimum),
                to_binary_array(offsets, _downcast_unsigned(array - minimum)[order]),
            ]
        return columns

    def unpack(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Decode and yield each array, concatenated across all rows of `batch`."""
        lengths = batch["length"].to_numpy()
        for name in self._names:
            values = np.repeat(batch[f"least_{name}"].to_numpy(), lengths)
            widths = np.diff(to_bytes_and_offsets(batch[name])[1]) // lengths
            for width in np.unique(widths):
                deltas = to_bytes_and_offsets(batch[name].filter(widths == width))[
                    0
                ].view(f"u{width}")
                values[np.repeat(widths == width, lengths)] += deltas.astype(np.int64)
            yield values


# 48 bits are enough to identify a fingerprint within a bucket, with a collision probability of 1 in 2**28.
_FINGERPRINT_CODEC = PackedArrayCodec("high", "low", "doc_id", "tag")


def map_duplicate_fingerprints(
    texts: DataFrame,
    extract: Callable[[pa.RecordBatch], Fingerprints],
    select_payload: Callable[[DuplicateFingerprints], Columns],
    payload_codec: PackedArrayCodec,
    build_output: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Apply `build_output` to each document's duplicate fingerprints.

    `extract` computes the fingerprints of a batch of `texts`. `select_payload` selects the arrays to shuffle back,
    in the layout of `payload_codec` with the document ids first. `build_output` receives these arrays for several
    documents at a time; a document is never split across calls.
    """
    plan = texts.sparkSession.sparkContext.broadcast(_plan_buckets(texts, extract))

    def pack_fingerprints(batch: pa.RecordBatch) -> Columns:
        fingerprints = extract(batch)
        high, low = np.divmod(_truncate_keys(fingerprints.key), 2**16)
        return _FINGERPRINT_CODEC.pack(
            plan.value.buckets_of(fingerprints),
            high,
            low,
            fingerprints.doc_id,
            fingerprints.tag,
        )

    def pack_duplicates(bucket: pa.RecordBatch) -> Columns:
        arrays = select_payload(plan.value.repeats_in(bucket))
        return payload_codec.pack(mix64(arrays[0]) % plan.value.buckets, *arrays)

    def map_buckets(
        packed: DataFrame, func: Callable[[pa.RecordBatch], Columns], output_schema: str
    ) -> DataFrame:
        num_tasks = min(
            plan.value.buckets,
            _MAX_TASKS_PER_PARTITION * get_parallelism(texts.sparkSession),
        )
        return map_groups(
            packed.repartitionById(num_tasks, "bucket"), ["bucket"], func, output_schema
        )

    duplicates = map_buckets(
        map_batches(texts, pack_fingerprints, _FINGERPRINT_CODEC.schema),
        pack_duplicates,
        payload_codec.schema,
    )
    return map_buckets(
        duplicates, lambda bucket: build_output(*payload_codec.unpack(bucket)), schema
    )


class _BucketPlan:
    """Holds the bucket count and the hot keys that would skew a bucket, each with its earliest sampled occurrence.

    An occurrence in a later document is a known duplicate with a known source, so it can be sent to any bucket.
    """

    def __init__(self, num_buckets: int, hot_keys: pa.Table):
        self.buckets = num_buckets
        self._heavy = Fingerprints(
            *(hot_keys[name].to_numpy() for name in Fingerprints._fields)
        )

    @cached_property
    def _heavy_keys(self) -> pd.Index:
        return pd.Index(self._heavy.key)

    def buckets_of(self, fingerprints: Fingerprints) -> np.ndarray:
        partition_keys = fingerprints.key.copy()
        hot_rows, hot_key_indices = self._find_heavy(_truncate_keys(fingerprints.key))
        known_duplicates = hot_rows[
            fingerprints.doc_id[hot_rows] > self._heavy.doc_id[hot_key_indices]
        ]
        partition_keys[known_duplicates] = mix64(fingerprints.doc_id[known_duplicates])
        return partition_keys % self.buckets

    def repeats_in(self, bucket: pa.RecordBatch) -> DuplicateFingerprints:
        high, low, doc_ids, tags = _FINGERPRINT_CODEC.unpack(bucket)
        keys = high << 16 | low
        order = np.argsort(keys)
        offsets = find_run_offsets(keys[order])
        counts = np.diff(offsets)
        is_duplicate = counts > 1
        is_duplicate[self._find_heavy(keys[order[offsets[:-1]]])[0]] = True
        counts = counts[is_duplicate]

        groups, positions = expand_group_indices(counts)
        selected = order[offsets[:-1][is_duplicate][groups] + positions]
        keys = keys[selected]
        doc_ids = doc_ids[selected]
        tags = tags[selected]
        starts = np.flatnonzero(positions == 0)
        source_ids = np.minimum.reduceat(doc_ids, starts)[groups]
        source_tags = np.minimum.reduceat(
            np.where(doc_ids == source_ids, tags, 2**31 - 1), starts
        )[groups]
        tokens = groups * (self.buckets + 1) + bucket["bucket"][0].as_py()
        frequencies = counts[groups]

        hot_rows, hot_key_indices = self._find_heavy(keys)
        tokens[hot_rows], frequencies[hot_rows] = (
            hot_key_indices * (self.buckets + 1) + self.buckets,
            _HOT_KEY_COUNT_SENTINEL,
        )
        has_earlier_source = source_ids[hot_rows] > self._heavy.doc_id[hot_key_indices]
        source_ids[hot_rows[has_earlier_source]] = self._heavy.doc_id[
            hot_key_indices[has_earlier_source]
        ]
        source_tags[hot_rows[has_earlier_source]] = self._heavy.tag[
            hot_key_indices[has_earlier_source]
        ]
        return DuplicateFingerprints(
            tokens, doc_ids, tags, frequencies, source_ids, source_tags
        )

    def _find_heavy(self, truncated_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hot_key_indices = self._heavy_keys.get_indexer(truncated_keys)
        hot_rows = np.flatnonzero(hot_key_indices >= 0)
        return hot_rows, hot_key_indices[hot_rows]


def _plan_buckets(
    texts: DataFrame, extract: Callable[[pa.RecordBatch], Fingerprints]
) -> _BucketPlan:
    """Plan buckets by sampling one in `PREVIEW_RATE` occurrences. The plan affects partitioning, never the result."""
    rate = PREVIEW_RATE

    def sample_fingerprints(batch: pa.RecordBatch) -> Columns:
        fingerprints = extract(batch)
        selected = np.flatnonzero(
            mix64(fingerprints.key + fingerprints.doc_id.view(np.uint64))
            <= (2**64 - 1) // rate
        )
        return (
            _truncate_keys(fingerprints.key[selected]),
            fingerprints.doc_id[selected],
            fingerprints.tag[selected],
        )

    with StepStore() as steps:
        sample, sample_size = steps.measure(
            map_batches(texts, sample_fingerprints, "key long, doc_id long, tag int"),
            "count(*)",
        )
        hot_keys = (
            sample.groupBy("key")
            .agg(
                F.count("*").alias("seen"), F.expr("min(struct(doc_id, tag)) AS holder")
            )
            .where(F.col("seen") >= _HOT_KEY_SAMPLE_THRESHOLD)
            .orderBy(F.desc("seen"), "key")
            .limit(_MAX_HOT_KEYS)
        )
        num_cores = texts.sparkSession.sparkContext.defaultParallelism
        num_buckets = max(
            math.ceil(sample_size * rate / FINGERPRINTS_PER_BUCKET), num_cores
        )
        return _BucketPlan(num_buckets, hot_keys.select("key", "holder.*").toArrow())


def _truncate_keys(keys: np.ndarray) -> np.ndarray:
    return (keys >> 16).view(np.int64)


def _downcast_unsigned(values: np.ndarray) -> np.ndarray:
    unsigned = values.view(f"u{values.itemsize}")
    return unsigned.astype(np.min_scalar_type(unsigned.max()))
