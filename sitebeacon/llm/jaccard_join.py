"""Exact Jaccard similarity self-join on word shingles, using prefix filtering over token combinations.

1. Count shingles across the corpus. A shingle unique to one document cannot contribute to an intersection, so only
   shared shingles are kept, encoded as tokens that sort from rare to frequent. Documents left with the same token
   set are deduplicated.
2. Index each set by its prefix signatures: rare tokens individually, frequent tokens in pairs or triples from an
   extended prefix (Wang et al., "Local Similarity Search for Unstructured Text", 2016). Similar sets are guaranteed
   to share a signature, while common passages generate few candidates.
3. Compare each set with its anchor: the set with the most frequent tokens among those that share a signature with
   it, which is the least edited member of a near-duplicate cluster. Sets close to the same anchor are linked to each
   other by the triangle inequality, so large clusters are resolved in linear time.
4. Verify the remaining candidates block against block, using matrix products over a bounded number of sets. Only
   link counts and enough edges to preserve connectivity are emitted, never the full list of pairs.
"""

from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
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
from sitebeacon.llm.corpus import select_unique_texts, exclude_documents
from sitebeacon.llm.fingerprints import (
    Fingerprints,
    PackedArrayCodec,
    DuplicateFingerprints,
    map_duplicate_fingerprints,
)
from sitebeacon.llm.steps import StepStore, broadcast_if_small
from sitebeacon.llm.tasks import Columns, map_batches
from sitebeacon.llm.words import tokenize_whitespace
from sitebeacon.operators.graph import connected_components
from sitebeacon.operators.skew import skew_aware_join, get_parallelism

TOKENS_PER_CELL = 2**16

_SETS_PER_BLOCK = 256
_TOKENS_PER_PRODUCT = 4096
# A token's top byte is log2 of its document frequency. Pair and triple indexing start at the combination levels.
_LEVEL_SHIFT = 56
_COMBINATION_LEVELS = (4, 8)
_TOKEN_CODEC = PackedArrayCodec("doc_id", "level", "token")


def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent`.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected
    component) and `n_links`. If `count_links` is false, `n_links` is omitted and sets already known to be connected
    are not compared.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields one shingle. Null
    or blank texts have no shingles or links. Rows with a null id are dropped, and duplicate ids are deduplicated by
    keeping the maximum text. Other columns are ignored, and empty input produces empty output.
    """
    if not 50 <= percent <= 100:
        raise ValueError(
            "Prefixes of token combinations need a similarity between 50 and 100 percent."
        )
    texts = select_unique_texts(docs)
    shingle_fn = partial(_extract_shingle_fingerprints, shingle_words)
    sizes = StepStore().store(
        map_batches(
            texts, partial(_count_shingles, shingle_words), "doc_id long, size long"
        )
    )
    with StepStore() as steps:
        members, sets = _deduplicate_sets(steps, texts, shingle_fn, sizes, percent)
        index = steps.store(_find_shared_signatures(steps, sets, percent))
        core_percent = (100 + percent) / 2 if count_links else percent
        assignments = steps.lookup(
            _assign_blocks(steps, sets, index, core_percent), "96"
        )
        core_edges = assignments.filter("is_core").select(
            "set_id", "unit.anchor", "links"
        )
        edges = steps.store(
            _verify_block_pairs(
                _build_block_pairs(steps, sets, index, assignments), percent
            ).union(core_edges)
        )

        components = connected_components(edges.drop("links")).selectExpr(
            "node AS set_id", "component"
        )
        set_links = (
            edges.groupBy("set_id")
            .agg(F.sum("links").alias("links"))
            .join(components, "set_id", "left")
        )
        doc_links = StepStore().store(
            skew_aware_join(members, set_links, ["set_id"], "left").selectExpr(
                "doc_id",
                "coalesce(component, set_id) AS component",
                "weight - 1 + coalesce(links, 0) AS links",
            )
        )
    result = sizes.join(doc_links, "doc_id", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_join` component, preserving all columns."""
    return exclude_documents(
        docs,
        jaccard_join(docs, count_links=False, **options).filter(
            "doc_id <> component_id"
        ),
    )


def compute_prefix_signatures(
    sizes: np.ndarray, sets: pa.ListArray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of sorted token `sets` and the set index of each. Similar sets share at least one.

    `sizes` includes tokens unique to a set, which sort first and are omitted from `sets`.
    Frequent tokens are hashed into buckets and only combined within a bucket. The bucket count depends on the size
    of the larger set in a pair, so each set gets signatures for every count that it or a larger match could use.
    """
    own_bands = _size_band(sizes)
    max_bands = _size_band(sizes * 100 // percent)
    signatures, set_idx = [], []
    for selected, bands in (
        (np.arange(len(sizes)), own_bands),
        (np.flatnonzero(max_bands > own_bands), max_bands),
    ):
        for hashes, local_idx in _compute_band_signatures(
            sizes[selected], sets.take(selected), bands[selected], percent
        ):
            signatures.append(hashes.view(np.int64))
            set_idx.append(selected[local_idx])
    return np.concatenate(signatures), np.concatenate(set_idx)


def _build_shingle_sets(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the shingle count per text."""
    keys, text_idx, _ = tokenize_whitespace(pc.ascii_lower(texts)).windows(
        width, short_texts=True
    )
    for start, end in pairwise(find_run_offsets(text_idx).tolist()):
        keys[start:end].sort()
    unique_idx = find_run_offsets(keys, text_idx)[:-1]
    return keys[unique_idx], np.bincount(text_idx[unique_idx], minlength=len(texts))


def _count_shingles(width: int, batch: pa.RecordBatch) -> Columns:
    return batch["doc_id"], _build_shingle_sets(width, batch["text"])[1]


def _extract_shingle_fingerprints(width: int, batch: pa.RecordBatch) -> Fingerprints:
    keys, sizes = _build_shingle_sets(width, batch["text"])
    return Fingerprints(
        keys,
        np.repeat(batch["doc_id"].to_numpy(), sizes),
        np.zeros(len(keys), np.uint8),
    )


def _deduplicate_sets(
    steps: StepStore,
    texts: DataFrame,
    shingle_fn: partial,
    sizes: DataFrame,
    percent: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with enough shared shingles to match, each with its `set_id`, and the deduplicated sets.

    Documents with the same tokens and size have the same matches. They share a set if they also match each other.
    """
    schema = "doc_id long, shared long, digest binary, tokens array<long>"
    shared = F.col("shared")
    size = F.col("size")
    with StepStore() as local_steps:
        doc_tokens = local_steps.store(
            map_duplicate_fingerprints(
                texts,
                shingle_fn,
                _sort_tokens_by_document,
                _TOKEN_CODEC,
                _build_token_sets,
                schema,
            )
        )
        dedup_key = F.struct(
            "digest",
            "size",
            F.when(~_is_similar(shared, size, size, percent), F.col("doc_id")),
        )
        candidates = doc_tokens.join(sizes, "doc_id").filter(
            100 * shared >= percent * size
        )
        candidates = candidates.select("doc_id", "size", dedup_key.alias("kind"))
        groups = candidates.groupBy("kind").agg(
            F.min("doc_id").alias("set_id"), F.count("*").alias("weight")
        )
        members, num_members = steps.measure(
            skew_aware_join(candidates, groups, ["kind"]).drop("kind"), "count(*)"
        )
        unique_sets = doc_tokens.join(
            broadcast_if_small(members.filter("doc_id = set_id"), 64 * num_members),
            "doc_id",
        )
        return members, steps.store(
            unique_sets.select("set_id", "size", "weight", "tokens")
        )


def _sort_tokens_by_document(repeats: DuplicateFingerprints) -> Columns:
    order = np.argsort(repeats.doc_id)
    return (
        repeats.doc_id[order],
        np.log2(repeats.holders).astype(np.uint8)[order],
        repeats.token[order],
    )


def _build_token_sets(
    doc_ids: np.ndarray, levels: np.ndarray, numbers: np.ndarray
) -> Columns:
    order = np.argsort(doc_ids, kind="stable")
    tokens = (levels << _LEVEL_SHIFT | numbers)[order]
    offsets = find_run_offsets(doc_ids[order])
    digests = []
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
        digests.append(xxhash.xxh3_128_digest(tokens[start:end]))
    return (
        doc_ids[order[offsets[:-1]]],
        np.diff(offsets),
        digests,
        to_list_array(offsets, tokens),
    )


def _is_similar(overlap, size, other_size, percent):
    return 100 * overlap >= percent * (size + other_size - overlap)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.log2(sizes).astype(np.int64)


def _compute_band_signatures(
    sizes: np.ndarray, sets: pa.ListArray, bands: np.ndarray, percent: int
):
    """Yield prefix signatures and their set indices. A set that shares no k-combination from a bucket has at most
    k - 1 of its tokens. The prefix is extended until such a set would be missing too many tokens to be similar.
    """
    tokens = sets.flatten().to_numpy()
    counts = sets.value_lengths().to_numpy()
    set_idx, _ = expand_group_indices(counts)
    num_buckets = (1 << bands)[set_idx] // 8
    arities = np.where(
        num_buckets > 0, 1 + np.digitize(tokens >> _LEVEL_SHIFT, _COMBINATION_LEVELS), 1
    )
    hashes = mix64(tokens)
    buckets = (hashes >> 1).view(np.int64) % np.maximum(num_buckets, 1) * 4 + arities

    frequent_idx = np.flatnonzero(arities > 1)
    frequent_idx = frequent_idx[
        np.lexsort((buckets[frequent_idx], set_idx[frequent_idx]))
    ]
    _, positions = expand_group_indices(
        np.diff(find_run_offsets(set_idx[frequent_idx], buckets[frequent_idx]))
    )
    adds_coverage = np.ones(len(tokens), bool)
    adds_coverage[frequent_idx] = positions >= arities[frequent_idx] - 1
    coverage = counts_to_offsets(adds_coverage)
    max_missing = counts - (sizes * percent + 99) // 100
    in_prefix = (
        coverage[:-1] - coverage[counts_to_offsets(counts)[set_idx]]
        <= max_missing[set_idx]
    )

    is_single = in_prefix & (arities == 1)
    yield hashes[is_single], set_idx[is_single]
    frequent_idx = frequent_idx[in_prefix[frequent_idx]]
    offsets = find_run_offsets(set_idx[frequent_idx], buckets[frequent_idx])
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    bucket_arities = arities[frequent_idx[offsets[:-1]]]
    for length, arity in set(zip(lengths.tolist(), bucket_arities.tolist())):
        if length >= arity:
            bucket_starts = starts[(lengths == length) & (bucket_arities == arity)]
            combo_idx = frequent_idx[
                bucket_starts[:, None, None]
                + np.array(list(combinations(range(length), arity)))
            ]
            yield hashes[combo_idx].sum(axis=2).ravel(), set_idx[
                combo_idx[:, :, 0]
            ].ravel()


def _find_shared_signatures(
    steps: StepStore, sets: DataFrame, percent: int
) -> DataFrame:
    """Build an inverted index of shared signatures. A signature's `anchor` is its set with the top `typical` score."""

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        set_ids = batch["set_id"].to_numpy()
        sizes = batch["size"].to_numpy()
        tokens = batch["tokens"]
        signatures, set_idx = compute_prefix_signatures(sizes, tokens, percent)
        unique_idx, _ = factorize(signatures + mix64(set_idx).view(np.int64))
        starts = counts_to_offsets(tokens.value_lengths().to_numpy())[:-1]
        level_sums = np.add.reduceat(
            tokens.flatten().to_numpy() >> _LEVEL_SHIFT, starts
        )
        # The small hash term breaks ties consistently across signatures.
        anchor_scores = level_sums / sizes + mix64(set_ids) * 2.0**-84
        return (
            signatures[unique_idx],
            set_ids[set_idx[unique_idx]],
            anchor_scores[set_idx[unique_idx]],
        )

    index = steps.store(
        map_batches(
            sets, compute_signatures, "signature long, set_id long, typical double"
        )
    )
    signature_stats = index.groupBy("signature").agg(
        F.max_by("set_id", "typical").alias("anchor"),
        F.max("typical").alias("typical"),
        F.count("*").alias("holders"),
    )
    return skew_aware_join(
        index.drop("typical"),
        signature_stats.filter("holders > 1").drop("holders"),
        ["signature"],
    )


def _assign_blocks(
    steps: StepStore, sets: DataFrame, index: DataFrame, core_percent: float
) -> DataFrame:
    """Assign each candidate set a size-bounded block (`cell`), a comparison `unit` and a count of known `links`.

    Sets close to an anchor form its core: a single unit that may span several blocks and needs no internal
    verification. Every other block is its own unit.
    """
    anchors = steps.lookup(
        index.groupBy("set_id").agg(F.max_by("anchor", "typical").alias("anchor"))
    )
    anchor_sets = sets.selectExpr(
        "set_id AS anchor", "size AS anchor_size", "tokens AS anchor_tokens"
    )
    overlaps = skew_aware_join(
        sets.join(anchors, "set_id"), anchor_sets, ["anchor"]
    ).withColumn(
        "common",
        F.expr(
            "IF(set_id = anchor, size, size(array_intersect(tokens, anchor_tokens)))"
        ),
    )
    is_core = _is_similar(
        F.col("common"), F.col("size"), F.col("anchor_size"), core_percent
    )
    cluster_members = steps.store(
        overlaps.select("set_id", "size", "weight", "anchor", is_core.alias("is_core"))
    )
    cluster_stats = cluster_members.groupBy("anchor", "is_core").agg(
        F.expr(
            f"ceil(sum(greatest(size / {TOKENS_PER_CELL}, 1 / {_SETS_PER_BLOCK}))) AS cells"
        ),
        F.sum("weight").alias("family_weight"),
    )
    return skew_aware_join(
        cluster_members, cluster_stats, ["anchor", "is_core"]
    ).selectExpr(
        "set_id",
        "is_core",
        "pmod(xxhash64(set_id), cells) AS cell",
        "struct(anchor, IF(is_core, -1, cell) AS part) AS unit",
        "IF(is_core, family_weight - weight, 0) AS links",
    )


def _build_block_pairs(
    steps: StepStore, sets: DataFrame, index: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the block pairs to verify as `left` and `right` arrays of sets. `right` is null for self-comparisons."""
    postings = steps.store(
        index.join(assignments, "set_id").select("signature", "unit").distinct()
    )
    matches = skew_aware_join(
        postings, postings.toDF("signature", "other"), ["signature"]
    ).filter("unit < other")
    unit_pairs = steps.store(matches.select("unit", "other").distinct())
    paired_units = unit_pairs.selectExpr("explode(array(unit, other)) AS unit")
    units_to_verify = paired_units.union(
        assignments.filter("NOT is_core").select("unit")
    ).distinct()
    blocks = steps.store(
        sets.join(
            steps.lookup(skew_aware_join(assignments, units_to_verify, ["unit"]), "96"),
            "set_id",
        )
        .groupBy("unit", "cell", "is_core")
        .agg(F.expr("collect_list(struct(set_id, size, weight, tokens)) AS sets"))
    )
    with_right = skew_aware_join(
        unit_pairs, blocks.selectExpr("unit AS other", "sets AS right"), ["other"]
    )
    cross_pairs = skew_aware_join(
        with_right, blocks.selectExpr("unit", "sets AS left").hint("merge"), ["unit"]
    )
    self_pairs = blocks.filter("NOT is_core AND size(sets) > 1").repartition(
        get_parallelism(sets.sparkSession), "unit"
    )
    return cross_pairs.select("left", "right").union(
        self_pairs.selectExpr("sets", "NULL")
    )


class _SetBlock:
    """The token sets on one side of a block pair."""

    def __init__(self, sets: pa.StructArray):
        ids, sizes, weights, tokens = sets.flatten()
        self.ids = ids.to_numpy()
        self.sizes = sizes.to_numpy()
        self.weights = weights.to_numpy()
        self.tokens = tokens.flatten().to_numpy()
        self._owners, _ = expand_group_indices(tokens.value_lengths().to_numpy())

    def incidence(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return the binary set-by-token incidence matrix for a sorted `vocabulary`."""
        columns = np.minimum(
            np.searchsorted(vocabulary, self.tokens), len(vocabulary) - 1
        )
        in_vocabulary = vocabulary[columns] == self.tokens
        matrix = np.zeros((len(self.ids), len(vocabulary)), np.float32)
        matrix[self._owners[in_vocabulary], columns[in_vocabulary]] = 1
        return matrix


def _verify_block_pairs(block_pairs: DataFrame, percent: int) -> DataFrame:
    """Return each matched set's linked document count and smallest connected set id, per block pair."""

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        results = []
        for left_sets, right_sets in zip(batch["left"], batch["right"]):
            left = _SetBlock(left_sets.values)
            right = _SetBlock(right_sets.values) if right_sets.is_valid else left
            links = _links(left, right, percent)
            left_labels, right_labels = _propagate_min_labels(
                links, left.ids, right.ids
            )
            results.append((left.ids, left_labels, links @ right.weights))
            results.append(
                (right.ids, right_labels, left.weights @ links * (right is not left))
            )
        set_ids, labels, counts = map(np.concatenate, zip(*results))
        should_emit = (counts > 0) | (labels != set_ids)
        return set_ids[should_emit], labels[should_emit], counts[should_emit]

    return map_batches(
        block_pairs, verify_batch, "set_id long, linked_to long, links long"
    )


def _links(left: _SetBlock, right: _SetBlock, percent: int) -> np.ndarray:
    vocabulary = np.intersect1d(left.tokens, right.tokens)
    overlap = np.zeros((len(left.ids), len(right.ids)), np.int64)
    for start in range(0, len(vocabulary), _TOKENS_PER_PRODUCT):
        chunk = vocabulary[start : start + _TOKENS_PER_PRODUCT]
        overlap += (left.incidence(chunk) @ right.incidence(chunk).T).astype(np.int64)
    return _is_similar(overlap, left.sizes[:, None], right.sizes, percent) & (
        left.ids[:, None] != right.ids
    )


def _propagate_min_labels(
    links: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    while True:
        new_left = np.minimum(left, np.where(links, right, left[:, None]).min(axis=1))
        new_right = np.minimum(
            right, np.where(links, new_left[:, None], right).min(axis=0)
        )
        if (new_right == right).all():
            return new_left, right
        left, right = new_left, new_right
