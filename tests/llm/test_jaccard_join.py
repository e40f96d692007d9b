import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sitebeacon.llm.jaccard_join import jaccard_join, compute_prefix_signatures
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    apply_random_edits,
    assign_random_ids,
    random_words,
)


def brute_force(texts: dict[int, str]) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in texts}
    link_counts = Counter()
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            link_counts.update((left_id, right_id))
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in texts
    }


@pytest.fixture(scope="module")
def families() -> dict[int, str]:
    """Build a corpus of near-duplicate test cases.

    Includes tight and loose clusters, a chain of overlapping texts, texts that share only one
    passage, and pairs on either side of the 80% Jaccard threshold.
    """
    rng, texts = random.Random(3), []
    for length, cluster_size, max_edits in [
        (3, 4, 1),
        (12, 9, 1),
        (60, 150, 2),
        (150, 60, 4),
        (400, 40, 3),
        (1200, 6, 30),
    ]:
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits), vocabulary=4)
            for _ in range(cluster_size)
        ]
    chain_words = random_words(rng, 400)
    passage = random_words(rng, 40)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts += [passage + random_words(rng, i % 25) for i in range(60)]
    for prefix_length in (84, 83):
        words = random_words(rng, 104)
        texts += [words, [word.upper() for word in words[:prefix_length]]]
    return assign_random_ids(rng, [" ".join(text_words) for text_words in texts])


def test_clusters_and_edge_cases_match_brute_force(spark, families):
    result_df = jaccard_join(documents(spark, [*families.items(), *EDGE_CASE_ROWS]))
    assert collect_by_id(result_df) == brute_force(families | EDGE_CASE_DOCUMENTS)


@pytest.mark.parametrize("count_links", [True, False])
def test_frequent_shingles_and_split_clusters_do_not_affect_results(
    spark, families, no_broadcasts, monkeypatch, count_links
):
    monkeypatch.setattr("sitebeacon.llm.fingerprints.PREVIEW_RATE", 8)
    monkeypatch.setattr("sitebeacon.llm.fingerprints.FINGERPRINTS_PER_BUCKET", 3000)
    monkeypatch.setattr("sitebeacon.llm.jaccard_join.TOKENS_PER_CELL", 900)
    expected = {
        doc_id: row if count_links else row[:2]
        for doc_id, row in brute_force(families).items()
    }
    assert (
        collect_by_id(
            jaccard_join(documents(spark, families.items()), count_links=count_links)
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_sets_at_similarity_threshold_always_share_a_signature(percent):
    rng = random.Random(percent)
    sizes = []
    token_sets = []
    for _ in range(1500):
        union_size = rng.choice([rng.randint(1, 40), rng.randint(40, 600)])
        levels = rng.choice([[1, 5, 9], [5], [9], [5, 9]])
        tokens = [
            rng.choice(levels) << 56 | token_id
            for token_id in rng.sample(range(10**6), union_size)
        ]
        if rng.random() < 0.5:
            tokens.sort(reverse=True)
        overlap = -(-union_size * percent // 100)
        split = rng.choice([overlap, rng.randint(overlap, union_size)])
        for exclusive_tokens in (tokens[overlap:split], tokens[split:]):
            sizes.append(overlap + len(exclusive_tokens))
            token_sets.append(
                sorted(
                    tokens[:overlap]
                    + exclusive_tokens[
                        : rng.choice(
                            [len(exclusive_tokens), len(exclusive_tokens) // 2]
                        )
                    ]
                )
            )
    signatures_by_set = defaultdict(set)
    for signature, set_index in zip(
        *compute_prefix_signatures(np.array(sizes), pa.array(token_sets), percent)
    ):
        signatures_by_set[set_index].add(signature)
    assert all(
        signatures_by_set[i] & signatures_by_set[i + 1]
        for i in range(0, len(token_sets), 2)
    )


def test_single_shared_frequent_token_yields_no_candidate_pair():
    frequent_tokens = [9 << 56 | token_id for token_id in range(200)]
    token_sets = pa.array(
        [frequent_tokens[:100], frequent_tokens[:1] + frequent_tokens[101:]]
    )
    signatures, set_indices = compute_prefix_signatures(
        np.array([100, 100]), token_sets, 80
    )
    assert not set(signatures[set_indices == 0]) & set(signatures[set_indices == 1])
