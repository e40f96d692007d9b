import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitebeacon.llm.queries import repeated_substring_removal
from sitebeacon.llm.substring_dedup import remove_repeated_substrings
from sitebeacon.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    apply_random_edits,
    assign_random_ids,
    random_words,
)
from tests.support import assert_matches_statement


def brute_force(texts: dict[int, str], width: int = 13) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = text.encode().split()
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        deduplicated = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result[doc_id] = len(words), len(removed_positions), deduplicated.decode()
        seen.update(windows)
    return result


@pytest.fixture(scope="module")
def borrowing_texts() -> dict[int, str]:
    rng = random.Random(8)
    passages = [random_words(rng, length) for length in (12, 13, 14, 60, 300)] + [
        ["ha"] * 200,
        ["a", "b"] * 9,
    ]
    texts = []
    for _ in range(150):
        parts = [
            apply_random_edits(rng, rng.choice(passages), rng.randrange(2))
            for _ in range(rng.randrange(3))
        ]
        parts += [
            random_words(rng, rng.randrange(150)),
            random_words(rng, 40, vocabulary=2),
        ]
        rng.shuffle(parts)
        texts.append(
            "".join(
                word + rng.choice([" ", " ", "\n", " \t"])
                for part in parts
                for word in part
            )
        )
    return assign_random_ids(rng, texts)


def test_shared_passages_and_edge_cases_match_brute_force(spark, borrowing_texts):
    result_df = remove_repeated_substrings(
        documents(spark, [*borrowing_texts.items(), *EDGE_CASE_ROWS])
    )
    assert collect_by_id(result_df) == brute_force(
        borrowing_texts | EDGE_CASE_DOCUMENTS
    )


def test_small_replicated_or_broadcast_shards_do_not_affect_results(
    spark, borrowing_texts, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("sitebeacon.llm.fingerprints.PREVIEW_RATE", 4)
    for name, value in {
        "WINDOWS_PER_PIECE": 5,
        "PIECES_PER_SHARD": 20,
        "BORROWERS_PER_TASK": 15,
    }.items():
        monkeypatch.setattr(f"sitebeacon.llm.substring_dedup.{name}", value)
    result_df = remove_repeated_substrings(
        documents(spark, borrowing_texts.items()), min_words=10, broadcast_shards=2
    )
    assert collect_by_id(result_df) == brute_force(borrowing_texts, width=10)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_sample_documents_match_reference_sql(spark, tiny_tables):
    assert_matches_statement(
        repeated_substring_removal(spark, tiny_tables),
        "repeated_substring_removal",
        tiny_tables,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=14), max_size=5),
    st.text("abcd", max_size=20),
    st.integers(0, 5),
)
def test_matching_statistics_use_only_earlier_documents(passages, text, doc_id):
    def get_longest_match_length(end):
        match_starts = (
            start
            for start in range(end)
            if any(text[start:end] in passage for passage in passages[:doc_id])
        )
        return end - next(match_starts, end)

    statistics = SuffixAutomaton(enumerate(passages)).matching_statistics(text, doc_id)
    assert statistics == [
        get_longest_match_length(end) for end in range(1, len(text) + 1)
    ]
