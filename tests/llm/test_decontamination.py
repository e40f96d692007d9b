"""The benchmark questions in this file are synthetic test data."""

import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitebeacon.llm.decontamination import find_leaks, flag_contaminated
from sitebeacon.llm.queries import benchmark_contamination
from sitebeacon.llm.question_templates import canonicalise
from sitebeacon.llm.words import tokenize_letters
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
)
from tests.support import collect_sorted

QUESTION_TEMPLATE = "{0} has {1} {2} of flour and gives {3} {2} of it to {4}. How many {5} does {6} have left?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", 12, "kg", 5, "Anna", "kg", "Tom")
BENCHMARK_ITEMS = list(
    enumerate(
        [
            ORIGINAL_QUESTION,
            "What is the boiling point of pure water?",
            "Why not?",
            None,
            "1 a 2 b 3 4 5",
        ],
        1,
    )
)
CASES = {
    100: (f"Homework follows. {ORIGINAL_QUESTION} Good luck.", 1),
    101: (ORIGINAL_QUESTION.upper().replace(" ", "!\n"), 1),
    102: (ORIGINAL_QUESTION.lower(), 1),
    103: (
        QUESTION_TEMPLATE.format(
            "Mary Jane", "1,250.5", "pounds", "twenty-two", "Émile", "lbs", "Mary Jane"
        ),
        1,
    ),
    104: (
        "Ravi met Lena. "
        + QUESTION_TEMPLATE.format("Lena", 3, "cups", 3, "Ravi", "cups", "Lena"),
        1,
    ),
    105: (QUESTION_TEMPLATE.format("Lena", 9, "cups", 3, "Ravi", "cups", "Ravi"), None),
    106: (
        QUESTION_TEMPLATE.format("Lena", 9, "cups", 3, "Ravi", "miles", "Lena"),
        None,
    ),
    107: (QUESTION_TEMPLATE.format("Lena", 9, "cups", 3, "Lena", "cups", "Lena"), None),
    108: (
        "Tom has 12 kg of flour and bakes bread for Anna. How many loaves? Why not?",
        None,
    ),
    109: ("Quiz: what is the boiling point of pure water", 2),
    110: ("What is the boiling point", None),
    111: ("of pure water?", None),
    112: (f"{LONG_TEXT} {ORIGINAL_QUESTION}", 1),
    113: (
        QUESTION_TEMPLATE.format(
            "Mrs. Okafor", 8, "tons", 2, "Dr. O'Brien", "tons", "Mrs. Okafor"
        ),
        1,
    ),
}
EXPECTED = {
    doc_id: (item_id is not None, item_id) for doc_id, (_, item_id) in CASES.items()
}


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items, "item_id bigint, text string")


def cases(spark, extra_rows=()):
    return documents(
        spark, [*((doc_id, text) for doc_id, (text, _) in CASES.items()), *extra_rows]
    )


def compute_template_hashes(*texts: str) -> list[int]:
    return canonicalise(tokenize_letters(texts, numbers=True)).hashes.tolist()


@pytest.mark.parametrize(
    "text, other, alike",
    [
        ("on the 3rd day", "on the 21st day", True),
        ("a 5 hour trip", "an 8 mile trip", True),
        ("ask Tom why", "ask Prof. D’Souza why", True),
        ("ask Tom why", "ask Tom. Anna why", False),
        ("turn at 3", "turn at 3 st", False),
    ],
)
def test_templates_match_when_only_slot_values_differ(text, other, alike):
    assert (compute_template_hashes(text) == compute_template_hashes(other)) is alike


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*" .-'O3", "Tom", "Dr", "rd", "ten"]), max_size=4
        ).map("".join),
        max_size=4,
    )
)
def test_template_is_independent_of_other_texts_in_batch(texts):
    assert compute_template_hashes(*texts) == [
        token for text in texts for token in compute_template_hashes(text)
    ]


def test_flags_consistent_rewrites_but_not_edge_case_rows(spark):
    flagged = collect_by_id(
        flag_contaminated(
            cases(spark, EDGE_CASE_ROWS), benchmark(spark, BENCHMARK_ITEMS * 2)
        )
    )
    assert flagged == EXPECTED | dict.fromkeys(EDGE_CASE_DOCUMENTS, (False, None))


def test_saturated_filter_does_not_affect_results(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr("sitebeacon.llm.decontamination.MAX_FILTER_CELLS", 1)
    assert collect_by_id(flag_contaminated(cases(spark), benchmark(spark))) == EXPECTED


def test_items_sharing_a_template_yield_one_leak_with_offsets(spark):
    items = [
        (
            item_id,
            QUESTION_TEMPLATE.format("Tom", item_id, "kg", 5, "Anna", "kg", "Tom"),
        )
        for item_id in range(10, 400)
    ]
    text = CASES[104][0]
    leaks_df = find_leaks(documents(spark, [(1, text)]), benchmark(spark, items))
    assert collect_sorted(leaks_df) == [
        (1, 10, text.index("Lena has"), len(text) - 1, False, True)
    ]


def test_items_with_few_but_long_words_match_verbatim(spark):
    items = [
        "在标准大气压下，纯水的沸点是多少摄氏度？",
        "日本で一番高い山の名前は何ですか。",
        "น้ำบริสุทธิ์เดือดที่อุณหภูมิกี่องศาเซลเซียส",
        "中国的首都是哪里？",
        " Contrast photosynthesis with respiration. ",
    ]
    test_cases = [
        (text, item_id)
        for item_id, item in enumerate(items)
        for text in (item, f"请问{item.strip('？。')}答案")
    ]
    clean_texts = [
        "为什么？",
        "ขอบคุณครับ",
        "在标准大气压下，纯水的沸点是多少华氏度？",
        "Contrast photosynthesis with rust",
    ]
    test_cases += [(text, None) for text in clean_texts]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(test_cases)]
    )
    flagged_df = flag_contaminated(
        docs_df, benchmark(spark, list(enumerate(items + clean_texts[:2])))
    )
    assert collect_by_id(flagged_df) == {
        doc_id: (item_id is not None, item_id)
        for doc_id, (_, item_id) in enumerate(test_cases)
    }


def test_number_list_matches_any_other_number_list(spark):
    items = [
        (1, "Find the median of 12, 15, 18, 21, 24, 27, 30"),
        (2, "Compute 1, 2, 3, 4, 5, 6"),
    ]
    items += [(3, "What is the square root of 81")]
    test_cases = [
        ("Find the median of 3, 5, 8, 13, 21, 34, 55.", 1),
        ("Now find the median of 1.5, -2, 1,000 and explain.", 1),
        ("Find the median of 5", None),
        (", 6 numbers", None),
        ("Compute 7, 8", None),
        ("What is the square root of 49, 64 or 100?", 3),
    ]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(test_cases)]
    )
    flagged_df = flag_contaminated(docs_df, benchmark(spark, items))
    assert collect_by_id(flagged_df) == {
        doc_id: (item_id is not None, item_id)
        for doc_id, (_, item_id) in enumerate(test_cases)
    }


def test_flags_document_matching_item_with_null_id(spark):
    flagged_df = flag_contaminated(
        documents(spark, [(1, ORIGINAL_QUESTION)]),
        benchmark(spark, [(None, ORIGINAL_QUESTION)]),
    )
    assert collect_by_id(flagged_df) == {1: (True, None)}


def test_empty_tables(spark):
    assert flag_contaminated(documents(spark, []), benchmark(spark)).count() == 0
    assert collect_by_id(
        flag_contaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark, [])
        )
    ) == {1: (False, None)}


def test_flags_exactly_the_sample_documents_containing_an_item(spark, small_tables):
    def read_normalized(table):
        rows = pq.read_table(f"{small_tables}/{table}.parquet").to_pylist()
        return [
            (row.get("doc_id"), " ".join(re.findall(r"\w+", row["text"].lower())))
            for row in rows
        ]

    items = [text for _, text in read_normalized("benchmark")]
    expected = [
        (doc_id,)
        for doc_id, text in read_normalized("documents")
        if any(item in text for item in items)
    ]
    assert expected
    assert collect_sorted(
        benchmark_contamination(spark, small_tables).filter("contaminated"), "doc_id"
    ) == sorted(expected)
