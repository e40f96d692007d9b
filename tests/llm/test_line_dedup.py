import random
import re
from collections import defaultdict
from os.path import commonprefix

from sitebeacon.llm.line_dedup import remove_repeated_lines, find_repeated_line_runs
from sitebeacon.llm.queries import repeated_line_removal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    apply_random_edits,
    assign_random_ids,
    random_words,
)
from tests.support import collect_sorted


def brute_force_runs(texts: dict[int, str]) -> list[tuple]:
    seen_suffixes, runs = defaultdict(list), []
    for doc_id, text in sorted(texts.items()):
        lines, last_run_end = text.split("\n"), 0
        for start, line in enumerate(lines):
            length = max(
                (
                    len(commonprefix([lines[start:], suffix]))
                    for suffix in seen_suffixes[line]
                ),
                default=0,
            )
            if line and length and start + length > last_run_end:
                runs.append((doc_id, start, length))
                last_run_end = start + length
            seen_suffixes[line].append(lines[start:])
    return runs


def test_maximal_runs_match_brute_force_across_small_blocks(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("sitebeacon.llm.suffix_array.SUFFIXES_PER_BLOCK", 16)
    rng = random.Random(10)
    original = random_words(rng, 30, vocabulary=40)
    texts = [
        apply_random_edits(rng, original, rng.randrange(4), rng.choice([3, 5000]))
        for _ in range(20)
    ]
    texts += [random_words(rng, rng.randrange(25), vocabulary=3) for _ in range(40)] + [
        ["again"] * 19
    ]
    corpus = assign_random_ids(rng, ["\n".join(lines) for lines in texts])
    assert collect_sorted(
        find_repeated_line_runs(documents(spark, corpus.items()))
    ) == brute_force_runs(corpus)


def test_removes_later_duplicates_and_handles_edge_cases(spark):
    notice = "All rights are reserved by the author."
    rows = [
        (10, f"First article\n{notice}\nOK\n}}"),
        (11, f"\n\nSecond article\n\n  {notice}\r\n\nOK\nThe end\n"),
        (12, "Short repeats stay\n}\nwhere they stand\nOK"),
        (13, "A chorus that is sung three times\n" * 3),
    ]
    unchanged = {
        doc_id: (len(re.findall(r"(?a)\S.*", text)), 0, text)
        for doc_id, text in EDGE_CASE_DOCUMENTS.items()
    }
    assert collect_by_id(
        remove_repeated_lines(documents(spark, rows + EDGE_CASE_ROWS))
    ) == unchanged | {
        4: (1, 1, ""),
        10: (4, 0, rows[0][1]),
        11: (4, 2, "\n\nSecond article\n\nThe end\n"),
        12: (4, 0, rows[2][1]),
        13: (3, 2, "A chorus that is sung three times"),
    }


def test_table_query_removes_even_short_duplicate_lines(spark, tmp_path):
    rows = [
        (1, "First\nRead more\nOne\n}"),
        (2, "Second\nRead more\nTwo\n}\nThree\nTwo"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    cleaned_df = repeated_line_removal(spark, str(tmp_path))
    assert collect_by_id(cleaned_df) == {
        1: (4, 0, rows[0][1]),
        2: (6, 3, "Second\nTwo\nThree"),
    }


def test_keeps_runs_shorter_than_min_lines(spark):
    docs_df = documents(spark, [(1, "a\nb\nc"), (2, "a\nx\nb\nc")])
    assert collect_by_id(remove_repeated_lines(docs_df, min_lines=2, min_chars=0)) == {
        1: (3, 0, "a\nb\nc"),
        2: (4, 2, "a\nx"),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
