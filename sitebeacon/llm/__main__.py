"""CLI entry point for the training-data operators: `python -m sitebeacon.llm --help`."""

from sitebeacon.cli import main
from sitebeacon.llm import queries

JOBS = (
    queries.page_main_texts,
    queries.document_languages,
    queries.document_toxicity,
    queries.benchmark_contamination,
    queries.exact_copy_groups,
    queries.near_duplicate_components,
    queries.repeated_substring_removal,
    queries.repeated_line_removal,
    queries.sentence_piece_ids,
    queries.token_record_checksums,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
