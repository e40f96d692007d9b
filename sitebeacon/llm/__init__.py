"""Text preprocessing for language-model training: extraction, filtering, deduplication and tokenization.

Each operator takes and returns DataFrames. `queries` applies them to the tables in a source directory.
"""
