"""Detect benchmark questions in a corpus, including copies with changed numbers, names or units.

Documents and benchmark items are converted to templates, and their windows are joined on hash. Windows that align an
item with the same document position are then validated together: a value that recurs in the item must always map to
the same value, and distinct names must map to distinct names. Two more representations are joined as well: the plain
words, because changing the letter case hides which words are names, and a second template that collapses each list of
numbers into one slot, because a copy may have a longer or shorter list.

A size-bounded Bloom filter prunes nearly all corpus windows before the join. A very large benchmark raises its false
positive rate but does not change the result.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebeacon.llm.arrays import (
    SpanHasher,
    counts_to_offsets,
    expand_group_indices,
    to_list_array,
)
from sitebeacon.llm.corpus import select_unique_texts, sanitise_text, exclude_documents
from sitebeacon.llm.question_templates import (
    FIXED,
    LIST,
    NAME,
    Template,
    canonicalise,
    collapse_number_lists,
)
from sitebeacon.llm.steps import StepStore
from sitebeacon.llm.tasks import Columns, map_partitions
from sitebeacon.llm.words import (
    LETTER_BATCH_BYTES,
    LetterWords,
    Words,
    count_letters,
    tokenize_letters,
    split_unspaced,
)
from sitebeacon.operators.skew import skew_aware_join

MAX_FILTER_CELLS = 2**21

_PLAIN, _SLOTS, _LISTS = range(3)
_MIN_FIXED_SHARE = 0.4
_FILTER_BIT_SHIFTS = (40, 46, 52, 58)
_WINDOW_SCHEMA = (
    "id long, reading int, key long, place long, start long, end long,"
    " slots array<struct<origin: long, is_name: boolean>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_item_words: int = 6,
    min_item_letters: int = 24,
) -> DataFrame:
    """Find every span where a document shares `window` consecutive words or placeholders with a benchmark item.

    `benchmark` has the columns `item_id` and `text`. Returns `doc_id`, `item_id`, the matching code point range
    [`start`, `end`), `verbatim` (the words themselves match) and `consistent` (the slots are filled consistently).
    Case and punctuation are ignored. A window shared by several items is attributed to the smallest `item_id`.

    An item shorter than a window must match in full. An item with fewer than `min_item_words` only matches verbatim,
    and only if it has at least `min_item_letters` (an ideograph counts as three). Shorter items are indistinguishable
    from ordinary prose and never match. Neither do templates that are mostly placeholders, where a list of numbers
    counts as one. Items without an id are reported with a null `item_id`. See `flag_contaminated` for document edge
    cases.
    """
    return _find_leaks(
        select_unique_texts(docs),
        _build_benchmark_windows(benchmark, window, min_item_words, min_item_letters),
        window,
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_item_words: int = 6,
    min_item_letters: int = 24,
) -> DataFrame:
    """Return each document's `doc_id`, whether it is `contaminated` by a consistent leak, and the smallest such `item_id`.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Rows with a null id are dropped,
    and the rest are deduplicated by id, keeping the lexicographically greatest text. Other columns are ignored.
    Empty input produces empty output.
    """
    texts = select_unique_texts(docs)
    item_windows = _build_benchmark_windows(
        benchmark, window, min_item_words, min_item_letters
    )
    leaks = _find_leaks(texts, item_windows, window).filter("consistent")
    contaminated = leaks.groupBy("doc_id").agg(
        F.lit(True).alias("found"), F.min("item_id").alias("item_id")
    )
    flagged = texts.select("doc_id").join(contaminated, "doc_id", "left")
    return flagged.selectExpr("doc_id", "found IS NOT NULL AS contaminated", "item_id")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents that `flag_contaminated` would flag, preserving all columns."""
    return exclude_documents(
        docs, find_leaks(docs, benchmark, **options).filter("consistent")
    )


def _find_leaks(texts: DataFrame, item_windows: DataFrame, window: int) -> DataFrame:
    item_windows, num_windows = StepStore().measure(item_windows, "count(*)")
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _WindowFilter.of(item_windows, num_windows, window)
    )

    def extract_candidate_windows(batches):
        for batch in batches:
            for representation, words in enumerate(
                _build_representations(_tokenize_batch(batch))
            ):
                for candidates in bloom_filter.value.find(representation, words):
                    yield _build_window_rows(
                        batch["doc_id"], representation, words, *candidates
                    )

    doc_windows = map_partitions(
        texts, extract_candidate_windows, _WINDOW_SCHEMA, LETTER_BATCH_BYTES
    )
    return _check_slot_consistency(
        skew_aware_join(doc_windows, item_windows.drop("opening"), ["reading", "key"])
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, min_item_words: int, min_item_letters: int
) -> DataFrame:
    """Build deduplicated benchmark windows, so thousands of items sharing a template match a document only once."""
    # Collapsing a list can shrink an item to two words. It still needs as many fixed words as the shortest valid item.
    min_width = min(min_item_words, window)

    def get_spans(words: Words, is_eligible: np.ndarray) -> np.ndarray:
        _, text_indices, positions = words.windows(window, short_texts=True)
        starts = words.bounds[text_indices] + positions
        return np.stack(
            [starts, starts + np.minimum(words.counts, window)[text_indices]]
        )[:, is_eligible[text_indices]]

    def get_plain_spans(
        words: LetterWords, plain: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = get_spans(
            words,
            (words.counts >= min_item_words)
            | (count_letters(words) >= min_item_letters),
        )
        return np.searchsorted(plain.starts, words.starts[starts]), np.searchsorted(
            plain.starts, words.ends[ends - 1]
        )

    def get_template_spans(
        representation: int, template: Template, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = get_spans(template, is_eligible)
        cum_fixed, cum_lists = (
            counts_to_offsets(template.slot_kinds == kind) for kind in (FIXED, LIST)
        )
        is_distinctive = cum_fixed[ends] - cum_fixed[
            starts
        ] >= _MIN_FIXED_SHARE * np.maximum(ends - starts, min_width)
        if representation == _LISTS:
            is_distinctive &= cum_lists[ends] > cum_lists[starts]
        return starts[is_distinctive], ends[is_distinctive]

    def extract_windows(batches):
        for batch in batches:
            words = _tokenize_batch(batch)
            representations = _build_representations(words)
            has_min_words = representations[_SLOTS].counts >= min_item_words
            for representation, tokens in enumerate(representations):
                starts, ends = (
                    get_plain_spans(words, tokens)
                    if representation == _PLAIN
                    else get_template_spans(representation, tokens, has_min_words)
                )
                hasher = SpanHasher(tokens.hashes)
                widths = ends - starts
                columns = _build_window_rows(
                    batch["item_id"],
                    representation,
                    tokens,
                    hasher(starts, ends),
                    starts,
                    widths,
                )
                yield *columns, widths, hasher(
                    starts, starts + np.minimum(widths, window)
                ).view(np.int64)

    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), sanitise_text("text")
    )
    return (
        map_partitions(
            items, extract_windows, f"{_WINDOW_SCHEMA}, width int, opening long"
        )
        .groupBy(
            "reading", "key", "width", "opening", F.col("slots").alias("item_slots")
        )
        .agg(F.expr("min(struct(id AS item_id, place AS item_place)) AS holder"))
        .select("reading", "key", "width", "opening", "item_slots", "holder.*")
    )


def _check_slot_consistency(matches: DataFrame) -> DataFrame:
    """Group window matches by alignment and check that their slot bindings are consistent.

    Each value is identified by the position of its first occurrence. An alignment has at most one binding per word
    of its item.
    """
    bindings = """zip_with(item_slots, slots, (asked, given) -> struct(
        item_place + asked.origin AS variable, place + given.origin AS value, asked.is_name AS is_name))"""
    return (
        matches.selectExpr(
            "*", "place - item_place AS shift", f"explode_outer({bindings}) AS binding"
        )
        .groupBy("id", "item_id", "reading", "shift")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_set("binding").alias("bindings"),
        )
        .withColumn("names", F.expr("filter(bindings, binding -> binding.is_name)"))
        .selectExpr(
            "id AS doc_id",
            "item_id",
            "start",
            "end",
            f"reading = {_PLAIN} AS verbatim",
            "size(array_distinct(bindings.variable)) = size(bindings)"
            " AND size(array_distinct(names.value)) = size(names) AS consistent",
        )
    )


def _tokenize_batch(batch: pa.RecordBatch) -> LetterWords:
    return tokenize_letters(batch["text"].to_pylist(), numbers=True)


def _build_representations(words: LetterWords) -> tuple[Words, Template, Template]:
    """Build the plain words and both templates. In scripts without spaces, a verbatim copy may start anywhere."""
    template = canonicalise(words)
    return split_unspaced(words), template, collapse_number_lists(template)


def _get_slot_kinds(words: Words) -> np.ndarray:
    return (
        words.slot_kinds
        if isinstance(words, Template)
        else np.full(len(words.starts), FIXED, np.uint8)
    )


def _build_window_rows(
    ids: pa.Array,
    representation: int,
    words: Words,
    keys: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray,
) -> Columns:
    """Build rows for the windows beginning at word indices `starts`. Slot origins are relative to the window start."""
    text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    positions = starts - words.bounds[text_indices]
    offsets = words.text_bounds[text_indices]
    kinds = _get_slot_kinds(words)
    window_indices, word_offsets = expand_group_indices(widths)
    is_slot = kinds[starts[window_indices] + word_offsets] != FIXED
    window_indices, slots = (
        window_indices[is_slot],
        (starts[window_indices] + word_offsets)[is_slot],
    )
    origins = words.origins[slots] - positions[window_indices] if len(slots) else slots
    slot_structs = pa.StructArray.from_arrays(
        [origins, kinds[slots] == NAME], names=["origin", "is_name"]
    )
    return (
        ids.take(text_indices),
        np.full(len(keys), representation, np.int32),
        keys.view(np.int64),
        positions,
        words.starts[starts] - offsets,
        words.ends[starts + widths - 1] - offsets,
        to_list_array(
            counts_to_offsets(is_slot)[counts_to_offsets(widths)], slot_structs
        ),
    )


@dataclass(frozen=True)
class _WindowFilter:
    """A blocked Bloom filter (one cell per key) of benchmark windows, plus their widths per representation.

    Character-level windows have many different widths. The filter also stores their prefixes of `opening` characters,
    so a single pass over a text finds every candidate start position.
    """

    cells: np.ndarray
    widths: Mapping[int, Sequence[int]]
    opening: int

    @classmethod
    def of(
        cls, item_windows: DataFrame, num_windows: int, prefix_length: int
    ) -> "_WindowFilter":
        cells = np.zeros(
            min(1 << (16 * num_windows).bit_length(), MAX_FILTER_CELLS), np.int64
        )
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _FILTER_BIT_SHIFTS
        )
        keys = item_windows.selectExpr("explode(array(key, opening)) AS key")
        cell_masks = (
            keys.groupBy(F.expr(f"key & {len(cells) - 1}"))
            .agg(F.expr(f"bit_or({bitmask})"))
            .toArrow()
        )
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(
            cells.view(np.uint64),
            dict(item_windows.groupBy("reading").agg(F.collect_set("width")).collect()),
            prefix_length,
        )

    def find(
        self, representation: int, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the keys, start indices and widths of the windows that pass the filter, one width at a time."""
        if representation not in self.widths:
            return
        hasher = SpanHasher(words.hashes)
        candidate_starts = np.arange(len(words.starts))
        widths = set(self.widths[representation])
        for width in sorted(widths | {min(max(widths), self.opening)}):
            starts = candidate_starts[
                : np.searchsorted(
                    candidate_starts, len(words.starts) - width, side="right"
                )
            ]
            keys = hasher(starts, starts + width)
            hits = self._passing(keys)
            text_ends = words.bounds[
                np.searchsorted(words.bounds, starts[hits], side="right")
            ]
            hits = hits[starts[hits] + width <= text_ends]
            if width == self.opening:
                candidate_starts = starts[hits]
            if width in widths and len(hits):
                yield keys[hits], starts[hits], np.full(len(hits), width)

    def _passing(self, keys: np.ndarray) -> np.ndarray:
        cells = self.cells.take(keys.view(np.int64) & (len(self.cells) - 1))
        hits = np.flatnonzero(cells)
        for shift in _FILTER_BIT_SHIFTS:
            hits = hits[cells[hits] >> (keys[hits] >> shift & 63) & 1 == 1]
        return hits
