"""Detect and remove benchmark contamination in training text.

Every window of consecutive words (n-gram) in a benchmark item is added to a broadcast hash index. Tasks hash
the windows of their documents, look them up and verify each hit word by word, so the corpus is
never shuffled and hash collisions cannot cause false positives.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fundlake.functions.arrays import total
from fundlake.llm.columns import let, map_texts, make_temp_column_name, expand_struct
from fundlake.llm.words import (
    HASH_STEP,
    NON_ALPHANUMERIC_BYTES,
    Words,
    expand_ranges,
    split_words,
)
from fundlake.storage import materialize

WINDOW_WORDS = 10

# Maximum size of the benchmark text per broadcast. The resulting index is about eight times larger.
BROADCAST_BYTES = 16 << 20

_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_FINDINGS_SCHEMA = (
    f"struct<n_words: long, spans: {_SPANS_SCHEMA}, items: array<string>>"
)

# A bitmap with about this many slots per window filters out most misses before the binary search.
_SLOTS_PER_WINDOW = 16


class _WindowIndex(NamedTuple):
    """Index of benchmark item windows, sorted by hash. Distinct windows in the index never share a hash."""

    vocabulary: pa.Array
    word_hashes: (
        np.ndarray
    )  # by vocabulary index; the last entry is for out-of-vocabulary words
    codes: np.ndarray  # dictionary-encoded words of all items
    hashes: np.ndarray
    starts: np.ndarray  # each window's offset into codes
    lengths: np.ndarray
    items: np.ndarray  # each window's index into item_ids
    item_ids: list[str | None]
    occupied: np.ndarray  # prefilter bitmap, indexed by the low bits of a hash
    window_sizes: set[int]


def _hash_windows(
    hashes: np.ndarray, sizes: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size with the rolling hashes of all windows of that size, indexed by start word."""
    rolling_hashes = hashes
    for size in range(1, max(sizes, default=0) + 1):
        if size > 1:
            rolling_hashes = rolling_hashes[:-1] * HASH_STEP + hashes[size - 1 :]
        if size in sizes:
            yield size, rolling_hashes


def _word_ranges_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    lengths: np.ndarray,
):
    """For each pair of start offsets, return whether ``left`` and ``right`` are equal over the given length."""
    is_equal = np.ones(len(lengths), bool)
    for offset in range(lengths.max(initial=0)):
        offsets = np.minimum(offset, lengths - 1)
        is_equal &= left[left_starts + offsets] == right[right_starts + offsets]
    return is_equal


def _build_window_index(items: list[Row], window: int) -> _WindowIndex:
    words = split_words(
        pa.array([item.text for item in items], pa.large_string()),
        NON_ALPHANUMERIC_BYTES,
    )
    n_words = np.diff(words.bounds)
    n_windows = np.maximum(n_words - window + 1, n_words > 0)
    starts = expand_ranges(words.bounds[:-1], n_windows).astype(np.int32)
    item_indices = np.repeat(np.arange(len(items), dtype=np.int32), n_windows)
    lengths = np.minimum(n_words, window).astype(np.int32)[item_indices]
    sizes = set(np.unique(lengths).tolist())
    for seed in count():
        word_hashes = np.random.default_rng(seed).integers(
            2**64, size=len(words.vocabulary) + 1, dtype=np.uint64
        )
        hashes = np.zeros(len(starts), np.uint64)
        for size, rolling_hashes in _hash_windows(word_hashes[words.codes], sizes):
            hashes[lengths == size] = rolling_hashes[starts[lengths == size]]
        order = np.argsort(hashes)
        duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
        left = order[duplicates]
        right = order[duplicates + 1]
        if np.array_equal(lengths[left], lengths[right]):
            if _word_ranges_equal(
                words.codes, starts[left], words.codes, starts[right], lengths[left]
            ).all():
                break
    bitmap = np.zeros(1 << (len(hashes) * _SLOTS_PER_WINDOW // 2).bit_length(), bool)
    bitmap[hashes & np.uint64(len(bitmap) - 1)] = True
    windows = hashes[order], starts[order], lengths[order], item_indices[order]
    item_ids = [item.item_id for item in items]
    return _WindowIndex(
        words.vocabulary, word_hashes, words.codes, *windows, item_ids, bitmap, sizes
    )


def _find_verified_hits(words: Words, index: _WindowIndex) -> np.ndarray:
    """Return a two-row array of hits: their start word positions, ascending, and the matching window ids."""
    code_mapping = (
        pc.index_in(words.vocabulary, index.vocabulary)
        .fill_null(len(index.vocabulary))
        .to_numpy()
    )
    codes = code_mapping[words.codes]
    hits = [np.zeros((2, 0), np.int64)]
    for size, rolling_hashes in _hash_windows(
        index.word_hashes[codes], index.window_sizes
    ):
        starts = np.flatnonzero(
            index.occupied[rolling_hashes.view(np.int64) & (len(index.occupied) - 1)]
        )
        window_ids = np.searchsorted(index.hashes[:-1], rolling_hashes[starts])
        is_candidate = (index.hashes[window_ids] == rolling_hashes[starts]) & (
            index.lengths[window_ids] == size
        )
        starts = starts[is_candidate]
        window_ids = window_ids[is_candidate]
        is_match = _word_ranges_equal(
            codes,
            starts,
            index.codes,
            index.starts[window_ids],
            index.lengths[window_ids],
        )
        is_match &= words.texts_of(starts) == words.texts_of(starts + size - 1)
        hits.append(np.stack([starts[is_match], window_ids[is_match]]))
    all_hits = np.concatenate(hits, axis=1)
    return all_hits[:, np.argsort(all_hits[0])]


def _summarise_hits(
    words: Words,
    text_idx: int,
    starts: np.ndarray,
    window_ids: np.ndarray,
    index: _WindowIndex,
) -> tuple[list, list]:
    """Merge one text's hits into spans and return them with the matching item ids."""
    max_ends = np.maximum.accumulate(starts + index.lengths[window_ids])
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    first_words = starts[np.r_[0, gaps + 1]]
    end_words = max_ends[np.r_[gaps, -1]]
    byte_offset = words.byte_bounds[text_idx]
    spans = np.stack(
        [first_words - words.bounds[text_idx], end_words - words.bounds[text_idx]]
    )
    spans = np.concatenate(
        [
            spans,
            [
                words.starts[first_words] - byte_offset,
                words.ends[end_words - 1] - byte_offset,
            ],
        ]
    )
    unique_windows = np.unique(window_ids)
    n_copies = (
        np.searchsorted(index.hashes, index.hashes[unique_windows], side="right")
        - unique_windows
    )
    item_ids = {
        index.item_ids[item_idx]
        for item_idx in np.unique(index.items[expand_ranges(unique_windows, n_copies)])
    }
    return list(zip(*spans.tolist())), sorted(item_ids - {None})


def _scan_text(text: str, broadcast_index: Broadcast) -> Column:
    def scan_windows(slices: Iterator[pa.Array]) -> Iterator[list]:
        index = _WindowIndex(*broadcast_index.value)
        for texts in slices:
            words = split_words(texts, NON_ALPHANUMERIC_BYTES)
            hits = _find_verified_hits(words, index)
            bounds = np.searchsorted(hits[0], words.bounds)
            findings = [(n_words, [], []) for n_words in np.diff(words.bounds).tolist()]
            for row in np.flatnonzero(np.diff(bounds)):
                findings[row] = (
                    findings[row][0],
                    *_summarise_hits(
                        words, row, *hits[:, bounds[row] : bounds[row + 1]], index
                    ),
                )
            yield findings

    return map_texts(scan_windows, _FINDINGS_SCHEMA, text)


def _merge_findings(previous: Column, current: Column) -> Column:
    """Combine the findings of two passes, merging overlapping or adjacent spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        max_ends = [
            F.greatest(last[field], span[field]).alias(field)
            for field in ("end_word", "end")
        ]
        merged = F.struct(
            last["first_word"].alias("first_word"),
            max_ends[0],
            last["start"].alias("start"),
            max_ends[1],
        )
        extended = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged)
        return F.when(span["first_word"] <= last["end_word"], extended).otherwise(
            F.array_append(acc, span)
        )

    spans = F.aggregate(
        F.sort_array(F.concat(previous["spans"], current["spans"])),
        F.array().cast(_SPANS_SCHEMA),
        merge_span,
    )
    items = F.sort_array(F.array_union(previous["items"], current["items"]))
    return F.struct(
        current["n_words"].alias("n_words"), spans.alias("spans"), items.alias("items")
    )


def _batch_benchmark_items(benchmark: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield the items in one or more batches. Only a single-item batch can exceed ``max_bytes``."""
    items = (
        benchmark.filter(F.col("text").isNotNull())
        .select(F.col("item_id").cast("string"), "text")
        .distinct()
    )
    batch, batch_bytes = [], 0
    for item in items.withColumn(
        "size", F.octet_length(F.concat_ws(" ", "item_id", "text"))
    ).toLocalIterator():
        if batch and batch_bytes + item.size > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(item)
        batch_bytes += item.size
    yield batch


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, text: str, window: int, broadcast_bytes: int
) -> tuple[DataFrame, str]:
    """Add a temporary findings column and return the DataFrame and the column's name."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    findings_col = make_temp_column_name()
    batch_col = make_temp_column_name()
    broadcast_index = None
    for batch_idx, items in enumerate(
        _batch_benchmark_items(benchmark, broadcast_bytes)
    ):
        if batch_idx:
            docs = materialize(docs, "decontamination")
            broadcast_index.destroy()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            tuple(_build_window_index(items, window))
        )
        docs = docs.withColumn(batch_col, _scan_text(text, broadcast_index))
        docs = docs.withColumn(
            findings_col,
            (
                _merge_findings(F.col(findings_col), F.col(batch_col))
                if batch_idx
                else F.col(batch_col)
            ),
        ).drop(batch_col)
    return docs, findings_col


def _count_contaminated_words(spans: Column) -> Column:
    return total(
        F.transform(spans, lambda span: span["end_word"] - span["first_word"]), "long"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A window is ``window`` consecutive words of an item, or the whole item if it is shorter; items with
    no words have no windows. A word is contaminated if it falls within a match of any window. Added columns:

    - ``n_words``, ``n_hit`` (the contaminated word count) and ``contaminated`` (true if any word is contaminated);
    - ``spans``: each run of contaminated words, as zero-based, end-exclusive word positions and UTF-8 byte offsets;
    - ``items``: the sorted ids, as strings, of the items with a matching window. Items with a null id
      still match but are not listed.

    A benchmark larger than ``broadcast_bytes`` is processed in batches of that size, with one pass over the
    documents per batch. Batching does not affect the result.
    """
    docs, findings_col = _with_findings(docs, benchmark, text, window, broadcast_bytes)
    summary_columns = {
        "n_hit": _count_contaminated_words(F.col("spans")),
        "contaminated": F.size("spans") > 0,
    }
    return (
        expand_struct(docs, F.col(findings_col))
        .drop(findings_col)
        .withColumns(summary_columns)
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_clean_parts(encoded: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(encoded).cast("long"))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(encoded, start + 1, end - start).cast("string"),
        )
        return F.concat_ws("", parts)

    return F.when(
        F.size(spans) > 0, let(text.cast("binary"), concat_clean_parts)
    ).otherwise(text)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    max_hit_share: float = 0.0,
    text: str = "text",
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop documents whose contaminated word fraction exceeds ``max_hit_share`` and remove matched spans from the rest.

    The default drops every contaminated document and 1 drops none. Clean rows are returned unchanged, including
    those with null text. See :func:`find_contamination` for the matching rules.
    """
    docs, findings_col = _with_findings(docs, benchmark, text, window, broadcast_bytes)
    findings = F.col(findings_col)
    filtered_docs = docs.filter(
        _count_contaminated_words(findings["spans"])
        <= findings["n_words"] * max_hit_share
    )
    return filtered_docs.withColumn(
        text, _remove_spans(F.col(text), findings["spans"])
    ).drop(findings_col)
