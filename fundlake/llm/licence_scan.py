"""Detect licence texts and notices using the Dice coefficient of their word bigrams.

A notice is usually a small part of a document, so templates are compared with *passages*: contiguous runs
of sentences or lines. Two sets can reach a coefficient ``t`` only if neither is more than ``(2 - t) / t``
times the size of the other. This size filter prunes most templates before any bigrams are compared.
"""

import re
from bisect import bisect
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.columns import map_texts
from fundlake.llm.licence_templates import TEMPLATES, TERMS, Template
from fundlake.llm.words import (
    NON_ALPHANUMERIC_BYTES,
    Words,
    lengths_to_bounds,
    split_words,
    get_text_bytes,
)

MIN_DICE = 0.8

# Maps each canonical word to the variants that licences use interchangeably with it.
_WORD_VARIANTS = {
    "license": "licence",
    "licensed": "licenced released distributed available",
    "version": "v",
    "work": "article code content document file library page program project",
}
_TYPOGRAPHY_RE = re.compile("\xa0|©|«|»|–|—|‘|’|“|”|•".encode())

_MATCHES_SCHEMA = "array<struct<licence: string, terms: string, dice: double, start: long, end: long>>"


class _Match(NamedTuple):
    """A word range ``[start, end)`` that shares ``overlap`` bigrams with a template."""

    start: int
    end: int
    template: int
    overlap: int
    dice: float


def _drop_overlapping_matches(ranked_matches: Iterable[_Match]) -> list[_Match]:
    """Greedily select non-overlapping matches in the given priority order and return them in text order."""
    selected: list[_Match] = []
    for match in ranked_matches:
        i = bisect(selected, match)
        if all(
            other.end <= match.start or match.end <= other.start
            for other in selected[max(i - 1, 0) : i + 1]
        ):
            selected.insert(i, match)
    return selected


def _split_normalised_words(texts: pa.Array) -> Words:
    """Split texts into words, replacing typographic punctuation with spaces so that byte offsets are preserved."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    normalised = [
        _TYPOGRAPHY_RE.sub(lambda match: b" " * len(match[0]), text) for text in encoded
    ]
    return split_words(pa.array(normalised, pa.large_binary()), NON_ALPHANUMERIC_BYTES)


def _find_sentence_bounds(texts: pa.Array, words: Words) -> np.ndarray:
    """Return the indices of words that start a text, line or sentence, followed by the final end index."""
    data = get_text_bytes(texts)[0]
    break_offsets = np.flatnonzero(
        (data[:-1] == ord(".")) & (data[1:] == ord(" ")) | (data[:-1] == ord("\n"))
    )
    return np.union1d(np.searchsorted(words.starts, break_offsets), words.bounds)


class _TemplateMatcher:
    """Matches texts against licence templates using a bigram-by-template incidence matrix."""

    def __init__(self, templates: Sequence[Template], min_dice: float):
        self._templates = templates
        self._min_dice = min_dice
        self._size_ratio = (2 - min_dice) / min_dice + 1e-9
        words = _split_normalised_words(
            pa.array([template.text for template in templates], pa.large_string())
        )
        canonical = {
            variant.encode(): word.encode()
            for word, variants in _WORD_VARIANTS.items()
            for variant in variants.split()
        }
        spellings = sorted(
            {*words.vocabulary.to_pylist(), *canonical, *canonical.values()}
        )
        self._spellings = pa.array(spellings, pa.large_binary())
        self._word_ids = np.searchsorted(
            spellings, [canonical.get(word, word) for word in spellings]
        )

        bigrams = self._bigrams(words)
        bigram_sets = [
            np.unique(bigrams[start : max(start, end - 1)])
            for start, end in pairwise(words.bounds)
        ]
        if not bigram_sets or not all(map(len, bigram_sets)):
            raise ValueError("a scan needs templates, each of two words or more")
        self._known = np.unique(np.concatenate(bigram_sets))
        self._sizes = np.array([len(bigram_set) for bigram_set in bigram_sets])
        self._lengths = np.diff(words.bounds)
        self._has = np.zeros((len(self._known) + 1, len(bigram_sets)), bool)
        for column, bigram_set in enumerate(bigram_sets):
            self._has[np.searchsorted(self._known, bigram_set), column] = True

    def _bigrams(self, words: Words) -> np.ndarray:
        """Encode each word and its successor as an integer, so that equal bigrams get equal codes."""
        indices = (
            pc.index_in(words.vocabulary, self._spellings).fill_null(-1).to_numpy()
        )
        ids = np.where(
            indices >= 0,
            self._word_ids[indices],
            len(self._spellings) + np.arange(len(indices)),
        )[words.codes]
        return ids << 32 | np.roll(ids, -1)

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the licence matches for each text."""
        words = _split_normalised_words(texts)
        bigrams = self._bigrams(words)
        matrix_rows = (
            pc.index_in(bigrams, pa.array(self._known))
            .fill_null(len(self._known))
            .to_numpy()
        )

        # At either end of a passage, a sentence with a known-bigram ratio below min_dice / 2 only lowers the score.
        sentence_bounds = _find_sentence_bounds(texts, words)
        known_cumsum = lengths_to_bounds(matrix_rows < len(self._known))
        starts = sentence_bounds[:-1]
        ends = sentence_bounds[1:]
        known_counts = known_cumsum[ends] - known_cumsum[np.maximum(starts - 1, 0)]
        is_candidate = known_counts >= (ends - starts) * self._min_dice / 2
        starts = starts[is_candidate]
        ends = ends[is_candidate]
        text_ids = words.texts_of(starts)
        max_passage_length = self._lengths.max() * self._size_ratio
        splits = (
            np.flatnonzero(
                (ends[1:] - starts[:-1] > max_passage_length)
                | (text_ids[1:] != text_ids[:-1])
            )
            + 1
        )

        matches = [[] for _ in range(len(texts))]
        for first, last in pairwise(
            [0, *splits.tolist(), len(starts)] if len(starts) else []
        ):
            if (
                known_cumsum[ends[last - 1] - 1] - known_cumsum[starts[first]]
            ) * self._size_ratio >= self._sizes.min():
                text_offset = words.byte_bounds[text_ids[first]]
                for start, end, template, _, dice in self._best(
                    starts[first:last], ends[first:last], bigrams, matrix_rows
                ):
                    span = (
                        words.starts[start] - text_offset,
                        words.ends[end - 1] - text_offset,
                    )
                    matches[text_ids[first]].append(
                        (*self._templates[template][:2], dice, *span)
                    )
        return matches

    def _best(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        bigrams: np.ndarray,
        matrix_rows: np.ndarray,
    ) -> list[_Match]:
        """Return each template's best passages in these sentences, dropping any that overlap a higher-ranked match."""
        max_overlap = self._has[np.unique(matrix_rows[starts[0] : ends[-1] - 1])].sum(
            axis=0
        )
        templates = np.flatnonzero(max_overlap * self._size_ratio >= self._sizes)
        if not len(templates):
            return []
        end_limits = np.searchsorted(
            ends,
            starts + self._lengths[templates].max() * self._size_ratio,
            side="right",
        )
        candidates = [
            match
            for i, start in enumerate(starts.tolist())
            if i < end_limits[i]
            for match in self._matches_from(
                start, ends[i : end_limits[i]], templates, bigrams, matrix_rows
            )
        ]
        candidates.sort(key=lambda match: (match.template, -match.dice))
        by_template = groupby(candidates, lambda match: match.template)
        best_matches = [
            match
            for _, matches in by_template
            for match in _drop_overlapping_matches(matches)
        ]
        return _drop_overlapping_matches(
            sorted(best_matches, key=lambda match: (-match.overlap * match.dice, match))
        )

    def _matches_from(
        self,
        start: int,
        ends: np.ndarray,
        templates: np.ndarray,
        bigrams: np.ndarray,
        matrix_rows: np.ndarray,
    ) -> Iterator[_Match]:
        """Yield all matches for passages that begin at ``start``."""
        first_occurrences = start + np.sort(
            np.unique(bigrams[start : ends[-1] - 1], return_index=True)[1]
        )
        sizes = np.searchsorted(first_occurrences, ends - 1)[:, None]
        smaller = np.minimum(sizes, self._sizes[templates])
        larger = np.maximum(sizes, self._sizes[templates])
        within_size_ratio = larger <= smaller * self._size_ratio
        templates = templates[within_size_ratio.any(axis=0)]
        overlaps = np.cumsum(
            self._has[np.ix_(np.append(-1, matrix_rows[first_occurrences]), templates)],
            axis=0,
        )[sizes[:, 0]]
        dice = 2 * overlaps / (sizes + self._sizes[templates])
        for end, template in np.argwhere(dice >= self._min_dice):
            yield _Match(
                start,
                ends[end],
                templates[template],
                overlaps[end, template],
                dice[end, template],
            )


def find_licence_matches(
    text: Column | str,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> Column:
    """Return a text's template matches in order, as structs of ``licence``, ``terms``, ``dice``, ``start``, ``end``.

    Offsets are in UTF-8 bytes and ``end`` is exclusive. Matching ignores case, punctuation, line wrapping,
    comment markers and a few word variants. Among overlapping passages, each template keeps the most similar.
    Across templates, the highest product of shared bigram count and Dice coefficient wins, so a full licence
    outranks a notice inside it. Ties go to the earlier passage, then the earlier template. An empty or null
    text has no matches.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("the least Dice coefficient must be above 0 and at most 1")
    matcher = _TemplateMatcher(templates, min_dice)

    def match_licences(batches: Iterator[pa.Array]) -> Iterator[list]:
        return map(matcher.scan, batches)

    return map_texts(match_licences, _MATCHES_SCHEMA, text)


def scan_licences(
    docs: DataFrame,
    *,
    text: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE
) -> DataFrame:
    """Add ``matches`` from :func:`find_licence_matches` and the effective match's ``licence``, ``terms`` and ``dice``.

    The effective match is the one with the most restrictive terms. Ties go to the highest Dice coefficient,
    then the licence name that sorts last. These three columns are null for a document without a match.
    """

    def with_sort_key(match: Column) -> Column:
        return F.struct(
            F.array_position(F.lit(list(TERMS)), match["terms"]),
            match["dice"],
            match.alias("match"),
        )

    effective_match = F.array_max(F.transform("matches", with_sort_key))["match"]
    with_matches = docs.withColumn(
        "matches", find_licence_matches(text, templates, min_dice)
    )
    return with_matches.withColumns(
        {field: effective_match[field] for field in ("licence", "terms", "dice")}
    )
