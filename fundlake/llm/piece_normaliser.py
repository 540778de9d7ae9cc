"""Vectorised SentencePiece text normalisation that tracks the source offset of each output byte."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fundlake.llm.words import lengths_to_bounds, expand_ranges

SPACE = ord(" ")

# SentencePiece's whitespace marker. It is also treated as a space when it appears in input text.
SPACE_MARK = "▁"


class AlignedTexts(NamedTuple):
    """Concatenated normalised texts with unescaped spaces. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray
    source: (
        np.ndarray
    )  # per byte, the input offset of the character or rule match that produced it
    source_ends: np.ndarray  # per text, the end offset of the input it covers


class CharacterMap:
    """Precompiled normalisation rules: a double-array trie over UTF-8 bytes, then null-terminated replacements."""

    def __init__(self, charsmap: bytes):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, offset=4).astype(
            np.int64
        )
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._ends_rule = units & 0x100 > 0
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def _longest_rules(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match at all ``starts`` at once and return the lengths (0 if none) and trie values."""
        lengths, values = np.zeros((2, len(starts)), np.int32)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._offsets[0])
        depth = 0
        while len(active):
            byte = data[starts[active] + depth]
            nodes, depth = nodes ^ byte, depth + 1
            exists = self._labels[nodes] == byte
            active, nodes = active[exists], nodes[exists]
            is_terminal = self._ends_rule[nodes]
            nodes = nodes ^ self._offsets[nodes]
            lengths[active[is_terminal]], values[active[is_terminal]] = (
                depth,
                self._values[nodes[is_terminal]],
            )
            has_more = starts[active] + depth < limits[active]
            active, nodes = active[has_more], nodes[has_more]
        return lengths, values

    def rewrite(
        self, data: np.ndarray, bounds: np.ndarray, source: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply the longest matching rule at each character, from left to right.

        Returns the rewritten bytes, their source offsets, and a mask of the input bytes that map to a single space.
        """
        starts = np.flatnonzero(source == np.arange(len(data)))
        lengths, values = self._longest_rules(
            data, starts, np.repeat(bounds[1:], np.diff(bounds))[starts]
        )
        applied, consumed = [], 0
        for match in np.flatnonzero(lengths).tolist():
            if starts[match] >= consumed:
                applied.append(match)
                consumed = starts[match] + lengths[match]
        starts = starts[applied]
        lengths = lengths[applied]
        values = values[applied]
        sizes = self._terminators[np.searchsorted(self._terminators, values)] - values

        repeats = np.ones(len(data), np.int64)
        repeats[expand_ranges(starts, lengths)] = 0
        repeats[starts] = sizes
        rewritten = np.repeat(data, repeats)
        rewritten[expand_ranges(lengths_to_bounds(repeats)[starts], sizes)] = (
            self._replacements[expand_ranges(values, sizes)]
        )
        is_space = data == SPACE
        is_space[expand_ranges(starts, lengths)] = np.repeat(
            (sizes == 1) & (self._replacements[values] == SPACE), lengths
        )
        return rewritten, np.repeat(source, repeats), is_space


def _delete_positions(
    data: np.ndarray, source: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        (np.delete(data, positions), np.delete(source, positions))
        if len(positions)
        else (data, source)
    )


@dataclass(frozen=True)
class Normaliser:
    """A model's normalisation settings. No character mapping is applied if ``character_map`` is None."""

    character_map: CharacterMap | None
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    def align(self, data: np.ndarray, bounds: np.ndarray) -> AlignedTexts:
        """Normalise the UTF-8 texts delimited by ``bounds`` in ``data``, tracking their source offsets."""
        source = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * (data & 0xC0 != 0x80)
        )
        if self.character_map:
            data, source, is_space = self.character_map.rewrite(data, bounds, source)
        else:
            data, is_space = data.copy(), data == SPACE
        if self.remove_extra_whitespaces:
            follows_space = np.append(True, data == SPACE)
            follows_space[np.searchsorted(source, bounds)] = True
            data, source = _delete_positions(
                data, source, np.flatnonzero((data == SPACE) & follows_space[:-1])
            )

        first, second, third = SPACE_MARK.encode()
        marker_starts = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        data[marker_starts] = SPACE
        data, source = _delete_positions(
            data, source, np.concatenate([marker_starts + 1, marker_starts + 2])
        )

        source_starts = bounds[:-1]
        source_ends = bounds[1:]
        has_text = np.diff(bounds) > 0
        if self.remove_extra_whitespaces:
            offsets = np.searchsorted(source, bounds)
            padded_source = np.append(source, bounds[-1])
            non_space_ends = np.flatnonzero(np.append(True, data != SPACE))
            ends = np.maximum(
                non_space_ends[
                    np.searchsorted(non_space_ends, offsets[1:], side="right") - 1
                ],
                offsets[:-1],
            )
            non_space_positions = np.flatnonzero(np.append(~is_space, True))
            source_starts = non_space_positions[
                np.searchsorted(non_space_positions, source_starts)
            ]
            source_ends = np.minimum(padded_source[ends], source_ends)
            has_text = ends > offsets[:-1]
            data, source = _delete_positions(
                data, source, expand_ranges(ends, offsets[1:] - ends)
            )

        if self.add_dummy_prefix:
            offsets = np.searchsorted(source, bounds[:-1][has_text])
            data = np.insert(data, offsets, SPACE)
            source = np.insert(source, offsets, source_starts[has_text])
        return AlignedTexts(data, np.searchsorted(source, bounds), source, source_ends)
