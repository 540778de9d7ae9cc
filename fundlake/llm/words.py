"""Vectorized tokenization of text batches into flat byte and word arrays, for use within a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE_BYTES = b" \t\n\v\f\r"
NON_ALPHANUMERIC_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Odd multiplier for combining the hashes of consecutive words: 2**64 divided by the golden ratio.
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)


def get_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the ranges given by ``starts`` and ``lengths`` into one concatenated array of indices."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def dictionary_encode_pieces(
    data: np.ndarray | bytes, bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split ``data`` at ``bounds`` and return the dictionary of distinct slices and each slice's index in it."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order, with ASCII letters lowercased."""

    vocabulary: pa.Array  # the distinct words
    codes: np.ndarray  # each word's index in the vocabulary
    starts: np.ndarray  # each word's byte span in the concatenated texts
    ends: np.ndarray
    bounds: np.ndarray  # text i spans words bounds[i]:bounds[i + 1]
    byte_bounds: np.ndarray  # text i spans bytes byte_bounds[i]:byte_bounds[i + 1]

    def texts_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Tokenize texts into maximal runs of bytes other than the ASCII ``separators``."""
    data, byte_bounds = get_text_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[byte_bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    word_bytes = raw.translate(bytes(range(256)).lower(), separators)
    vocabulary, codes = dictionary_encode_pieces(
        word_bytes, lengths_to_bounds(ends - starts)
    )
    return Words(
        vocabulary,
        codes,
        starts,
        ends,
        np.searchsorted(starts, byte_bounds),
        byte_bounds,
    )
