"""Compute each text's set of word shingles as sorted 64-bit hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from fundlake.llm.columns import map_texts
from fundlake.llm.words import HASH_STEP, WHITESPACE_BYTES, split_words


def _compute_shingle_sets(
    texts: pa.Array, width: int, fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashes in the lowest ``fraction`` of the hash space, as a flat array and bounds."""
    words = split_words(texts, WHITESPACE_BYTES)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    n_words = np.diff(words.bounds)
    positions = np.arange(len(hashes)) - np.repeat(words.bounds[:-1], n_words)

    # Hash the shingle ending at each word. A partial shingle at the start is kept only if it covers the whole text.
    shingles = hashes
    for _ in range(width - 1):
        shingles = np.roll(shingles, 1) * (positions > 0) * HASH_STEP + hashes
    keep_mask = positions >= np.repeat(np.minimum(n_words, width) - 1, n_words)
    if fraction < 1:
        keep_mask &= shingles < np.uint64(fraction * 2**64)
    shingles = shingles[keep_mask].view(np.int64)
    bounds = np.searchsorted(np.flatnonzero(keep_mask), words.bounds)

    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[bounds] = True
    return shingles[is_first_occurrence[:-1]], np.searchsorted(
        np.flatnonzero(is_first_occurrence), bounds
    )


def build_shingle_set(text: Column | str, width: int) -> Column:
    """Return a struct of the shingle set's ``size``, its ``shingles`` packed as bytes, and their 128-bit ``digest``.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A shingle is ``width`` consecutive
    words. A shorter text produces one shingle of all its words, and a text without words produces none.
    """

    def shingle_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            shingles, bounds = _compute_shingle_sets(texts, width, 1)
            shingle_sets = (
                shingles[start:end] for start, end in pairwise(bounds.tolist())
            )
            yield [
                (len(hashes), hashes.tobytes(), xxhash.xxh3_128_digest(hashes))
                for hashes in shingle_sets
            ]

    return map_texts(
        shingle_batches, "struct<size: long, shingles: binary, digest: binary>", text
    )


def sample_shingles(text: Column | str, width: int, fraction: float) -> Column:
    """Return an array of the :func:`build_shingle_set` hashes that fall in a fixed ``fraction`` of the hash space."""

    def sample_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            shingles, bounds = _compute_shingle_sets(texts, width, fraction)
            yield pa.ListArray.from_arrays(bounds, shingles)

    return map_texts(sample_batches, "array<long>", text)
