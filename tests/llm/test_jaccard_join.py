"""Tests that the Jaccard join returns the same pairs and connected components as a brute-force comparison."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundlake.llm import queries, queries_sql
from fundlake.llm.divide_skip import InvertedIndex
from fundlake.llm.jaccard_join import (
    SimilarityThreshold,
    drop_near_duplicates,
    similar_groups,
    similar_pairs,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    tokenize_lowercase,
    create_documents_df,
    prose,
    table,
)
from tests.support import assert_rows_equal


def shingles(text: str | None, width: int) -> frozenset:
    words = tokenize_lowercase(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold_percent: int
) -> list[tuple[int, int]]:
    pairs = combinations(
        [doc_id for doc_id, shingle_set in enumerate(shingle_sets) if shingle_set], 2
    )
    overlaps = (
        (left, right, len(shingle_sets[left] & shingle_sets[right]))
        for left, right in pairs
    )
    unions = (
        (
            left,
            right,
            overlap,
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap,
        )
        for left, right, overlap in overlaps
    )
    return [
        (left, right)
        for left, right, overlap, union_size in unions
        if 100 * overlap >= threshold_percent * union_size
    ]


def brute_force_clusters(
    shingle_sets: list[frozenset], threshold_percent: int
) -> list[tuple]:
    labels = list(range(len(shingle_sets)))
    for left, right in brute_force_similar_pairs(shingle_sets, threshold_percent):
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate exact duplicates, near-duplicates above and below the threshold, a transitive chain, and texts sharing a passage."""
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS)
    for cluster_id, (n_words, cluster_size) in enumerate(
        [(3, 4), (12, 10), (40, 30), (100, 60)]
    ):
        for _ in range(cluster_size):
            words = prose(cluster_id + 1, n_words).split()[rng.randrange(3) :]
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice(
                    ["One", "one", str(rng.random())]
                )
            texts.append(rng.choice([" ", "\n\t"]).join(words))
    chain_words = prose(7, 200).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 120, 4)]
    texts += [f"{prose(8, 60)} {prose(100 + size, size)}" for size in range(25)]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=1),
    st.integers(1, 12),
    st.integers(1, 3),
)
def test_divide_skip_matches_brute_force_overlap_counts(token_sets, min_overlap, step):
    index = InvertedIndex(
        np.array([token for token_set in token_sets for token in sorted(token_set)]),
        np.array(list(map(len, token_sets))),
    )
    candidates = range(1, len(token_sets), step)
    actual = index.search(
        0,
        min_overlap,
        lambda min_id: next(
            (candidate for candidate in candidates if candidate >= min_id), None
        ),
    )
    overlaps = [
        (candidate, len(token_sets[0] & token_sets[candidate]))
        for candidate in candidates
    ]
    assert list(actual) == [
        (candidate, overlap)
        for candidate, overlap in overlaps
        if overlap >= min_overlap
    ]


def test_similarity_components_match_sql_on_sample(spark, sample_dir):
    components_df = queries.similarity_components(spark, sample_dir)
    assert_matches_corpus_sql(
        components_df, sample_dir, queries_sql.SIMILARITY_COMPONENTS_SQL
    )


@pytest.mark.parametrize(
    ("similarity", "slice_shingles"),
    [(SimilarityThreshold(4, 85), 600), (SimilarityThreshold(2, 30), 100_000)],
)
def test_groups_match_brute_force_for_any_slice_size(spark, similarity, slice_shingles):
    texts = generate_near_duplicates(similarity.percent)
    groups_df = similar_groups(
        create_documents_df(spark, texts), similarity, slice_shingles=slice_shingles
    )
    assert_rows_equal(
        groups_df,
        brute_force_clusters(
            [shingles(text, similarity.words) for text in texts], similarity.percent
        ),
    )


def test_pairs_and_degrees_match_brute_force(spark):
    boundary_texts = [
        prose(9, 24),
        " ".join(prose(9, 24).split()[:20]),
        " ".join(prose(9, 24).split()[5:]),
    ]
    texts = generate_near_duplicates(1) + boundary_texts
    shingle_sets = [shingles(text, 5) for text in texts]
    edges = brute_force_similar_pairs(shingle_sets, 80)
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    assert (len(texts) - 3, len(texts) - 2) in edges and (
        len(texts) - 3,
        len(texts) - 1,
    ) not in edges

    pairs_df, members_df = similar_pairs(
        create_documents_df(spark, texts), slice_shingles=1500
    )
    canonical_pairs = [
        (*edge, shingle_sets[edge[0]], shingle_sets[edge[1]])
        for edge in edges
        if all(canonical_ids[doc_id] == doc_id for doc_id in edge)
    ]
    assert_rows_equal(
        pairs_df,
        [
            (*ids, len(left & right), len(left & right) / len(left | right))
            for *ids, left, right in canonical_pairs
        ],
    )
    degrees = [
        sum(doc_id in edge for edge in edges) for doc_id in range(len(shingle_sets))
    ]
    assert_rows_equal(
        members_df,
        zip(range(len(shingle_sets)), map(len, shingle_sets), canonical_ids, degrees),
    )


def test_handles_null_and_duplicate_ids_long_texts_and_column_name_collisions(spark):
    text_a, text_b, text_c = (prose(seed, 80) for seed in (1, 2, 3))
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (2, text_b + " more"),
        (None, text_a + " more"),
        (None, text_c),
        *[(7, None)] * 2,
    ]
    rows += [
        (8, ""),
        (10, LONG_TEXT),
        (9, LONG_TEXT[1000:]),
        (11, LONG_TEXT[:1_000_000]),
    ]
    docs_df = table(
        spark,
        [(*row, "k", 1) for row in rows],
        "doc_id long, text string, key string, size int",
    )
    expected_components = zip(
        [row[0] for row in rows], [5, 5, 2, 2, 5, None, 7, 7, 8, 9, 9, 11]
    )
    assert_rows_equal(
        similar_groups(docs_df).select("doc_id", "component_id"), expected_components
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        [(*rows[index], "k", 1) for index in (0, 3, 5, 6, 8, 10, 11)],
    )


def test_keeps_distinct_texts_with_same_id_and_crc_collision(spark):
    rows = [(None, "plumless"), (None, "buckeroo")]
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    assert_rows_equal(drop_near_duplicates(table(spark, rows)), rows)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()
