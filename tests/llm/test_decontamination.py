"""Tests that contamination detection matches a brute-force search and that removal preserves clean text."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Row

from fundlake.llm import decontamination, queries, queries_sql
from fundlake.llm.decontamination import decontaminate, find_contamination
from fundlake.llm.words import NON_ALPHANUMERIC_BYTES, split_words
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    collect_sorted,
    tokenize_lowercase,
    create_documents_df,
    get_physical_plan,
    prose,
    table,
)
from tests.support import assert_rows_equal

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words, ngram_index, hit_positions, matched_ids = (
        tokenize_lowercase(text, WORD_PATTERN),
        {},
        set(),
        set(),
    )
    for item_id, item_text in items:
        item_words = tokenize_lowercase(item_text, WORD_PATTERN)
        for start in range(max(len(item_words) - 9, bool(item_words))):
            ngram_index.setdefault(tuple(item_words[start : start + 10]), set()).add(
                item_id
            )
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + size])):
                hit_positions.update(range(start, start + size))
                matched_ids |= item_ids
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def test_benchmark_overlap_matches_sql_on_sample(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.benchmark_overlap(spark, sample_dir),
        sample_dir,
        queries_sql.BENCHMARK_OVERLAP_SQL,
    )


@pytest.mark.parametrize("broadcast_bytes", [10_000, 150])
def test_edge_cases_match_brute_force_for_any_broadcast_size(spark, broadcast_bytes):
    rng, passage = random.Random(3), prose(5, 14)

    def generate_random_text(n_words: int) -> str:
        return " ".join(rng.choices("pq", k=n_words))

    items = [
        (2, passage),
        (10, passage),
        (10, passage),
        (3, None),
        (4, "?!"),
        (None, "X"),
        (5, "ÉÀ İ"),
        (6, "éà"),
    ]
    items += [
        (7, "row same"),
        (8, generate_random_text(30)),
        (9, generate_random_text(6)),
        (11, generate_random_text(40)),
        (12, LONG_TEXT[-99:]),
    ]
    fragments = [" ".join(passage.split()[:9]), " ".join(passage.split()[9:])]
    texts = [
        *EDGE_CASE_TEXTS,
        *fragments,
        passage.upper().replace(" ", "_,\n"),
        LONG_TEXT,
        *map(generate_random_text, range(0, 300, 10)),
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        table(spark, items, ITEMS_SCHEMA),
        broadcast_bytes=broadcast_bytes,
    )
    rows = collect_sorted(result_df.drop("text"))
    assert [(row.n_words, row.n_hit, row["items"]) for row in rows] == [
        brute_force_contamination(text, items) for text in texts
    ]
    assert all(
        span.end_word < next_span.first_word
        for row in rows
        for span, next_span in zip(row.spans, row.spans[1:])
    )


def test_hash_collision_is_not_reported_as_hit():
    index = decontamination._build_window_index(
        [Row(item_id="1", text="alpha beta")], 10
    )
    index.word_hashes[-1] = index.word_hashes[1]
    words = split_words(pa.array(["alpha gamma alpha beta"]), NON_ALPHANUMERIC_BYTES)
    assert decontamination._find_verified_hits(words, index)[0].tolist() == [2]


def test_removes_spans_and_drops_documents_above_max_hit_share(spark):
    benchmark_df = table(spark, [(1, "the test item")], ITEMS_SCHEMA)
    rows = [
        (1, "Ça: The TEST-item, où the test item é à ü!", 0),
        (2, "the test item here", 0),
    ]
    rows += [(3, None, 0), (4, "é", 0)]
    docs_df = table(spark, rows, "doc_id long, text string, spans int")
    assert_rows_equal(decontaminate(docs_df, benchmark_df), rows[2:])
    assert_rows_equal(
        decontaminate(docs_df, benchmark_df, max_hit_share=0.6),
        [(1, "Ça: , où  é à ü!", 0), *rows[2:]],
    )


def test_handles_empty_input_and_column_name_collisions(spark):
    docs_df = table(
        spark, [(None, "some words", "x")] * 2, "doc_id long, text string, n_hit string"
    )
    result_df = find_contamination(docs_df, table(spark, [], ITEMS_SCHEMA))
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "contaminated"),
        [(None, 2, 0, False)] * 2,
    )
    assert find_contamination(
        docs_df.limit(0), table(spark, [(1, "some")], ITEMS_SCHEMA)
    ).isEmpty()
    assert "Exchange" not in get_physical_plan(result_df)
