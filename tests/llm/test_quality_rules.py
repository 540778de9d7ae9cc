"""Tests that text metrics match a pure-Python reference and that policies and ablations match hand-computed results."""

import random
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from fundlake.llm import queries
from fundlake.llm import quality_rules as rules
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    get_physical_plan,
    prose,
    table,
)
from tests.support import assert_rows_equal, read_dicts

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RULE_RESULTS_SCHEMA = "n_words long, failures long, evaluated long"


def compute_expected_counts(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "\n", "#\r\n"], k=size))
        for size in range(0, 200, 4)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "a a a a a",
        "a a a a a a",
        LONG_TEXT + " " + LONG_TEXT[:90],
        "ha " * 100_000,
    ]
    rows = collect_sorted(
        rules.build_ledger(create_documents_df(spark, texts)).select(
            "doc_id", *COUNT_COLUMNS
        )
    )
    assert [row[1:] for row in rows] == [
        compute_expected_counts(text) for text in texts
    ]


def test_sample_metrics_match_reference_and_filter_meets_accuracy_threshold(
    spark, sample_dir
):
    rows_by_id = {
        row.doc_id: row for row in queries.rule_verdicts(spark, sample_dir).collect()
    }
    for doc in read_dicts(f"{sample_dir}/documents.parquet"):
        row = rows_by_id[doc["doc_id"]]
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_expected_counts(
            doc["text"]
        )
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.kept and row.base_failed)
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in read_dicts(f"{sample_dir}/labels.parquet")
    ]
    matches_label = [
        row.kept == bool(quality)
        for row, quality in labelled_rows
        if not row.base_failed
    ]
    assert sum(matches_label) >= 0.98 * len(matches_label)


def test_each_rule_sets_its_own_failure_bit(spark):
    words = prose(1, 40).split()
    cases = {
        " ".join(words): [],
        " ".join(words[:9]): ["too_short"],
        " ".join(words + words[:5] + prose(2, 5).split()): [],
        " ".join(words + words[:5]): ["repetitive"],
        "# ".join(words): ["symbol_heavy"],
        "\nagain\n".join(words): ["repeated_lines"],
        " ".join(words).upper(): ["shouting"],
        " ".join(map(str, range(1000, 1040))): ["mostly_digits"],
        " ".join("abcdefghijklmnop"): ["short_words"],
        " ".join(word * 4 for word in words): ["long_words"],
    }
    rule_results_df = rules.build_ledger(create_documents_df(spark, list(cases)))
    rows = collect_sorted(
        rule_results_df.select(
            "doc_id", rules.decode_rule_names(rule_results_df.failures)
        )
    )
    assert [row[1] for row in rows] == list(cases.values())


def test_policies_and_ablations_are_computed_from_bitmasks(spark):
    short = rules.TOO_SHORT
    symbols = rules.SYMBOL_HEAVY
    lines = rules.REPEATED_LINES
    digits = rules.MOSTLY_DIGITS
    failures = {
        1: [],
        2: [short],
        4: [short, symbols],
        8: [lines],
        16: [lines, digits],
        32: [lines, digits, short],
    }
    rows = [
        (n_words, rules.build_bitmask(failed_rules), rules.build_bitmask(rules.RULES))
        for n_words, failed_rules in failures.items()
    ]
    rule_results_df = table(spark, rows, RULE_RESULTS_SCHEMA)
    policy = rules.Policy("trial", 3, (short, symbols), (lines, digits), 1)

    accepted_df = rules.apply_policy(rule_results_df, policy).filter("kept")
    assert_rows_equal(
        accepted_df.select("n_words", "policy"), [(1, "trial/3"), (8, "trial/3")]
    )
    assert_rows_equal(
        rules.compute_ablations(rule_results_df, policy),
        [
            (
                "too_short",
                3,
                1,
                2,
                [],
                ["symbol_heavy", "repeated_lines", "mostly_digits"],
            ),
            ("symbol_heavy", 1, 0, 0, ["too_short"], ["too_short"]),
            ("repeated_lines", 3, 1, 16, [], ["too_short", "mostly_digits"]),
            (
                "mostly_digits",
                2,
                1,
                16,
                ["repeated_lines"],
                ["too_short", "repeated_lines"],
            ),
        ],
    )
    comparison_df = rules.compare_policies(
        rule_results_df, rules.MINIMAL_POLICY, policy
    )
    assert_rows_equal(
        comparison_df, [(True, True, 2, 9), (True, False, 1, 16), (False, False, 3, 38)]
    )


def test_apply_policy_raises_when_rules_were_not_evaluated(spark):
    rule_results_df = table(
        spark,
        [(20, 0, rules.build_bitmask(rules.MINIMAL_POLICY.required))],
        RULE_RESULTS_SCHEMA,
    )
    assert rules.apply_policy(rule_results_df, rules.MINIMAL_POLICY).first().kept
    with pytest.raises(PySparkException, match="lacks rules of policy web_text/2"):
        rules.apply_policy(rule_results_df).collect()


def test_overwrites_colliding_columns_and_preserves_null_and_duplicate_rows(spark):
    schema = "doc_id long, text string, n_words string, failures string, words string"
    rule_results_df = rules.build_ledger(
        table(spark, [(None, None, "x", "y", "z")] * 2, schema)
    )
    assert_rows_equal(
        rule_results_df.select("doc_id", "n_words", "failures", "words"),
        [(None, 0, 1, "z")] * 2,
    )
    empty_df = rules.build_ledger(table(spark, [], schema))
    assert (
        empty_df.isEmpty()
        and empty_df.columns == rule_results_df.columns
        and rules.compute_ablations(empty_df).isEmpty()
    )


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = get_physical_plan(
        queries.read_corpus_table(spark, small_dir, "documents").select(
            rules.compute_text_metrics("text")
        )
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all(coalesce(text#") == 1
