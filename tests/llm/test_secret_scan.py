"""Tests for pattern-based and entropy-based secret detection, and for redaction that preserves surrounding text."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundlake.llm import queries
from fundlake.llm.secret_scan import (
    redact_secrets,
    find_secret_spans,
    iter_window_entropies,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    table,
)
from tests.support import assert_rows_equal, read_dicts

# All keys and passwords in this file are fake test values.
FAKE_API_KEY = "q7Zp2Lx9Vb4Nc8Rt1Kw6Ym3Hs5Jd0GfA"
FAKE_HEX_TOKEN = "9f2c47e1b8a05d36c4e7f1902b6d8a35"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP0FOR0TEST0"

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_known_secret_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.A | re.I)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts: list, **options) -> list[list[tuple]]:
    rows = collect_sorted(
        create_documents_df(spark, texts).select(
            "doc_id", find_secret_spans("text", **options)
        )
    )
    return [list(map(tuple, row[1])) for row in rows]


@given(st.text("abc01", max_size=60), st.integers(1, 12))
def test_incremental_entropy_matches_shannon_formula(text, window_size):
    window_counts = [
        Counter(text[start : start + window_size]).values()
        for start in range(len(text) - window_size + 1)
    ]
    expected = [
        -sum(count / window_size * math.log2(count / window_size) for count in counts)
        for counts in window_counts
    ]
    assert list(iter_window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


def test_findings_match_reference_regexes_on_sample(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_findings(spark, sample_dir).collect()
    }
    for doc in read_dicts(f"{sample_dir}/documents.parquet"):
        row, spans = rows_by_id[doc["doc_id"]], find_known_secret_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(span[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert sum("entropy" in row.spans for row in rows_by_id.values()) <= 3


def test_known_formats_match_reference_regexes_on_random_input(spark):
    rng = random.Random(5)
    parts = ["token", "PassWD", "Api_Key", "apikey", "ſecret", "to\N{KELVIN SIGN}en"]
    parts += ["=", ": ", " ", '"', "'", "\t", "é👍"]
    parts += [
        "abc",
        "x.y-z",
        "AKIA",
        "Z9" * 4,
        "0af" * 4,
        FAKE_HEX_TOKEN,
        FAKE_AWS_ACCESS_KEY,
    ]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(400)] + [
        f"{LONG_TEXT} secret='{FAKE_API_KEY}'"
    ]
    actual = [
        [span for span in spans if not span[0].startswith("entropy")]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert actual == [find_known_secret_spans(text) for text in texts]


def test_entropy_detects_standalone_keys_and_ignores_non_secrets(spark):
    cases = {
        f"👍 {FAKE_API_KEY}==.": [("entropy_base64", 2, 36)],
        FAKE_API_KEY.lower(): [("entropy_base36", 0, 32)],
        "ABCDEF" * 3 + "01234" * 3: [("entropy_hex", 0, 33)],
        f"token={FAKE_API_KEY}": [("assign", 0, 38)],
        "3f2a9c1e-7b4d-4e8a-9c5f-1d6b8e0a4c72": [],
        f"sha256-{FAKE_API_KEY}": [],
        f"{FAKE_API_KEY}EXAMPLE": [],
        f"EXAMPLE_SERVICE_KEY={FAKE_API_KEY}": [("entropy_base64", 20, 52)],
        f"host.org/examples/{FAKE_API_KEY}": [("entropy_base64", 17, 50)],
        "qZpLxVbNcRtKwYmHsJdGfAeu": [("entropy_letters", 0, 24)],
        "findUserByIdAndOrgNameOrThrow XMLHttpRequestURLToJSONMapper": [],
        string.ascii_letters + string.digits: [],
        "https://host.org/questions/20481/how-to-quickly-parse-big-files": [],
        "AbstractSingletonProxyFactoryBean 31415926535897932384a": [],
    }
    assert dict(zip(cases, collect_secret_spans(spark, list(cases)))) == cases
    assert collect_secret_spans(spark, [FAKE_API_KEY], allow=[FAKE_API_KEY]) == [[]]


def test_detects_key_inside_long_low_entropy_string(spark):
    ((span,),) = collect_secret_spans(spark, ["_" * 5000 + FAKE_API_KEY + "_" * 5000])
    assert 4990 <= span[1] <= 5000 and 5032 <= span[2] <= 5042


def test_detects_full_span_of_random_keys_with_high_recall(spark):
    rng = random.Random(6)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=40))
        for _ in range(300)
    ]
    assert (
        sum(
            [span[1:] for span in spans] == [(0, 40)]
            for spans in collect_secret_spans(spark, keys)
        )
        >= 294
    )


def test_redaction_replaces_only_secrets(spark):
    redactions = {
        f'é token = "{FAKE_HEX_TOKEN}" and {FAKE_API_KEY}': 'é token = "[REDACTED]" and [REDACTED]',
        FAKE_AWS_ACCESS_KEY + FAKE_HEX_TOKEN: "[REDACTED]",
    }
    docs_df = table(
        spark,
        [(None, text, 0) for text in [*redactions, *EDGE_CASE_TEXTS]],
        "doc_id long, text string, spans int",
    )
    assert_rows_equal(
        redact_secrets(docs_df),
        [(None, text, 0) for text in [*redactions.values(), *EDGE_CASE_TEXTS]],
    )
    assert not any(
        collect_secret_spans(spark, [*redactions.values(), *EDGE_CASE_TEXTS])
    )
    assert redact_secrets(docs_df.limit(0)).isEmpty()
