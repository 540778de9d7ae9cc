"""Detect and redact credentials using known formats and Shannon entropy.

Entropy is computed over a sliding window on every long run of a character class. It is updated
incrementally from the counts of the incoming and outgoing characters, so the cost per character is
independent of the window size. The window also detects keys embedded in long low-entropy strings.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.columns import map_texts

# Known secret formats as (kind, pattern, minimum length of the secret in the "value" group).
_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
_SECRET_FORMATS = (
    (
        "assign",
        re.compile(
            rf"""(?ai)(?:{_KEYWORD_PATTERN})["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    ("access", re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(r"(?P<value>[0-9a-f]{24,})"), 24),
)

# Matches strings that may contain a key. Texts with no candidate and no keyword skip the Python scan.
_CANDIDATE_RE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_PREFILTER_PATTERN = f"(?i:{_KEYWORD_PATTERN})|{_CANDIDATE_RE.pattern}"


class CharacterClass(NamedTuple):
    """Entropy detection settings for one alphabet.

    A window within a ``run`` match is flagged if it has at least ``min_bits`` of entropy per character and
    matches every pattern in ``mix``.
    """

    name: str
    run: str
    window: int
    min_bits: float
    mix: tuple[str, ...]


# Ordered from largest to smallest alphabet. The mix patterns exclude long words, names, paths and plain numbers.
CHARACTER_CLASSES = (
    CharacterClass(
        "base64",
        r"[A-Za-z0-9+/_-]+=*",
        24,
        4.0,
        ("[A-Z].*[A-Z].*[A-Z]", "[a-z]", "[0-9]"),
    ),
    CharacterClass("base36", r"[A-Za-z0-9]+", 20, 3.6, ("[0-9][A-Za-z]+[0-9]",)),
    CharacterClass(
        "letters", r"[A-Za-z]+", 24, 3.9, ("([A-Z][a-z]*){9}", "([a-z]+[A-Z]+){5}")
    ),
    CharacterClass("hex", r"[0-9A-Fa-f]+", 32, 3.0, ("[A-Fa-f]", "[0-9]")),
)

# High-entropy strings that are not secrets: UUIDs, integrity hashes, alphabets and documentation placeholders.
ALLOW_LIST = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"^sha(1|256|384|512)-.*",
    r"(?i)abcdefghijklmnopqrstuvwxyz|0123456789(abcdef)?",
    r"(?i)(?<![a-z0-9])[a-z0-9]*(example|placeholder|changeme)[a-z0-9]*",
)

REDACTION_MARKER = "[REDACTED]"


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int


def iter_window_entropies(run: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window over ``run``."""
    weights = [0.0, *(count * math.log2(count) for count in range(1, window_size + 1))]
    counts, weight_sum = Counter(), 0.0
    for i, incoming in enumerate(run):
        weight_sum += weights[counts[incoming] + 1] - weights[counts[incoming]]
        counts[incoming] += 1
        if i + 1 >= window_size:
            yield math.log2(window_size) - weight_sum / window_size
            outgoing = run[i + 1 - window_size]
            weight_sum += weights[counts[outgoing] - 1] - weights[counts[outgoing]]
            counts[outgoing] -= 1


def _find_high_entropy_ranges(run: str, char_class: CharacterClass) -> list[list[int]]:
    """Merge high-entropy windows into ranges, closing gaps shorter than a window between them or at the run's ends."""
    ranges: list[list[int]] = []
    for start, entropy in enumerate(iter_window_entropies(run, char_class.window)):
        end = start + char_class.window
        if entropy >= char_class.min_bits and all(
            re.search(pattern, run[start:end]) for pattern in char_class.mix
        ):
            if not ranges or start - ranges[-1][1] >= char_class.window:
                ranges.append([start if start >= char_class.window else 0, end])
            ranges[-1][1] = end if len(run) - end >= char_class.window else len(run)
    return ranges


def _iter_entropy_spans(
    candidate: re.Match, classes: Sequence[CharacterClass], allow: Sequence[str]
) -> Iterator[_Span]:
    masked = candidate[0]
    for pattern in allow:
        masked = re.sub(pattern, lambda match: " " * len(match[0]), masked)
    for char_class in classes:
        for run in re.finditer(char_class.run, masked):
            offset = candidate.start() + run.start()
            for start, end in _find_high_entropy_ranges(run[0], char_class):
                yield _Span(
                    f"entropy_{char_class.name}",
                    offset + start,
                    offset + end,
                    offset + start,
                )


def _find_spans(
    text: str, classes: Sequence[CharacterClass], allow: Sequence[str]
) -> list[_Span]:
    spans = [
        _Span(kind, *match.span(), match.start("value"))
        for kind, pattern, min_length in _SECRET_FORMATS
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_length
    ]
    unreported = bytearray(b"\1") * len(text)
    for span in spans:
        unreported[span.start : span.end] = bytes(span.end - span.start)
    for candidate in _CANDIDATE_RE.finditer(text):
        for span in _iter_entropy_spans(candidate, classes, allow):
            if any(unreported[span.start : span.end]):
                unreported[span.start : span.end] = bytes(span.end - span.start)
                spans.append(span)
    return sorted(spans, key=lambda span: span.start)


def _redact_spans(text: str, spans: list[_Span], marker: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start > cursor or not parts:
            parts += text[cursor:start], marker
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts as a list, replacing those that cannot contain a secret with None."""
    matches = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        text.as_py() if is_match else None for text, is_match in zip(texts, matches)
    ]


def find_secret_spans(
    text: Column | str,
    *,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return each secret's ``kind``, ``start`` and ``end``. Offsets are zero-based code points, end exclusive.

    The kinds ``assign`` (a keyword and its value), ``access`` (a cloud access key) and ``hex`` are leftmost
    matches of known formats and may overlap each other. ``entropy_<class name>`` marks a high-entropy range
    not already covered by other spans. Parts of a candidate that match an ``allow`` pattern are excluded from
    the entropy check, but known formats are always reported. Spans are sorted by start, with ties broken by
    kind in the order above. Empty or null text returns an empty array.
    """

    def scan_secrets(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            yield [
                [span[:3] for span in _find_spans(doc, classes, allow)] if doc else []
                for doc in _prefilter_texts(texts)
            ]

    return map_texts(
        scan_secrets, "array<struct<kind: string, start: long, end: long>>", text
    )


def redact_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    marker: str = REDACTION_MARKER,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace the secrets detected by :func:`find_secret_spans` with ``marker``. No rows are dropped.

    Only the value of an assignment is redacted, and adjacent or overlapping secrets share one marker. Null
    texts and texts without secrets are unchanged.
    """

    def redact(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            yield [
                doc and _redact_spans(doc, _find_spans(doc, classes, allow), marker)
                for doc in _prefilter_texts(texts)
            ]

    return docs.withColumn(text, F.coalesce(map_texts(redact, "string", text), text))
