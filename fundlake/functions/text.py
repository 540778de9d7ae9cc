"""String column expressions shared by the readers."""

import unicodedata
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.vocabulary import METRIC_NAMES

_UNICODE_SPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Map accented lowercase Latin, Greek and Cyrillic letters to their base letters, except ñ, a distinct letter in Spanish.
_DECOMPOSED = {
    letter: unicodedata.normalize("NFD", letter)
    for letter in map(chr, range(0x2000))
    if letter.islower()
}
_BASE_LETTERS = {
    letter: parts[0] for letter, parts in _DECOMPOSED.items() if parts != letter != "ñ"
}


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\r\n"))


def trim_unicode_whitespace(text: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text,
        rf"\A{_UNICODE_SPACE_PATTERN}++|(?<!{_UNICODE_SPACE_PATTERN}){_UNICODE_SPACE_PATTERN}++\z",
        "",
    )


def normalise_text(text: Column) -> Column:
    """Normalise text for comparison: lowercase it, collapse whitespace and strip accents."""
    collapsed = F.trim(F.regexp_replace(text, f"{_UNICODE_SPACE_PATTERN}++", " "))
    without_marks = F.regexp_replace(
        replace_all(F.lower(collapsed), {"n\N{COMBINING TILDE}": "ñ"}), r"\p{Mn}++", ""
    )
    return F.translate(
        without_marks, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def contains_all(text: Column, substrings: tuple[str, ...]) -> Column:
    """Return whether the text contains all of ``substrings``."""
    return reduce(
        and_, [text.contains(substring) for substring in substrings], F.lit(True)
    )


def lookup(key: Column, mapping: Mapping[str, Column | str | int]) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is missing."""
    return F.coalesce(*[F.when(key == name, value) for name, value in mapping.items()])


def lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF."""
    return F.split(text, r"\r?\n")


def metric_name(heading: Column) -> Column:
    """Replace the published metric names in a heading with the panel's canonical names."""
    return replace_all(heading, METRIC_NAMES)


def add_occurrence_suffix(name: Column, occurrence: Column) -> Column:
    """Return ``name`` for the first occurrence and ``name_n`` for the n-th."""
    return F.when(
        occurrence > 1, F.concat(name, F.lit("_"), occurrence.cast("string"))
    ).otherwise(name)


def number_repeats(names: Column) -> Column:
    """Add an occurrence suffix to each duplicate in an array of headings. Null headings stay null."""

    def count_occurrences(name: Column, position: Column) -> Column:
        return (
            position + 1 - F.size(F.array_remove(F.slice(names, 1, position + 1), name))
        )

    return F.transform(
        names,
        lambda name, position: add_occurrence_suffix(
            name, count_occurrences(name, position)
        ),
    )
