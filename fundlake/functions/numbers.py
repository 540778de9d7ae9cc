"""Parse numbers from text in plain (``1234.5``) or locale (``1.234,5``) format."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.text import replace_all

NumberParser = Callable[[Column], Column]

# Spark's cast also accepts "1d", "NaN" and "Infinity", so text is checked against this first.
_PLAIN_NUMBER_PATTERN = r"\A[ \t\r\n]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t\r\n]*+\z"

# A locale-formatted number in free text: dots as thousands separators, a decimal comma, and no
# adjacent Unicode letter, digit or underscore.
_WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"
_LOCALE_NUMBER_PATTERN = r"(?:\d{1,3}(?:\.\d{3})*(?:,\d+)?|\d+,\d+)"
_NUMBER_TOKEN_PATTERN = (
    rf"(?<!{_WORD_CHAR_PATTERN}){_LOCALE_NUMBER_PATTERN}(?!{_WORD_CHAR_PATTERN})"
)
_SINGLE_NUMBER_PATTERN = rf"\A[+-]?{_LOCALE_NUMBER_PATTERN}\z"

# The two separators: a thousands dot after the leading digits or previous group, and the decimal comma.
_THOUSANDS_DOT_PATTERN = r"((?<![\w,])\d{1,3}|\G(?!\A))\.(\d{3})\b"
_DECIMAL_COMMA_PATTERN = r"\b(\d++),(\d++)\b"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null.

    Only these values give NaN modulo infinity. Unlike a conditional, this evaluates ``number`` once.
    """
    return F.nanvl(number % math.inf, F.lit(None))


def plain_number(text: Column) -> Column:
    """Parse dot-decimal text as a double, returning null for dashes, notes and other non-numeric text."""
    return F.when(
        text.rlike(_PLAIN_NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )


def to_dot_decimal(text: Column) -> Column:
    """Remove all dots, then replace commas with dots."""
    return replace_all(text, {".": "", ",": "."})


def comma_decimal_number(text: Column) -> Column:
    """Parse comma-decimal text, ignoring all dots, so ``12.34`` becomes 1234."""
    return plain_number(to_dot_decimal(text))


def local_number(text: Column) -> Column:
    """Parse a locale-formatted number, removing only thousands dots: ``0.125`` is 125, but ``12.34`` is 12.34.

    Nearly every cell is a single token, whose separators are replaced without checking their context.
    """
    rewritten = F.regexp_replace(
        F.regexp_replace(text, _THOUSANDS_DOT_PATTERN, "$1$2"),
        _DECIMAL_COMMA_PATTERN,
        "$1.$2",
    )
    normalised = F.when(text.rlike(_SINGLE_NUMBER_PATTERN), to_dot_decimal(text)).when(
        rewritten.rlike(_PLAIN_NUMBER_PATTERN), rewritten
    )
    return finite_or_null(normalised.try_cast("double"))


def split_at_numbers(text: Column, skip: str | None = None) -> Column:
    """Tokenize text so that each locale-formatted number is a separate token.

    Matches of ``skip``, a regex for markup that starts with ``<``, are never split.
    """
    non_number_pattern = rf"(?:[^<\d]++|{skip}|<)++" if skip else r"\D++"
    return F.regexp_extract_all(
        text, F.lit(rf"(?U){non_number_pattern}|{_NUMBER_TOKEN_PATTERN}|\d++"), 0
    )


def normalise_number_tokens(tokens: Column) -> Column:
    """Convert the numeric tokens from :func:`split_at_numbers` to dot-decimal format."""
    return F.transform(
        tokens,
        lambda token: F.when(token.rlike(r"\A\p{Nd}"), to_dot_decimal(token)).otherwise(
            token
        ),
    )


def rewrite_numbers(text: Column) -> Column:
    """Convert every locale-formatted number to dot-decimal format, leaving other text unchanged."""
    return F.array_join(normalise_number_tokens(split_at_numbers(text)), "")


def change_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to ``current``; null unless ``previous`` is positive."""
    return F.when(previous > 0, 100 * (current / previous - 1))


def has_multiple_values(number: Column | str) -> Column:
    """Check whether a group has multiple distinct values.

    Compares min and max because the computed variance of equal values may not be exactly 0.
    """
    return F.min(number) < F.max(number)
