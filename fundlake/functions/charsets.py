"""Decode bytes of mixed character sets without leaving the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.text import replace_all

UTF_8 = "utf-8"
WINDOWS_1252 = "windows-1252"
LATIN_1 = "latin-1"

HIGH_BYTES = bytes(range(0x80, 0x100))

# Replacements for the characters left by a double-encoded no-break space.
MOJIBAKE_REPLACEMENTS = {"\N{NO-BREAK SPACE}": " ", "Â": ""}

# Matches well-formed UTF-8 sequences of two to four bytes (RFC 3629) in content decoded as Latin-1.
_UTF8_SEQUENCE_PATTERN = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)


def is_utf8(content: Column) -> Column:
    """Check whether the bytes are valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def strict_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(content.cast("string"))


def lossy_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes."""
    valid_sequences = F.regexp_replace(
        latin_1(content), rf"({_UTF8_SEQUENCE_PATTERN})|[\x80-\xFF]", "$1"
    )
    return F.encode(valid_sequences, "ISO-8859-1").cast("string")


def latin_1(content: Column) -> Column:
    """Decode bytes as Latin-1, mapping each byte to the code point of the same value."""
    return F.decode(content, "ISO-8859-1")


def decode_single_byte(content: Column, charset: str) -> Column:
    """Decode a single-byte charset unsupported by Spark's ``decode``; undefined bytes become U+FFFD."""
    return F.translate(
        latin_1(content),
        HIGH_BYTES.decode(LATIN_1),
        HIGH_BYTES.decode(charset, "replace"),
    )


def _mentions_windows_1252(content: Column) -> Column:
    return latin_1(content).rlike(f"(?i){WINDOWS_1252}")


def detect_charset(content: Column) -> Column:
    """Detect the charset: UTF-8 if valid, else Windows-1252 if the content mentions it, else Latin-1."""
    return (
        F.when(is_utf8(content), UTF_8)
        .when(_mentions_windows_1252(content), WINDOWS_1252)
        .otherwise(LATIN_1)
    )


def decoded(content: Column) -> Column:
    """Decode bytes using the charset that :func:`detect_charset` reports."""
    return F.coalesce(
        strict_utf8(content),
        F.when(
            _mentions_windows_1252(content), decode_single_byte(content, WINDOWS_1252)
        ),
        latin_1(content),
    )


def scrubbed(text: Column) -> Column:
    """Clean up mojibake left by double-encoded no-break spaces."""
    return replace_all(text, MOJIBAKE_REPLACEMENTS)


def decode_page(content: Column) -> Column:
    """Decode and clean a fetched page for all downstream steps."""
    return scrubbed(decoded(content))
