"""Detect the charset of unlabelled pages from character frequencies.

The frequencies of accented letters and symbols are estimated from the valid UTF-8 pages. Each
unlabelled page is assigned the charset that maximises the likelihood of its decoded text (naive Bayes).
"""

import math
import unicodedata
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions import charsets
from fundlake.functions.text import lookup

# Single-byte charsets for Western languages. Ties are broken in this order.
CANDIDATE_CHARSETS = (
    charsets.LATIN_1,
    charsets.WINDOWS_1252,
    "iso-8859-15",
    "cp850",
    "mac-roman",
)

_NON_UTF8_META_PATTERN = r"(?i)<meta[^>]+charset\s*=\s*[\"']?(?!utf-?8)\w"
_HIGH_BYTE_PATTERN = r"[\x80-\xFF]"

# Smoothing pseudocounts for printable characters and for control or undefined characters, respectively.
_UNSEEN, _IMPLAUSIBLE = 0.5, 1e-6


def _decode_high_bytes(charset: str) -> str:
    return charsets.HIGH_BYTES.decode(charset, "replace")


def count_non_ascii_characters(fetches: DataFrame) -> dict[str, int]:
    """Count each non-ASCII character in the UTF-8 pages, limited to the few hundred in the candidate charsets."""
    candidate_chars = "".join(
        sorted(
            {
                character
                for charset in CANDIDATE_CHARSETS
                for character in _decode_high_bytes(charset)
            }
        )
    )
    non_ascii_chars = F.regexp_extract_all(
        charsets.strict_utf8(F.col("content")), F.lit(r"[^\x00-\x7F]"), 0
    )
    counts = (
        fetches.select(F.explode(non_ascii_chars).alias("character"))
        .groupBy("character")
        .count()
    )
    return dict(
        counts.filter(F.lit(candidate_chars).contains(F.col("character"))).collect()
    )


def _log_likelihood(codes: Column, charset: str, counts: dict[str, int]) -> Column:
    def compute_log_weight(character: str) -> float:
        is_control_or_undefined = (
            character == "\N{REPLACEMENT CHARACTER}"
            or unicodedata.category(character) == "Cc"
        )
        return math.log(
            _IMPLAUSIBLE
            if is_control_or_undefined
            else counts.get(character, 0) + _UNSEEN
        )

    log_weights = F.lit(
        [compute_log_weight(character) for character in _decode_high_bytes(charset)]
    )
    return F.aggregate(
        codes, F.lit(0.0), lambda acc, code: acc + F.get(log_weights, code)
    )


def guess_charsets(fetches: DataFrame, counts: dict[str, int]) -> DataFrame:
    """Decode each page that is not valid UTF-8 and declares no other charset.

    ``confidence`` is the combined probability of the candidate charsets that produce the returned ``html``.
    If most of a page's non-ASCII bytes are valid UTF-8 (e.g. it was truncated mid-character), it is
    decoded as UTF-8 and its confidence is the fraction of those bytes that are valid.
    """
    content = F.col("content")
    high_chars = F.col("high")
    best = F.col("best")
    unlabelled = fetches.filter(
        ~charsets.is_utf8(content)
        & ~charsets.latin_1(content).rlike(_NON_UTF8_META_PATTERN)
    )
    pages = unlabelled.select("fetch_id", "content").dropDuplicates(["fetch_id"])
    pages = pages.withColumn(
        "high",
        F.regexp_extract_all(charsets.latin_1(content), F.lit(_HIGH_BYTE_PATTERN), 0),
    )
    pages = pages.withColumn(
        "codes", F.transform(high_chars, lambda character: F.ascii(character) - 0x80)
    )
    high_bytes = F.encode(F.array_join(high_chars, ""), "ISO-8859-1")
    decodings = [
        F.struct(
            _log_likelihood(F.col("codes"), charset, counts).alias("score"),
            F.lit(-preference).alias("preference"),
            F.lit(charset).alias("charset"),
            charsets.decode_single_byte(high_bytes, charset).alias("letters"),
        )
        for preference, charset in enumerate(CANDIDATE_CHARSETS)
    ]
    pages = pages.withColumn("readings", F.array(*decodings)).withColumn(
        "best", F.array_max("readings")
    )
    candidates = [F.col("readings")[i] for i in range(len(CANDIDATE_CHARSETS))]
    likelihood_ratios = [
        F.exp(candidate["score"] - best["score"]) for candidate in candidates
    ]
    matching_ratios = [
        F.when(candidate["letters"] == best["letters"], ratio).otherwise(0.0)
        for candidate, ratio in zip(candidates, likelihood_ratios)
    ]
    valid_utf8_fraction = 1 - (
        F.length(content) - F.octet_length(charsets.lossy_utf8(content))
    ) / F.array_size(high_chars)
    is_mostly_utf8 = valid_utf8_fraction > 0.5
    text = lookup(
        best["charset"],
        {
            charset: charsets.decode_single_byte(content, charset)
            for charset in CANDIDATE_CHARSETS
        },
    )
    text = F.when(is_mostly_utf8, F.make_valid_utf8(content.cast("string"))).otherwise(
        text
    )
    return pages.select(
        "fetch_id",
        F.when(is_mostly_utf8, charsets.UTF_8)
        .otherwise(best["charset"])
        .alias("charset"),
        F.when(is_mostly_utf8, valid_utf8_fraction)
        .otherwise(reduce(add, matching_ratios) / reduce(add, likelihood_ratios))
        .alias("confidence"),
        charsets.scrubbed(text).alias("html"),
    )
