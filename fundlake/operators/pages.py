"""Decode, validate and parse fetched table pages, and derive their file names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions import charsets, markup
from fundlake.functions.grids import header_rows, page_grid
from fundlake.functions.numbers import normalise_number_tokens, split_at_numbers
from fundlake.functions.periods import is_period
from fundlake.operators.attempts import is_successful
from fundlake.operators.groups import Groups
from fundlake.operators.links import PUBLICATION_KEYS
from fundlake.operators.versions import get_first_per_key, get_last_per_key

LINK_KEYS = ["index_id", "url"]
URL_KEYS = [*PUBLICATION_KEYS, "url"]
FETCH_COLUMNS = ["fetch_id", "dataset", "period"]
FETCH_ORDER = ["fetched_at", "fetch_id"]
ATTEMPT_ORDER = ["attempt", "fetch_id"]

# Attempt limit per link and minimum page length in characters; shorter pages are error pages or truncated.
MAX_ATTEMPTS = 3
MIN_PAGE_LENGTH = 500

_DECODERS = {
    "auto": charsets.decoded,
    "strict": charsets.strict_utf8,
    "ignore": charsets.lossy_utf8,
}


def is_valid_page() -> Column:
    """Check whether a fetch succeeded and its page meets the minimum length and contains table tags."""
    # Combine the three checks in one regex; separate predicates would each decode the page again.
    table_page_pattern = rf"(?is)\A(?=.*?<table)(?=.*?<tr).{{{MIN_PAGE_LENGTH}}}"
    return is_successful() & charsets.decode_page(F.col("content")).rlike(
        table_page_pattern
    )


def verdict() -> Column:
    """Classify a fetch as ``ok``, ``no_answer``, ``http_error``, ``too_short`` or ``no_table``."""
    return (
        F.when(F.col("status").isNull(), "no_answer")
        .when(~is_successful(), "http_error")
        .when(is_valid_page(), "ok")
        .when(
            F.length(charsets.decode_page(F.col("content"))) >= MIN_PAGE_LENGTH,
            "no_table",
        )
        .otherwise("too_short")
    )


def with_html(fetches: DataFrame) -> DataFrame:
    """Replace the binary ``content`` column with the decoded ``html``."""
    return fetches.withColumn("html", charsets.decode_page(F.col("content"))).drop(
        "content"
    )


def _derive_title_and_slug(pages: DataFrame) -> DataFrame:
    derived_columns = {
        "title": F.col("heading.title"),
        "slug": markup.slug(F.col("heading.plain")),
    }
    return pages.withColumns(derived_columns).drop("heading")


def with_slug(pages: DataFrame) -> DataFrame:
    """Add each page's ``title`` and the file name ``slug`` derived from it."""
    return _derive_title_and_slug(
        pages.withColumn("heading", markup.extract_heading(F.col("html")))
    )


def _validate_grid_spans(pages: DataFrame) -> DataFrame:
    has_invalid_span = header_rows(F.col("grid")).eqNullSafe(0)
    return pages.withColumns(
        {
            "grid": F.when(~has_invalid_span, F.col("grid")),
            "impossible_span": has_invalid_span,
        }
    )


def with_grid(pages: DataFrame) -> DataFrame:
    """Parse each page's first table into ``grid``, which is null if there is no table or ``impossible_span`` is true."""
    return _validate_grid_spans(pages.withColumn("grid", page_grid(F.col("html"))))


def missing_grid_reason(default_reason: str) -> Column:
    """Return the ``reason`` a page has no ``grid``: ``impossible_span`` if flagged, otherwise ``default_reason``."""
    return (
        F.when(F.col("impossible_span"), "impossible_span")
        .otherwise(default_reason)
        .alias("reason")
    )


def with_grid_and_slug(pages: DataFrame) -> DataFrame:
    """Combine :func:`with_grid` and :func:`with_slug` in a single round trip to the Python worker."""
    parsed = pages.withColumns(
        {
            "grid": page_grid(F.col("html")),
            "heading": markup.extract_heading(F.col("html")),
        }
    )
    return _derive_title_and_slug(_validate_grid_spans(parsed))


def get_successful_pages(fetches: DataFrame) -> DataFrame:
    """Return the successful fetches that have content, with the decoded ``html``.

    Duplicates are kept: deduplicating a small downstream result is cheaper than shuffling every page.
    """
    return with_html(fetches.filter(is_successful() & F.col("content").isNotNull()))


def decode(fetches: DataFrame, mode: str = "auto") -> DataFrame:
    """Decode every fetch that has content, returning its text, charset and scrubbed character count.

    ``auto`` detects the charset from the bytes, ``strict`` returns null text for invalid UTF-8, and
    ``ignore`` decodes as UTF-8 and drops invalid bytes.
    """
    if mode not in _DECODERS:
        raise ValueError(f"mode must be one of {', '.join(_DECODERS)}: {mode!r}")
    content, text = F.col("content"), F.col("text")
    charset = (
        charsets.detect_charset(content) if mode == "auto" else F.lit(charsets.UTF_8)
    )
    pages = (
        fetches.filter(content.isNotNull())
        .select("fetch_id", "content")
        .dropDuplicates(["fetch_id"])
    )
    pages = pages.withColumn("text", _DECODERS[mode](content)).select(
        "fetch_id",
        charset.alias("charset"),
        charsets.scrubbed(text).alias("html"),
        F.regexp_count(
            text, F.lit(f"[{''.join(charsets.MOJIBAKE_REPLACEMENTS)}]")
        ).alias("scrubbed"),
    )
    return pages.withColumn("n_chars", F.length("html"))


def normalise_page_numbers(pages: DataFrame) -> DataFrame:
    """Convert locale-formatted numbers in the visible ``html`` text to dot decimals, counting changes in ``changed``."""
    tokenised = pages.withColumn(
        "old", split_at_numbers(F.col("html"), skip=markup.MARKUP_PATTERN)
    )
    tokenised = tokenised.withColumn("new", normalise_number_tokens(F.col("old")))
    changed_flags = F.zip_with("old", "new", lambda old, new: old != new)
    output_columns = {
        "html": F.array_join("new", ""),
        "changed": F.array_size(F.array_remove(changed_flags, False)),
    }
    return tokenised.withColumns(output_columns).drop("old", "new")


def validate_attempts(fetches: DataFrame) -> DataFrame:
    """Return the distinct attempts up to ``MAX_ATTEMPTS``, with their ``verdict`` and without their content."""
    attempts = fetches.filter(F.col("attempt") <= MAX_ATTEMPTS)
    return attempts.select(
        *LINK_KEYS, *ATTEMPT_ORDER, verdict().alias("verdict")
    ).distinct()


def resolve_link_outcomes(attempts: DataFrame) -> DataFrame:
    """Return the first valid attempt per visit and link, or the last attempt's verdict if none is valid."""
    sort_key = F.struct(*ATTEMPT_ORDER)
    links = attempts.groupBy(*LINK_KEYS).agg(
        F.min(F.when(F.col("verdict") == "ok", sort_key)).alias("accepted"),
        F.max_by("verdict", sort_key).alias("last_verdict"),
        F.count("*").alias("tries"),
    )
    outcome = F.when(F.col("accepted").isNotNull(), "ok").otherwise(
        F.col("last_verdict")
    )
    return links.select(
        *LINK_KEYS,
        "accepted.fetch_id",
        "accepted.attempt",
        outcome.alias("verdict"),
        "tries",
    )


def _filter_valid_attempts(fetches: DataFrame) -> DataFrame:
    return fetches.filter((F.col("attempt") <= MAX_ATTEMPTS) & is_valid_page())


def _get_first_attempt_per_link(attempts: DataFrame, *columns: str) -> DataFrame:
    return get_first_per_key(
        attempts.select(*LINK_KEYS, *ATTEMPT_ORDER, *columns), LINK_KEYS, ATTEMPT_ORDER
    ).drop("attempt")


def get_accepted_fetches(fetches: DataFrame, *columns: str) -> DataFrame:
    """Return the first valid attempt per visit and link, with ``index_id``, ``url``, ``fetch_id`` and ``columns``."""
    return _get_first_attempt_per_link(_filter_valid_attempts(fetches), *columns)


def join_links_to_pages(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Left-join links to their accepted pages, adding ``fetch_id`` and ``html`` (null if unmatched)."""
    # The aggregation leaves the pages partitioned and sorted for a sort-merge join; they are never broadcast.
    return with_html(
        links.join(
            get_accepted_fetches(fetches, "content").hint("merge"), LINK_KEYS, "left"
        )
    )


def filter_valid_fetches(fetches: DataFrame) -> DataFrame:
    """Keep the fetches with a valid page and period, regardless of attempt number."""
    return fetches.filter(is_period(F.col("period")) & is_valid_page())


def get_rejected_fetches(fetches: DataFrame) -> DataFrame:
    """Return the distinct fetches that :func:`filter_valid_fetches` rejects, with the ``reason``."""
    reason = F.when(is_period(F.col("period")), verdict()).otherwise("bad_period")
    return (
        fetches.select("fetch_id", *URL_KEYS, reason.alias("reason"))
        .filter(F.col("reason") != "ok")
        .distinct()
    )


def get_latest_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest valid page for each table across all visits."""

    def get_latest_per_url(versions: DataFrame, *_) -> DataFrame:
        return with_html(get_last_per_key(versions, URL_KEYS, FETCH_ORDER))

    valid_fetches = filter_valid_fetches(fetches).select(
        *URL_KEYS, *FETCH_ORDER, "content"
    )
    return (
        get_latest_per_url(valid_fetches)
        if fetches.isStreaming
        else Groups(fetches, URL_KEYS).apply(get_latest_per_url, valid_fetches)
    )


def find_slug_collisions(fetches: DataFrame) -> DataFrame:
    """Find slugs shared by multiple tables in one visit, which would be saved under the same file name."""
    link_slugs = _get_first_attempt_per_link(
        with_slug(with_html(_filter_valid_attempts(fetches))), "title", "slug"
    )
    slug_stats = (
        link_slugs.filter(F.col("slug").isNotNull())
        .groupBy("index_id", "slug")
        .agg(
            F.sort_array(F.collect_list("url")).alias("urls"),
            F.count_distinct("title").alias("titles"),
            (F.count("*") - 1).alias("lost"),
        )
    )
    return slug_stats.filter(F.col("lost") > 0)


def find_pending_links(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the distinct URLs in the current ``links`` that have no accepted page from any visit."""
    distinct_links = links.groupBy(*URL_KEYS).agg(
        F.min("index_id").alias("index_id"), F.min("link_no").alias("link_no")
    )
    fetch_stats = fetches.groupBy(*URL_KEYS).agg(
        F.count_distinct("fetch_id").alias("tries"),
        F.max("fetched_at").alias("last_try"),
    )
    pending_links = distinct_links.join(
        get_accepted_fetches(fetches, *PUBLICATION_KEYS), URL_KEYS, "left_anti"
    )
    return pending_links.join(fetch_stats, URL_KEYS, "left").withColumns(
        {
            "tries": F.coalesce("tries", F.lit(0)),
            "reason": F.when(F.col("tries").isNull(), "never_fetched").otherwise(
                "failed"
            ),
        }
    )
