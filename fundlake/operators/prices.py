"""Daily price time series. Each ticker has one quote per day, so window size is bounded by the number of days."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundlake.functions.numbers import change_pct
from fundlake.functions.periods import is_weekday
from fundlake.operators.groups import attach_by_salted_join

SITE_DAY_KEYS = ["site_id", "day"]


def _ticker_window() -> WindowSpec:
    return Window.partitionBy("site_id", "ticker").orderBy("day")


def with_price_changes(quotes: DataFrame) -> DataFrame:
    """Add the previous quote's date (``previous_day``) and the percentage price change since then."""
    previous_day, previous_price = (
        F.lag(name).over(_ticker_window()) for name in ("day", "price")
    )
    return quotes.withColumns(
        {
            "previous_day": previous_day,
            "change_pct": change_pct(F.col("price"), previous_price),
        }
    )


def forward_fill_quotes(quotes: DataFrame, download_outcomes: DataFrame) -> DataFrame:
    """Forward-fill each ticker's quotes over weekdays up to its site's last quote date.

    ``state`` says whether the day was quoted or why it was filled, and ``age`` counts the weekdays since
    ``quote_day``. ``download_outcomes`` holds the ``outcome`` for each site and downloaded day.
    """
    day, outcome = F.col("day"), F.col("outcome")
    with_site_end = attach_by_salted_join(quotes, ["site_id"], site_end=F.max(day))
    quote_intervals = with_site_end.withColumn(
        "until", F.coalesce(F.lead(day).over(_ticker_window()) - 1, "site_end")
    )
    weekdays = F.posexplode(F.filter(F.sequence(day, "until"), is_weekday)).alias(
        "age", "day"
    )
    filled = quote_intervals.select(
        "site_id", "ticker", day.alias("quote_day"), "price", "currency", weekdays
    )
    state = (
        F.when(F.col("age") == 0, "quoted")
        .when(outcome == "ok", "not_quoted")
        .when(outcome == "absent", "holiday")
        .otherwise("not_landed")
    )
    columns = ["site_id", "ticker", "day", "quote_day", "price", "currency", "age"]
    return filled.join(download_outcomes, SITE_DAY_KEYS, "left").select(
        *columns, state.alias("state")
    )
