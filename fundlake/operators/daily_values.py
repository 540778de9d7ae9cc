"""Compute returns and KPIs from daily unit values.

Each series has one row per day, so window partition sizes are bounded by the number of days.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.returns import with_return

SERIES_KEYS = ["site_id", "fund", "administrator"]
_FUND_MONTH_KEYS = ["site_id", "fund", "month"]

TRADING_DAYS_PER_YEAR = 252


def _filter_positive_unit_values(unit_values: DataFrame) -> DataFrame:
    return unit_values.filter(F.col("unit_value") > 0)


def _get_month_end_values(unit_values: DataFrame) -> DataFrame:
    """Return each series' month-end values, with the month-over-month return ``r`` and ``opening`` assets."""
    month_ends = (
        _filter_positive_unit_values(unit_values)
        .groupBy(*SERIES_KEYS, F.trunc("day", "month").alias("month"))
        .agg(
            F.max("day").alias("closing_day"),
            F.max_by("unit_value", "day").alias("closing_value"),
            F.max_by("net_assets", "day").alias("net_assets"),
        )
    )
    month_window = Window.partitionBy(*SERIES_KEYS).orderBy("month")

    def lag_one_month(column: str) -> Column:
        return F.when(
            F.lag("month").over(month_window) == F.add_months("month", -1),
            F.lag(column).over(month_window),
        )

    monthly_return = F.col("closing_value") / lag_one_month("closing_value") - 1
    return month_ends.withColumns(
        {"r": monthly_return, "opening": lag_one_month("net_assets")}
    ).drop("net_assets")


def compute_month_end_returns(unit_values: DataFrame) -> DataFrame:
    """Compute each administrator's return between consecutive month ends and rank it within the fund."""
    rank_window = Window.partitionBy(*_FUND_MONTH_KEYS).orderBy(F.desc_nulls_last("r"))
    rank = F.when(F.col("r").isNotNull(), F.rank().over(rank_window))
    return _get_month_end_values(unit_values).drop("opening").withColumn("rank", rank)


def compute_fund_returns(
    unit_values: DataFrame, published_returns: DataFrame
) -> DataFrame:
    """Compute each fund's monthly return, weighting administrators by opening assets, and join the published return.

    Unit values are nominal and ``published_returns`` are real, so the two imply the month's inflation.
    """
    monthly_return = F.col("r")
    opening = F.col("opening")
    fund_returns = (
        _get_month_end_values(unit_values)
        .filter(monthly_return.isNotNull() & (opening > 0))
        .groupBy(*_FUND_MONTH_KEYS)
        .agg(
            F.count("*").alias("administrators"),
            F.sum(opening).alias("opening"),
            (F.sum(opening * monthly_return) / F.sum(opening)).alias("nominal_return"),
        )
    )
    joined_returns = with_return(fund_returns, published_returns).withColumnRenamed(
        "r", "real_return"
    )
    inflation = F.try_divide(1 + F.col("nominal_return"), 1 + F.col("real_return")) - 1
    return joined_returns.withColumn("implied_inflation", inflation)


def compute_daily_kpis(unit_values: DataFrame) -> DataFrame:
    """Compute total return, annualised volatility, maximum drawdown and percentage of positive days per series."""
    value = F.col("unit_value")
    daily_return = F.col("r")
    day_window = Window.partitionBy(*SERIES_KEYS).orderBy("day")
    running_max = F.max(value).over(
        day_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    daily_metrics = _filter_positive_unit_values(unit_values).withColumns(
        {
            "r": value / F.lag(value).over(day_window) - 1,
            "drawdown": value / running_max - 1,
        }
    )
    return daily_metrics.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("days"),
        (100 * (F.max_by(value, "day") / F.min_by(value, "day") - 1)).alias(
            "total_return_pct"
        ),
        (100 * math.sqrt(TRADING_DAYS_PER_YEAR) * F.stddev_samp(daily_return)).alias(
            "volatility_pct"
        ),
        (100 * F.min("drawdown")).alias("max_drawdown_pct"),
        F.try_divide(100 * F.count_if(daily_return > 0), F.count(daily_return)).alias(
            "positive_pct"
        ),
    )
