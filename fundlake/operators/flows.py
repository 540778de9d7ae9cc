"""Derive net cash flows and investment gains from assets and returns."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.assets import MARKET_KEYS
from fundlake.operators.returns import MONTHS_PER_YEAR, with_return
from fundlake.vocabulary import SYSTEM

_COLUMN_KEYS = ["site_id", "fund", "col_no"]
_FLOW_COLUMNS = [f"flow_{month}" for month in range(1, MONTHS_PER_YEAR + 1)]

# Search bounds for the monthly growth factor; 40 bisection iterations give a precision of 1e-12.
_LOWEST_FACTOR, _HIGHEST_FACTOR = 0.5, 1.5
_BISECTION_ITERATIONS = 40


def compute_monthly_flows(assets: DataFrame, returns: DataFrame) -> DataFrame:
    """Split each source column's month-over-month change in assets into ``gain`` and ``net_flow``."""
    opening = F.col("opening")
    closing = F.col("closing")
    month_window = Window.partitionBy(*_COLUMN_KEYS).orderBy("month")
    is_consecutive = F.lag("month").over(month_window) == F.add_months("month", -1)
    balances = assets.withColumnRenamed("assets", "closing")
    balances = balances.withColumn(
        "opening", F.when(is_consecutive, F.lag(closing).over(month_window))
    )
    gain = opening * F.col("r")
    balances_with_returns = with_return(
        balances.filter(opening.isNotNull() & closing.isNotNull()), returns
    ).filter(F.col("r").isNotNull())
    return balances_with_returns.select(
        *MARKET_KEYS,
        "col_no",
        "name",
        opening,
        closing,
        gain.alias("gain"),
        (closing - opening - gain).alias("net_flow"),
    )


def compute_system_returns(assets: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each site's monthly return across funds, weighted by opening assets, and its cumulative ``growth``."""
    opening = F.col("assets")
    monthly_return = F.col("r")
    opening_balances = assets.filter(
        (F.col("name") == SYSTEM) & (opening > 0)
    ).withColumn("month", F.add_months("month", 1))
    site_returns = (
        with_return(opening_balances, returns)
        .filter(monthly_return.isNotNull())
        .groupBy("site_id", "month")
        .agg(
            F.count("*").alias("funds"),
            F.sum(opening).alias("opening"),
            (F.sum(opening * monthly_return) / F.sum(opening)).alias("weighted_return"),
        )
    )
    cumulative_window = (
        Window.partitionBy("site_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return site_returns.withColumn(
        "growth", F.product(1 + F.col("weighted_return")).over(cumulative_window)
    )


def compute_irr(flows: DataFrame) -> DataFrame:
    """Compute each year's IRR, as a growth factor, from its opening assets, twelve flows and closing assets.

    Bisection runs within each row as a fold over the step sizes, which avoids repeated passes over the data.
    """
    month = F.month("month")
    yearly_flows = flows.groupBy(
        *_COLUMN_KEYS, F.year("month").alias("year"), "name"
    ).agg(
        F.count("*").alias("months"),
        F.min_by("opening", "month").alias("opening"),
        F.max_by("closing", "month").alias("closing"),
        *[
            F.max(F.when(month == month_no, F.col("net_flow"))).alias(flow_col)
            for month_no, flow_col in enumerate(_FLOW_COLUMNS, start=1)
        ],
    )

    def compute_residual(factor: Column) -> Column:
        return reduce(
            lambda acc, flow_col: acc * factor + F.col(flow_col),
            _FLOW_COLUMNS,
            F.col("opening"),
        ) - F.col("closing")

    def update_lower_bound(lower_bound: Column, step: Column) -> Column:
        return F.when(
            compute_residual(lower_bound + step) < 0, lower_bound + step
        ).otherwise(lower_bound)

    steps = [
        (_HIGHEST_FACTOR - _LOWEST_FACTOR) / 2**n
        for n in range(1, _BISECTION_ITERATIONS + 1)
    ]
    root = (
        F.aggregate(F.lit(steps), F.lit(_LOWEST_FACTOR), update_lower_bound)
        + steps[-1] / 2
    )
    is_bracketed = (compute_residual(F.lit(_LOWEST_FACTOR)) < 0) & (
        compute_residual(F.lit(_HIGHEST_FACTOR)) > 0
    )
    growth_factors = yearly_flows.filter(F.col("months") == MONTHS_PER_YEAR).select(
        *_COLUMN_KEYS,
        "year",
        "name",
        F.when(is_bracketed, root).alias("monthly_factor"),
    )
    return growth_factors.withColumn(
        "annual_factor", F.pow("monthly_factor", MONTHS_PER_YEAR)
    )
