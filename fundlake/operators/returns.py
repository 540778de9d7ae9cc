"""Parse monthly real returns from sheets and compute growth, drawdown and risk metrics per fund.

Months are first deduplicated with an aggregation, so every window here holds at most one row per
calendar month, regardless of how many rows a site's sheet has.
"""

import math
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundlake.functions.arrays import with_pushdown_barrier, stack_rows
from fundlake.functions.numbers import plain_number, has_multiple_values
from fundlake.functions.periods import date_to_month_index, parse_sheet_month
from fundlake.functions.text import lookup
from fundlake.vocabulary import FUND_LABELS, FUNDS

SERIES_KEYS = ["site_id", "fund"]
MONTHS_PER_YEAR = 12

# Data starts after three title rows and the header; chart ticks are placed in June.
_FIRST_BODY_ROW = 4
_TICK_MONTH = 6

# Drawdowns within _NOISE_TOLERANCE of zero are floating-point noise. _EPSILON is the tolerance
# for comparing two drawdown depths, or a volatility with zero.
_NOISE_TOLERANCE = 1e-12
_EPSILON = 1e-9


def _get_body_rows(return_rows: DataFrame) -> DataFrame:
    body_rows = return_rows.filter(F.col("row_no") >= _FIRST_BODY_ROW)
    return body_rows.withColumn(
        "month", with_pushdown_barrier(parse_sheet_month(F.col("date_text")))
    )


def deduplicate_months(months: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``row_no`` for each site and month.

    Applying ``min_by`` per column allows a hash aggregate; applying it to a whole row would require a sort.
    """
    first_value_aggs = [F.min_by(fund, "row_no").alias(fund) for fund in FUNDS]
    return months.groupBy("site_id", "month").agg(
        F.min("row_no").alias("row_no"), *first_value_aggs
    )


def parse_monthly_returns(return_rows: DataFrame) -> DataFrame:
    """Parse sheet rows into one row per site and ``month``, with ``row_no`` and a fractional return column per fund."""
    fund_returns = [
        (plain_number(F.col(f"ret_{fund.lower()}")) / 100).alias(fund) for fund in FUNDS
    ]
    dated_rows = _get_body_rows(return_rows).filter(F.col("month").isNotNull())
    return deduplicate_months(
        dated_rows.select("site_id", "month", "row_no", *fund_returns)
    )


def get_rejected_rows(return_rows: DataFrame, accepted_rows: DataFrame) -> DataFrame:
    """Return the body rows that are not in ``accepted_rows``, with their rejection ``reason``."""
    rejected_rows = _get_body_rows(return_rows).join(
        accepted_rows, ["site_id", "row_no"], "left_anti"
    )
    return rejected_rows.withColumn(
        "reason", F.when(F.col("month").isNull(), "undated").otherwise("repeated_month")
    )


def unpivot_funds(months: DataFrame) -> DataFrame:
    """Unpivot :func:`parse_monthly_returns` output to one row per site, fund and month with its return ``r``."""
    fund_returns = stack_rows((F.lit(fund), fund) for fund in FUNDS)
    return months.select("*", fund_returns.alias("fund", "r")).select(
        *SERIES_KEYS, "month", "r", "row_no"
    )


def with_return(df: DataFrame, months: DataFrame) -> DataFrame:
    """Add the return ``r`` from :func:`parse_monthly_returns` by site, fund and month; null if there is no match."""
    # Force a sort-merge join rather than a broadcast: the aggregation already partitioned months by the join keys.
    joined = df.join(months.hint("merge"), ["site_id", "month"], "left")
    return joined.select(
        *df.columns,
        lookup(F.col("fund"), {fund: F.col(fund) for fund in FUNDS}).alias("r"),
    )


def build_return_series(months: DataFrame) -> DataFrame:
    """Repartition by site, then apply :func:`unpivot_funds`.

    This shuffles only one row per site and month, and all windows below reuse the partitioning.
    """
    return unpivot_funds(months.repartition("site_id"))


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS).orderBy("month")


def _cumulative_window() -> WindowSpec:
    return _series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_growth(series: DataFrame) -> DataFrame:
    """Add ``growth``, the cumulative product of 1 + r. Months with a null return are skipped and get null growth."""
    r = F.col("r")
    return series.withColumn(
        "growth", F.when(r.isNotNull(), F.product(1 + r).over(_cumulative_window()))
    )


def _with_drawdown(series: DataFrame) -> DataFrame:
    """Add ``growth``, its running ``peak`` and the ``drawdown``. The initial peak is the first growth value, not 1."""
    growth, peak = F.col("growth"), F.col("peak")
    growth_curve = with_growth(series).withColumn(
        "peak", F.when(growth.isNotNull(), F.max(growth).over(_cumulative_window()))
    )
    return growth_curve.withColumn("drawdown", F.when(peak > 0, growth / peak - 1))


def compute_cumulative_returns(series: DataFrame) -> DataFrame:
    """Compute the percentage return since the first month, with the fund's display name and a yearly chart tick."""
    return with_growth(series).select(
        *SERIES_KEYS,
        "month",
        lookup(F.col("fund"), FUND_LABELS).alias("label"),
        (100 * (F.col("growth") - 1)).alias("cumulative_pct"),
        F.when(F.month("month") == _TICK_MONTH, F.year("month").cast("string")).alias(
            "tick"
        ),
    )


def rebase_growth_index(series: DataFrame, base_month: date) -> DataFrame:
    """Compute the growth index from ``base_month`` onwards, for the series that contain that month.

    ``index_value`` only sets the base month to 1, as published charts do, so later months still
    include its return. ``true_index`` divides by the base month's growth.
    """
    is_base_month = F.col("month") == base_month
    growth = F.col("growth")
    growth_curve = with_growth(series.filter(F.col("month") >= base_month))
    growth_curve = growth_curve.withColumns(
        {
            "based": F.first(is_base_month).over(_cumulative_window()),
            "base": F.first(growth).over(_cumulative_window()),
        }
    )
    return growth_curve.filter("based").select(
        *SERIES_KEYS,
        "month",
        F.when(is_base_month, 1.0).otherwise(growth).alias("index_value"),
        F.try_divide(growth, "base").alias("true_index"),
    )


def find_sites_missing_month(return_rows: DataFrame, month: date) -> DataFrame:
    """Return the sites whose sheet has no row for ``month``."""
    sites_with_month = (
        _get_body_rows(return_rows)
        .filter(F.col("month") == month)
        .select("site_id")
        .distinct()
    )
    return (
        return_rows.select("site_id")
        .distinct()
        .join(sites_with_month, "site_id", "left_anti")
    )


def sample_biennially(growth_index: DataFrame) -> DataFrame:
    """Sample :func:`rebase_growth_index` output in June of odd years and pivot to a column per fund."""
    year = F.year("month")
    sampled = growth_index.filter((F.month("month") == _TICK_MONTH) & (year % 2 == 1))
    return sampled.groupBy("site_id", year.alias("year")).agg(
        *[
            F.max(F.when(F.col("fund") == fund, F.col("index_value"))).alias(
                f"index_{fund.lower()}"
            )
            for fund in FUNDS
        ]
    )


def compute_drawdowns(series: DataFrame) -> DataFrame:
    """Compute each month's ``growth``, running ``peak`` and ``drawdown``."""
    drawdown = F.when(F.abs("drawdown") <= _NOISE_TOLERANCE, 0.0).otherwise(
        F.col("drawdown")
    )
    return _with_drawdown(series).select(
        *SERIES_KEYS, "month", "growth", "peak", drawdown.alias("drawdown")
    )


def find_drawdown_episodes(series: DataFrame) -> DataFrame:
    """Return one row per run of consecutive months below the peak; missing returns do not end an episode."""
    drawdown = F.col("drawdown")
    month = F.col("month")
    in_drawdown = drawdown < -_EPSILON
    preceding_window = _series_window().rowsBetween(Window.unboundedPreceding, -1)
    # Gaps and islands: counting the preceding months at a peak gives an episode and its recovery month the same ID.
    runs = (
        compute_drawdowns(series)
        .filter(drawdown.isNotNull())
        .withColumn("run", F.count_if(~in_drawdown).over(preceding_window))
    )
    runs = runs.withColumn(
        "depth", F.min(drawdown).over(Window.partitionBy(*SERIES_KEYS, "run"))
    )
    episodes = runs.groupBy(*SERIES_KEYS, "run").agg(
        F.min(month).alias("start_month"),
        F.count_if(in_drawdown).alias("months"),
        (100 * F.min(drawdown)).alias("depth_pct"),
        F.min(F.when(drawdown - F.col("depth") <= _EPSILON, month)).alias(
            "trough_month"
        ),
        F.max(F.when(~in_drawdown, month)).alias("recovery_month"),
    )
    return episodes.filter(F.col("months") > 0).drop("run")


def compute_performance_kpis(series: DataFrame) -> DataFrame:
    """Compute each fund's annualised return, volatility, their ratio, maximum drawdown and share of positive months.

    A month with a null return counts towards elapsed time but not as a positive month.
    """
    r, month_count = F.col("r"), F.count("*")
    growth = F.coalesce(F.product(1 + r), F.lit(1.0))
    annual_return = F.when(
        growth >= 0, 100 * (F.pow(growth, MONTHS_PER_YEAR / month_count) - 1)
    )
    volatility = 100 * math.sqrt(MONTHS_PER_YEAR) * F.stddev_samp(r)
    return (
        _with_drawdown(series)
        .groupBy(*SERIES_KEYS)
        .agg(
            month_count.alias("months"),
            annual_return.alias("annual_return_pct"),
            volatility.alias("volatility_pct"),
            F.when(volatility >= _EPSILON, annual_return / volatility).alias(
                "efficiency"
            ),
            (100 * F.min("drawdown")).alias("max_drawdown_pct"),
            (100 * F.count_if(r > 0) / month_count).alias("positive_pct"),
        )
    )


def compute_growth_to_date(series: DataFrame) -> DataFrame:
    """Compute each fund's growth, peak and maximum drawdown as of its last month with a return."""
    month_with_return = F.when(F.col("r").isNotNull(), F.col("month"))
    return (
        _with_drawdown(series)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("r").alias("months"),
            F.max(month_with_return).alias("last_month"),
            F.max_by("growth", month_with_return).alias("growth"),
            F.max("peak").alias("peak"),
            F.min("drawdown").alias("max_drawdown"),
        )
    )


def simulate_savings_plans(series: DataFrame, last_month: date) -> DataFrame:
    """Simulate contributing 1 per month from each ``start_month`` through ``last_month``, and ``rank`` funds by balance.

    Missing returns are treated as zero. Each contribution compounds from its own month onwards, so a single
    reverse-chronological pass yields the balances for all start months.
    """
    r = F.col("r")
    month_index = date_to_month_index(F.col("month"))
    end_index = date_to_month_index(F.lit(last_month))
    latest_first_window = Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("month"))
    remaining_months_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    compounded = series.withColumn(
        "worth", F.product(1 + F.coalesce(r, F.lit(0.0))).over(remaining_months_window)
    )
    missing_months_after = (
        F.coalesce(F.lag(month_index).over(latest_first_window), end_index + 1)
        - month_index
        - 1
    )
    compounded = compounded.withColumn(
        "payments",
        F.col("worth")
        + missing_months_after * F.lag("worth", 1, 1.0).over(latest_first_window),
    )
    plans = compounded.select(
        *SERIES_KEYS,
        F.col("month").alias("start_month"),
        (end_index - month_index + 1).alias("paid"),
        (end_index - month_index + 1 - F.count(r).over(remaining_months_window))
        .cast("int")
        .alias("unknown_months"),
        F.sum("payments").over(remaining_months_window).alias("balance"),
    )
    plans = plans.withColumn(
        "rivals",
        F.collect_list("balance").over(Window.partitionBy("site_id", "start_month")),
    )
    higher_balances = F.filter(
        "rivals", lambda peer_balance: peer_balance - F.col("balance") > _EPSILON
    )
    return plans.withColumn("rank", F.array_size(higher_balances) + 1).drop("rivals")


def compute_yearly_returns(series: DataFrame) -> DataFrame:
    """Compute each fund's compounded return and best and worst month per calendar year; ties go to the earliest month."""
    r = F.col("r")

    def get_argmin_month(value: Column) -> Column:
        return F.min(F.when(r.isNotNull(), F.struct(value, "month")))["month"]

    return series.groupBy(*SERIES_KEYS, F.year("month").alias("year")).agg(
        F.count(r).alias("months"),
        (F.count(r) == MONTHS_PER_YEAR).alias("complete"),
        (100 * (F.product(1 + r) - 1)).alias("return_pct"),
        get_argmin_month(-r).alias("best_month"),
        get_argmin_month(r).alias("worst_month"),
    )


def compute_trailing_risk(series: DataFrame) -> DataFrame:
    """Compute the trailing 12-month return and 36-month volatility, using calendar ranges rather than row counts."""
    r = F.col("r")
    month_window = Window.partitionBy(*SERIES_KEYS).orderBy("number")
    window_12m = month_window.rangeBetween(-11, 0)
    window_36m = month_window.rangeBetween(-35, 0)
    has_full_year = F.count(r).over(window_12m) == MONTHS_PER_YEAR
    return series.withColumn("number", date_to_month_index(F.col("month"))).select(
        *SERIES_KEYS,
        "month",
        F.when(has_full_year, 100 * (F.product(1 + r).over(window_12m) - 1)).alias(
            "return_12m_pct"
        ),
        F.count(r).over(window_36m).alias("months_36"),
        (100 * math.sqrt(MONTHS_PER_YEAR) * F.stddev_samp(r).over(window_36m)).alias(
            "volatility_36m_pct"
        ),
    )


def compute_correlations(months: DataFrame) -> DataFrame:
    """Compute the pairwise covariance and correlation of each site's fund returns from wide-format ``months``."""
    x, y = F.col("x"), F.col("y")
    fund_pairs = stack_rows(
        (F.lit(fund_x), F.lit(fund_y), fund_x, fund_y)
        for fund_x, fund_y in combinations(FUNDS, 2)
    )
    observations = months.repartition("site_id").select(
        "site_id", fund_pairs.alias("fund_x", "fund_y", "x", "y")
    )
    observations = observations.withColumns(
        {"x": F.when(y.isNotNull(), x), "y": F.when(x.isNotNull(), y)}
    )
    correlation = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return observations.groupBy("site_id", "fund_x", "fund_y").agg(
        F.count(x).alias("months"),
        F.covar_samp(x, y).alias("covariance"),
        F.when(has_multiple_values(x) & has_multiple_values(y), correlation).alias(
            "correlation"
        ),
    )


def compute_tail_risk(series: DataFrame) -> DataFrame:
    """Compute each fund class's worst monthly return and its 1st and 5th percentiles across all sites.

    The percentiles are approximate, with a rank error of at most 0.01%.
    """
    quantiles = F.percentile_approx("r", [0.01, 0.05], accuracy=10_000)
    return (
        series.filter(F.col("r").isNotNull())
        .groupBy("fund")
        .agg(
            F.count("*").alias("n"),
            F.min("r").alias("worst"),
            quantiles[0].alias("p01"),
            quantiles[1].alias("p05"),
        )
    )
