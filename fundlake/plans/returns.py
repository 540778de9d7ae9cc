"""Fund return and risk jobs, based on each site's sheet of monthly real returns.

Months use the ``YYYYMM`` format, and ranges are inclusive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.periods import period_start_date
from fundlake.operators import regressions, returns
from fundlake.sinks.csv_folders import round_half_even
from fundlake.sinks.output import JobOutput
from fundlake.sources.tables import read_table
from fundlake.vocabulary import FUNDS

# The first full month of the five funds, the start of the five-year chart, and the last month reported.
FIRST_MONTH = "200209"
RECENT_MONTH = "202101"
LAST_MONTH = "202512"


def _read_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.parse_monthly_returns(read_table(spark, data_dir, "return_rows"))


def _read_return_histories(
    spark: SparkSession, data_dir: str, first_month: str, last_month: str
) -> DataFrame:
    in_range = F.col("month").between(
        period_start_date(first_month), period_start_date(last_month)
    )
    return returns.build_return_series(
        _read_monthly_returns(spark, data_dir).filter(in_range)
    )


def return_series_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the sheets into a long-format series per fund, quarantining note rows and duplicate months."""
    return_rows = read_table(spark, data_dir, "return_rows")
    with JobOutput(spark, out_dir) as out:
        series = out.table("return_series").replace(
            returns.unpivot_funds(_read_monthly_returns(spark, data_dir))
        )
        out.quarantine(
            "return_rows",
            returns.get_rejected_rows(
                return_rows, series.filter(F.col("fund") == FUNDS[0])
            ),
        )
        return series


def cumulative_return(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_month: str = RECENT_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Compute each fund's cumulative real return over a range of months, with chart labels."""
    series = returns.compute_cumulative_returns(
        _read_return_histories(spark, data_dir, first_month, last_month)
    )
    with JobOutput(spark, out_dir) as out:
        stored_series = out.table("cumulative_return").replace(series)
        out.report("cumulative_return", round_half_even(stored_series, 2))
        return stored_series


def rebased_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    base_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Rebase each fund's growth index to 1 at ``base_month``, and report sites missing that month."""
    base_date = period_start_date(base_month)
    return_rows = read_table(spark, data_dir, "return_rows")
    index = returns.rebase_growth_index(
        _read_return_histories(spark, data_dir, base_month, last_month), base_date
    )
    with JobOutput(spark, out_dir) as out:
        out.report(
            "sites_without_base_month",
            returns.find_sites_missing_month(return_rows, base_date),
        )
        return out.table("rebased_index").replace(index)


def index_calendar_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    base_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Sample the long-run growth index in June of every odd year, with one column per fund."""
    series = _read_return_histories(spark, data_dir, base_month, last_month)
    return returns.sample_biennially(
        returns.rebase_growth_index(series, period_start_date(base_month))
    )


def fund_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Report each fund's annual return, volatility, efficiency, maximum drawdown and share of positive months."""
    kpis = returns.compute_performance_kpis(
        _read_return_histories(spark, data_dir, first_month, last_month)
    )
    with JobOutput(spark, out_dir) as out:
        stored_kpis = out.table("fund_kpis").replace(kpis)
        out.report("fund_kpis", round_half_even(stored_kpis, 2))
        return stored_kpis


def drawdown_series(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Compute each fund's cumulative growth, running peak and drawdown for every month."""
    return returns.compute_drawdowns(
        _read_return_histories(spark, data_dir, first_month, last_month)
    )


def drawdown_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Return each fund's drawdown episodes with their depth, trough month and recovery month."""
    return returns.find_drawdown_episodes(
        _read_return_histories(spark, data_dir, first_month, last_month)
    )


def calendar_year_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's compounded return and best and worst month per calendar year."""
    return returns.compute_yearly_returns(
        returns.build_return_series(_read_monthly_returns(spark, data_dir))
    )


def rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's trailing 12-month return and 36-month volatility, accounting for missing months."""
    return returns.compute_trailing_risk(
        returns.build_return_series(_read_monthly_returns(spark, data_dir))
    )


def fund_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise covariance and correlation of monthly fund returns within each site."""
    return returns.compute_correlations(_read_monthly_returns(spark, data_dir))


def approx_return_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each fund class's historical monthly value at risk (VaR) across all sites."""
    return returns.compute_tail_risk(
        returns.unpivot_funds(_read_monthly_returns(spark, data_dir))
    )


def fund_style_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each intermediate fund's returns on those of the riskiest and the most conservative fund."""
    return regressions.fit_style_regressions(_read_monthly_returns(spark, data_dir))


def contribution_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Backtest fixed monthly contributions, computing their final value for each fund and start month."""
    return returns.simulate_savings_plans(
        _read_return_histories(spark, data_dir, first_month, last_month),
        period_start_date(last_month),
    )
