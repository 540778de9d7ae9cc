"""Parse the downloaded files: unit values, instrument prices and balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.archives import is_archive
from fundlake.operators import daily_values, downloads, file_lines, prices, returns
from fundlake.operators.downloads import FUND_YEAR_KEYS, SITE_PERIOD_KEYS
from fundlake.operators.prices import SITE_DAY_KEYS
from fundlake.sinks.layouts import BY_YEAR, PartitionLayout
from fundlake.sinks.output import JobOutput
from fundlake.sources.tables import read_table

_BY_YEAR_AND_MONTH = PartitionLayout(
    {"year": "year(day)", "month": "month(day)"}, gather=True
)


def _read_unit_value_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return downloads.unit_value_files(read_table(spark, data_dir, "downloads"))


def _nullify_archive_content(archives: DataFrame) -> DataFrame:
    return archives.withColumn("content", F.when(~is_archive(), F.col("content")))


def unit_value_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the unit value files into one daily series per fund and administrator, partitioned by year."""
    with JobOutput(spark, out_dir) as out:
        files = out.stage(_read_unit_value_files(spark, data_dir))
        out.quarantine(
            "unit_value_files", file_lines.unreadable_unit_value_files(files)
        )
        table = out.keyed("unit_values", FUND_YEAR_KEYS, BY_YEAR)
        return file_lines.from_earliest_file(
            table.upsert(file_lines.unit_values_by_file(files), examined=files)
        )


def unit_value_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each administrator's monthly return from its unit values and rank administrators within each fund."""
    return daily_values.compute_month_end_returns(
        file_lines.unit_values(_read_unit_value_files(spark, data_dir))
    )


def unit_value_fund_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each fund's monthly return from unit values for reconciliation with the published real returns.

    The inflation implied by the two should be the same across all funds for a given site and month.
    """
    published_returns = returns.parse_monthly_returns(
        read_table(spark, data_dir, "return_rows")
    )
    return daily_values.compute_fund_returns(
        file_lines.unit_values(_read_unit_value_files(spark, data_dir)),
        published_returns,
    )


def unit_value_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total return, volatility, maximum drawdown and share of positive days for each daily series."""
    return daily_values.compute_daily_kpis(
        file_lines.unit_values(_read_unit_value_files(spark, data_dir))
    )


def _upsert_quotes(out: JobOutput, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Upsert the downloaded quotes; return all stored quotes and the downloaded days with their ``outcome``."""
    preferred_downloads = downloads.select_preferred_price_downloads(
        read_table(out.spark, data_dir, "downloads")
    )
    archives = out.stage(
        _nullify_archive_content(downloads.unpack_price_archives(preferred_downloads))
    )
    lines = file_lines.price_lines(archives)
    days = archives.filter(is_archive()).select(*SITE_DAY_KEYS, "outcome")
    out.quarantine("price_lines", file_lines.malformed_lines(lines))
    return (
        out.keyed("prices", SITE_DAY_KEYS, _BY_YEAR_AND_MONTH).upsert(
            file_lines.quotes(lines), examined=days
        ),
        days,
    )


def daily_price_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store daily prices partitioned by year and month, and return each instrument's history with price changes."""
    with JobOutput(spark, out_dir) as out:
        return prices.with_price_changes(_upsert_quotes(out, data_dir)[0])


def valuation_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forward-fill instrument prices over all weekdays, distinguishing holidays, failed loads and missing quotes.

    For each site in the downloads, the series is rebuilt from the quotes and daily outcomes of all runs so far.
    """
    with JobOutput(spark, out_dir) as out:
        quotes, days = _upsert_quotes(out, data_dir)
        sites = out.stage(days.select("site_id").distinct())
        outcomes = out.keyed("price_outcomes", SITE_DAY_KEYS).upsert(days)
        series = prices.forward_fill_quotes(
            quotes.join(sites, "site_id", "left_semi"), outcomes
        )
        return out.keyed("valuation_prices", SITE_DAY_KEYS, _BY_YEAR_AND_MONTH).upsert(
            series, examined=sites
        )


def balance_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store monthly balance lines partitioned by year, and return account totals per fund and across all funds."""
    preferred_downloads = downloads.select_preferred_balance_downloads(
        read_table(spark, data_dir, "downloads")
    )
    with JobOutput(spark, out_dir) as out:
        archives = out.stage(
            _nullify_archive_content(
                downloads.unpack_balance_archives(preferred_downloads)
            )
        )
        lines = file_lines.balance_lines(archives)
        out.quarantine("balance_lines", file_lines.malformed_lines(lines))
        stored = out.keyed("balances", SITE_PERIOD_KEYS, BY_YEAR).upsert(
            file_lines.balances(lines), examined=archives
        )
        return file_lines.account_totals(stored)
