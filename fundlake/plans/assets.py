"""Jobs that analyze assets under management from the sites' workbooks, alone or joined with returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.periods import period_start_date
from fundlake.operators import asset_sheets, assets, flows, regressions, returns
from fundlake.plans.returns import LAST_MONTH
from fundlake.sinks.csv_folders import round_half_even
from fundlake.sinks.output import JobOutput
from fundlake.sources.tables import read_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return asset_sheets.parse_sheet_rows(read_table(spark, data_dir, "asset_cells"))


def _read_monthly_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return asset_sheets.extract_monthly_assets(_rows(spark, data_dir))


def _read_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.parse_monthly_returns(read_table(spark, data_dir, "return_rows"))


def _read_roster(spark: SparkSession, data_dir: str) -> assets.AdministratorLookup:
    return assets.AdministratorLookup(read_table(spark, data_dir, "administrators"))


def asset_headers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract column names from each fund sheet's header row, and report sheets without a header."""
    headers = _rows(spark, data_dir).filter(F.col("role").isin("header", "no_header"))
    with JobOutput(spark, out_dir) as out:
        headers = out.table("sheet_headers").replace(
            headers.drop("month", "text", "cells")
        )
        out.report("sheets_without_header", asset_sheets.sheets_without_header(headers))
        return asset_sheets.extract_column_names(headers)


def assets_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the fund sheets into one long-format table, quarantining undated rows and duplicate months."""
    with JobOutput(spark, out_dir) as out:
        rows = out.stage(_rows(spark, data_dir))
        out.report("sheets_without_header", asset_sheets.sheets_without_header(rows))
        out.quarantine("asset_rows", asset_sheets.find_skipped_rows(rows))
        return out.table("assets").replace(asset_sheets.extract_monthly_assets(rows))


def assets_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str = LAST_MONTH
) -> DataFrame:
    """Write the assets report for ``month`` by administrator and fund, with totals and year-over-year changes.

    Workbooks missing required data are excluded and reported with the reason.
    """
    month_start = period_start_date(month)
    with JobOutput(spark, out_dir) as out:
        rows = out.stage(
            _rows(spark, data_dir).filter(
                (F.col("role") == "header") | assets.is_report_month(month_start)
            )
        )
        monthly_assets = asset_sheets.extract_monthly_assets(rows)
        cells = read_table(spark, data_dir, "asset_cells")
        out.report(
            "assets_summary_gaps",
            assets.find_summary_gaps(
                cells,
                asset_sheets.extract_column_names(rows),
                monthly_assets,
                month_start,
            ),
        )
        summary = out.table("assets_summary").replace(
            assets.build_summary(
                monthly_assets, _read_roster(spark, data_dir), month_start
            )
        )
        out.report(
            "assets_summary", round_half_even(summary, 2).orderBy("site_id", "position")
        )
        return summary


def assets_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each administrator's assets by fund, as in the summary report but for every month."""
    return assets.pivot_by_fund(
        _read_monthly_assets(spark, data_dir), _read_roster(spark, data_dir)
    )


def assets_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each administrator's total assets and year-over-year change for every month."""
    return assets.compute_administrator_growth(
        _read_monthly_assets(spark, data_dir), _read_roster(spark, data_dir)
    )


def system_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in the published system total, per fund and overall, for every month."""
    return assets.compute_system_growth(_read_monthly_assets(spark, data_dir))


def assets_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months where a fund's published total differs from the sum of its administrators' assets."""
    return assets.reconcile_totals(
        _read_monthly_assets(spark, data_dir), _read_roster(spark, data_dir)
    )


def market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each administrator's market share and rank per fund and month, plus market concentration (HHI)."""
    return assets.compute_market_shares(
        _read_monthly_assets(spark, data_dir), _read_roster(spark, data_dir)
    )


def assets_forecast(
    spark: SparkSession, data_dir: str, *, horizons: int = 12
) -> DataFrame:
    """Fit a growth trend to each fund's system assets and project it ``horizons`` months ahead."""
    return regressions.forecast_asset_growth(
        _read_monthly_assets(spark, data_dir), horizons
    )


def net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's change in assets into investment gain or loss and implied net contributions."""
    return flows.compute_monthly_flows(
        _read_monthly_assets(spark, data_dir), _read_monthly_returns(spark, data_dir)
    )


def asset_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the system-wide monthly return, weighted by each fund's opening assets, and its cumulative growth."""
    return flows.compute_system_returns(
        _read_monthly_assets(spark, data_dir), _read_monthly_returns(spark, data_dir)
    )


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the internal rate of return (IRR) from net flows for each fund, sheet column and full year."""
    return flows.compute_irr(net_flows(spark, data_dir))
