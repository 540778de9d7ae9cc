"""Validate landing requests and expand them into tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake import vocabulary as v
from fundlake.functions import periods

TASK_KEYS = ["site_id", "dataset", "period", "fund"]

_YEARLY_DATASETS = (v.UNIT_VALUES, v.DAILY_PRICES)


def _rejection_reason() -> Column:
    """Return the reason a request is rejected, or null if it is valid."""
    dataset, period, year_from, year_to = map(
        F.col, ("dataset", "period", "year_from", "year_to")
    )
    is_known_dataset = dataset.isin(
        *v.PAGE_DATASETS, *v.FILE_DATASETS, v.ALL_PORTFOLIOS
    )
    is_month = periods.is_period(period)
    return (
        F.when(dataset.isNull() | ~is_known_dataset, "unknown_dataset")
        .when(~F.col("fund").isin(*v.FUNDS), "unknown_fund")
        .when(
            period.isNotNull() & (year_from.isNotNull() | year_to.isNotNull()),
            "period_and_range",
        )
        .when(
            period.isNull() & (year_from.isNull() | year_to.isNull()),
            "no_period_or_range",
        )
        .when(
            ~year_from.between(1000, 9999) | ~year_to.between(1000, 9999),
            "year_out_of_range",
        )
        .when(year_from > year_to, "reversed_range")
        .when(~is_month & ~periods.is_year(period), "malformed_period")
        .when(is_month & dataset.isin(*_YEARLY_DATASETS), "month_of_yearly_dataset")
        .when(
            is_month & (dataset == v.STATEMENTS) & ~periods.closes_quarter(period),
            "not_a_quarter_close",
        )
    )


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid requests with their rejection ``reason``."""
    return requests.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def requested_tasks(requests: DataFrame) -> DataFrame:
    """Expand each valid request into one task per month, quarter end or year, following the dataset's frequency."""
    dataset = F.col("dataset")
    period = F.col("period")
    year = F.col("year")
    portfolio_datasets = F.lit([v.AGGREGATE_PORTFOLIOS, v.DETAILED_PORTFOLIOS])
    years = F.coalesce(
        periods.inclusive_range(F.col("year_from"), F.col("year_to")),
        F.array(periods.extract_year(period)),
    )
    task_periods = (
        F.when(periods.is_period(period), F.array(period))
        .when(dataset.isin(*_YEARLY_DATASETS), F.array(year.cast("string")))
        .when(
            dataset == v.STATEMENTS,
            periods.periods_of_year(year, periods.QUARTER_END_MONTHS),
        )
        .otherwise(periods.periods_of_year(year))
    )
    fund = F.when(
        dataset == v.UNIT_VALUES, F.coalesce("fund", F.lit(v.DEFAULT_FUND))
    ).otherwise("")
    return (
        requests.filter(_rejection_reason().isNull())
        .withColumn(
            "dataset",
            F.explode(
                F.when(dataset == v.ALL_PORTFOLIOS, portfolio_datasets).otherwise(
                    F.array(dataset)
                )
            ),
        )
        .withColumn("year", F.explode(years))
        .withColumn("period", F.explode(task_periods))
        .select(
            "request_id",
            "dataset",
            "period",
            "site_id",
            fund.alias("fund"),
            "requested_at",
        )
    )


def get_distinct_tasks(requests: DataFrame) -> DataFrame:
    """Return one row per task, with its number of ``requests`` and the latest request time."""
    requests_by_task = requested_tasks(requests).groupBy(*TASK_KEYS)
    return requests_by_task.agg(
        F.count("*").alias("requests"), F.max("requested_at").alias("requested_at")
    )
