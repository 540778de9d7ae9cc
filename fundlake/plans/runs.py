"""Dispatch requests to the ingestion jobs and report outstanding work."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake import vocabulary as v
from fundlake.functions.periods import Years, validate_years, in_period_range
from fundlake.operators import attempts, links, pages, requests
from fundlake.operators.downloads import FUND_YEAR_KEYS, SITE_PERIOD_KEYS
from fundlake.operators.links import PUBLICATION_KEYS
from fundlake.operators.published_tables import expand_table_links
from fundlake.plans.file_landing import (
    RowFilter,
    save_balance_archives,
    save_price_archives,
    save_unit_values,
)
from fundlake.plans.page_landing import save_tables, read_linked_tables
from fundlake.sinks.output import JobOutput
from fundlake.sources.tables import read_table

# A handler takes the job output, the input directory, a predicate for its tasks' period range, and the tasks.
# It returns the tasks with a ``landed`` column counting the items ingested for each.
IngestHandler = Callable[[JobOutput, str, Column, DataFrame], DataFrame]


def _make_task_filter(tasks: DataFrame, join_keys: list[str]) -> RowFilter:
    return lambda df: df.join(tasks, join_keys, "left_semi")


def _add_landed_counts(
    tasks: DataFrame, outcomes: DataFrame, join_keys: list[str], count_expr: Column
) -> DataFrame:
    counts = outcomes.groupBy(*join_keys).agg(count_expr.alias("landed"))
    return tasks.join(counts, join_keys, "left").fillna(0, ["landed"])


def _ingest_pages(
    out: JobOutput, data_dir: str, span: Column, tasks: DataFrame
) -> DataFrame:
    index_pages = read_table(out.spark, data_dir, "index_pages").filter(span)
    current_pages = links.get_current_index_pages(index_pages).transform(
        _make_task_filter(tasks, PUBLICATION_KEYS)
    )
    tables = read_linked_tables(
        data_dir,
        current_pages,
        links.is_table_url(v.PAGE_DATASETS) & links.in_index_id_range(index_pages),
    )
    tables = out.stage(tables.drop("grid"))
    save_tables(out, tables, current_pages)
    return _add_landed_counts(
        tasks, expand_table_links(tables), PUBLICATION_KEYS, F.count("fetch_id")
    )


def _ingest_prices(
    out: JobOutput, data_dir: str, span: Column, tasks: DataFrame
) -> DataFrame:
    year = F.substring("period", 1, 4)
    site_year_filter = _make_task_filter(
        tasks.withColumn("year", year), ["site_id", "year"]
    )

    def filter_requested_years(df: DataFrame) -> DataFrame:
        return df.withColumn("year", year).transform(site_year_filter).drop("year")

    outcomes = save_price_archives(
        out,
        read_table(out.spark, data_dir, "downloads").filter(span),
        filter_requested_years,
    )
    return _add_landed_counts(
        tasks,
        outcomes.withColumn("period", year),
        SITE_PERIOD_KEYS,
        F.count_if(F.col("outcome") == "ok"),
    )


def _ingest_balances(
    out: JobOutput, data_dir: str, span: Column, tasks: DataFrame
) -> DataFrame:
    downloads = read_table(out.spark, data_dir, "downloads").filter(span)
    outcomes = save_balance_archives(
        out, downloads, _make_task_filter(tasks, SITE_PERIOD_KEYS)
    )
    return _add_landed_counts(
        tasks, outcomes, SITE_PERIOD_KEYS, F.sum(F.array_size("members"))
    )


def _ingest_unit_values(
    out: JobOutput, data_dir: str, span: Column, tasks: DataFrame
) -> DataFrame:
    downloads = read_table(out.spark, data_dir, "downloads").filter(span)
    outcomes = save_unit_values(
        out, downloads, _make_task_filter(tasks, FUND_YEAR_KEYS)
    )
    return _add_landed_counts(tasks, outcomes, FUND_YEAR_KEYS, F.count("download_id"))


# Ingestion handlers and their datasets. The page datasets share a handler, so they need only one pass over the pages.
_INGEST_HANDLERS: dict[str, tuple[tuple[str, ...], IngestHandler]] = {
    "page": (v.PAGE_DATASETS, _ingest_pages),
    "price": ((v.DAILY_PRICES,), _ingest_prices),
    "balance": ((v.MONTHLY_BALANCES,), _ingest_balances),
    "unit_value": ((v.UNIT_VALUES,), _ingest_unit_values),
}


def _run_pending_tasks(
    out: JobOutput, data_dir: str, tasks: DataFrame, name: str
) -> DataFrame:
    """Run the tasks not yet completed for their latest request, and return all of the handler's recorded outcomes."""
    datasets, handler = _INGEST_HANDLERS[name]
    outcome = F.when(F.col("landed") > 0, "done").otherwise("no_data")
    tasks = tasks.filter(F.col("dataset").isin(*datasets)).drop("requests")
    state_table = out.keyed(f"{name}_tasks", requests.TASK_KEYS)
    task_state = state_table.read(
        tasks.withColumn("landed", F.lit(0).cast("bigint")).withColumn(
            "outcome", outcome
        )
    )
    pending_tasks = out.stage(
        tasks.join(
            task_state.filter(F.col("outcome") == "done"), tasks.columns, "left_anti"
        )
    )
    min_period, max_period = pending_tasks.agg(F.min("period"), F.max("period")).first()
    if min_period is None:
        return task_state
    # The period predicate is pushed down to the scans, so a single-month run skips other months' documents.
    results = handler(
        out, data_dir, in_period_range(min_period, max_period), pending_tasks
    )
    return state_table.upsert(results.withColumn("outcome", outcome))


def _build_site_requests(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    period: str | None,
    years: Years | None,
    fund: str | None,
) -> DataFrame:
    """Build one request per previously fetched site, timestamped now. Raise ``ValueError`` if it is invalid."""
    year_from, year_to = (None, None) if years is None else validate_years(years)
    request_columns = {
        "dataset": F.lit(dataset),
        "period": F.lit(period).cast("string"),
        "year_from": F.lit(year_from).cast("int"),
        "year_to": F.lit(year_to).cast("int"),
        "fund": F.lit(fund).cast("string"),
        "requested_at": F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()),
    }
    if rejected := requests.get_rejected_requests(
        spark.range(1, numPartitions=1).withColumns(request_columns)
    ).first():
        raise ValueError(f"invalid request: {rejected.reason}")
    page_sites, download_sites = (
        read_table(spark, data_dir, name).select("site_id")
        for name in ("index_pages", "downloads")
    )
    return (
        page_sites.union(download_sites)
        .distinct()
        .withColumns(request_columns | {"request_id": F.col("site_id")})
    )


def dispatch_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str | None = None,
    period: str | None = None,
    years: Years | None = None,
    fund: str | None = None,
) -> DataFrame:
    """Deduplicate and run the requested tasks, and return the number of items ingested per task.

    Requests are read from ``run_requests`` unless ``dataset`` is given, in which case that dataset is
    requested from every site for a ``period`` or range of ``years`` (and optionally a ``fund``). Each handler
    processes its tasks in one pass and records their outcomes once its files are written, even if other
    handlers fail. A rerun skips completed tasks unless they have since been requested again.
    """
    if dataset is not None:
        run_requests = _build_site_requests(
            spark, data_dir, dataset, period, years, fund
        )
    elif (period, years, fund) == (None, None, None):
        run_requests = read_table(spark, data_dir, "run_requests")
    else:
        raise ValueError("a period, years or a fund need a dataset")
    with JobOutput(spark, out_dir) as out:
        out.quarantine("requests", requests.get_rejected_requests(run_requests))
        tasks = out.table("requested_tasks").replace(
            requests.get_distinct_tasks(run_requests)
        )
        futures = [
            out.meanwhile(_run_pending_tasks, out, data_dir, tasks, name)
            for name in _INGEST_HANDLERS
        ]
    outcomes = reduce(DataFrame.unionByName, [future.result() for future in futures])
    return tasks.join(outcomes, requests.TASK_KEYS).select(
        *requests.TASK_KEYS, "requests", "landed", "outcome"
    )


def expand_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Expand valid requests into tasks without running them, and quarantine invalid requests."""
    run_requests = read_table(spark, data_dir, "run_requests")
    with JobOutput(spark, out_dir) as out:
        out.quarantine("requests", requests.get_rejected_requests(run_requests))
        return requests.requested_tasks(run_requests).drop("requested_at")


def resume_stopped_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the next run's work list: currently published tables that have never been fetched successfully."""
    current_pages = links.get_current_index_pages(
        read_table(spark, data_dir, "index_pages")
    )
    pending_links = pages.find_pending_links(
        links.extract_published_links(current_pages),
        read_table(spark, data_dir, "table_pages"),
    )
    with JobOutput(spark, out_dir) as out:
        return out.table("work_list").replace(pending_links)


def attempt_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all fetch attempts and report the share of items fetched successfully per dataset and year."""
    table_pages, downloads = (
        read_table(spark, data_dir, name) for name in ("table_pages", "downloads")
    )
    return attempts.compute_yearly_coverage(table_pages, downloads)
