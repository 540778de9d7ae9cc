"""Tests for the outputs and rerun behaviour of the ingestion jobs."""

from codecs import BOM_UTF8
from itertools import product
from pathlib import Path

import pytest

from fundlake import vocabulary as v
from fundlake.plans import (
    audit,
    file_landing,
    monthly_reports,
    page_landing,
    pages,
    panels,
    runs,
)
from tests import builders as b
from tests.support import (
    read_dicts,
    read_files,
    read_keyed,
    read_report,
    read_quarantine_reasons,
)

TABLES_FOLDER = f"s{b.SITE_ID}/{v.AGGREGATE_PORTFOLIOS}"


def make_one_table_per_period(*periods: str, value: str = "1.234,5") -> dict:
    visits = [
        b.visit(n, b.table_link("a"), period=period) for n, period in enumerate(periods)
    ]
    fetches = [
        b.make_fetch(visit["index_id"], visit, "a", b.page(value=value))
        for visit in visits
    ]
    return {"index_pages": visits, "table_pages": fetches}


def test_pages_are_backed_up_and_tables_written_as_clean_csv(spark, tables, out_dir):
    visit = b.visit(1, "".join(map(b.table_link, "abc")))
    table_html = b.page("Año")
    empty_table_html = b.page(None, "<table><tr></table>")
    fetches = [
        b.make_fetch(1, visit, "a", table_html.encode("latin-1")),
        b.make_fetch(2, visit, "b", empty_table_html),
    ]
    links = page_landing.ingest_aggregate_portfolios(
        spark, tables(index_pages=[visit], table_pages=fetches), out_dir
    )
    assert [row.outcome for row in sorted(links.collect())] == [
        "ok",
        "no_table",
        "failed",
    ]
    assert read_files(f"{out_dir}/files") == {
        f"{TABLES_FOLDER}/2025/html/202503/ano.html": table_html.encode(),
        f"{TABLES_FOLDER}/2025/html/202503/cuadro_02.html": empty_table_html.encode(),
        f"{TABLES_FOLDER}/2025/csv/202503/ano.csv": BOM_UTF8
        + b'Tipo,A,A\nTipo,MMUS$,%Fondo\n"Bonos, 1.000",1234.5,\n',
    }


def test_rerun_overwrites_only_requested_period(spark, tables, out_dir):
    periods = ("202412", "202501", "202502")
    page_landing.ingest_aggregate_portfolios(
        spark,
        tables(**make_one_table_per_period(*periods)),
        out_dir,
        years=(2025, 2025),
    )
    corrected_dir = tables(**make_one_table_per_period(*periods, value="7"))
    assert (
        page_landing.ingest_aggregate_portfolios(
            spark, corrected_dir, out_dir, period="202502"
        ).count()
        == 1
    )
    page_links = read_keyed(out_dir, "page_links")
    assert sorted((row["period"], row["total"]) for row in page_links) == [
        ("202501", 1234.5),
        ("202502", 7.0),
    ]
    assert len(read_files(f"{out_dir}/files")) == 4


def test_panel_and_audit_read_from_landing_dir(spark, tables, out_dir):
    data_dir = tables(**make_one_table_per_period("202501"))
    landing_dir = f"{out_dir}/files"
    page_landing.ingest_aggregate_portfolios(spark, data_dir, out_dir)
    panel = panels.build_long_panel(spark, data_dir, folder=landing_dir)
    panel = panel.select("stem", "agent", "metric", "instrument", "value")
    assert sorted(panel.collect()) == [
        ("cuadro", "A", "MMUSD", "Bonos, 1.000", 1234.5),
        ("cuadro", "A", "PCT", "Bonos, 1.000", None),
    ]
    coverage = audit.audit_coverage(
        spark, data_dir, folder=landing_dir, current_month="202502"
    )
    assert sorted(coverage.select("period", "status").collect()) == [
        ("202501", "OK"),
        ("202502", "EMPTY"),
    ]


def test_ingests_statements_only_for_quarter_ends(spark, tables, out_dir):
    data_dir = tables(
        index_pages=[b.visit(1, "", dataset=v.STATEMENTS, period="202504")]
    )
    with pytest.raises(ValueError, match="quarter"):
        page_landing.ingest_financial_statements(
            spark, data_dir, out_dir, period="202504"
        )
    assert page_landing.ingest_financial_statements(
        spark, data_dir, out_dir, period="2025"
    ).isEmpty()
    assert read_quarantine_reasons(out_dir, "statement_visits") == [
        "not_a_quarter_close"
    ]


def test_writes_unit_values_unmodified_for_requested_fund_and_years(
    spark, tables, out_dir
):
    downloads = [
        b.make_download(1, v.UNIT_VALUES, "2024", b"\xff\r\n"),
        b.make_download(2, v.UNIT_VALUES, "2025", None, status=500),
        b.make_download(3, v.UNIT_VALUES, "2026", b"x"),
        b.make_download(4, v.UNIT_VALUES, "2024", b"x", fund="A"),
    ]
    landed = file_landing.ingest_unit_values(
        spark, tables(downloads=downloads), out_dir, years=(2024, 2025), fund="C"
    )
    assert sorted(landed.select("year", "download_id").collect()) == [
        (2024, 1),
        (2025, None),
    ]
    assert read_files(f"{out_dir}/files") == {
        f"s{b.SITE_ID}/valores_cuota/2024/valores_cuota_C_2024.csv": b"\xff\r\n"
    }


def test_archives_are_backed_up_and_extracted_without_path_traversal(
    spark, tables, tmp_path, out_dir
):
    # Synthetic unsafe member names: path traversal, a name too long for the file system, and a path under a regular file.
    unsafe_names = ["../" * 8 + "evil", str(tmp_path / "evil"), "n" * 300, "d/a.gz/b"]
    archive = b.make_archive(("d/a.gz", "uno"), *[(name, "x") for name in unsafe_names])
    downloads = [
        b.make_download(1, v.DAILY_PRICES, "20240102", archive),
        b.make_download(2, v.DAILY_PRICES, "20240103", b"no zip"),
    ]
    for _ in range(2):
        assert (
            file_landing.ingest_daily_prices(
                spark, tables(downloads=downloads), out_dir
            ).count()
            == 262
        )
    month_dir = f"s{b.SITE_ID}/precios_if/2024/01"
    assert read_files(f"{out_dir}/files") == {
        f"{month_dir}/zip/p20240102.zip": archive,
        f"{month_dir}/zip/p20240103.zip": b"no zip",
        f"{month_dir}/txt/20240102/d/a.gz": b"uno",
    }
    assert not list(tmp_path.parent.rglob("evil"))
    assert [
        len(row["unwritable"])
        for row in read_keyed(out_dir, "price_days")
        if row["unwritable"]
    ] == [2]
    (year_row,) = read_report(out_dir, "price_years")
    assert (year_row["successes"], year_row["failures"], year_row["not_tried"]) == (
        "1",
        "1",
        "260",
    )


def test_ingests_balances_for_requested_period(spark, tables, out_dir):
    archive = b.make_archive(("b.txt", b"\xf1;1\r\n"))
    downloads = [
        b.make_download(n, v.MONTHLY_BALANCES, period, archive)
        for n, period in enumerate(["202401", "202402"])
    ]
    assert (
        file_landing.ingest_monthly_balances(
            spark, tables(downloads=downloads), out_dir, period="202402"
        ).count()
        == 1
    )
    assert read_files(f"{out_dir}/files/s{b.SITE_ID}/balance_d1/2024") == {
        "zip/balance_d1_202402.zip": archive,
        "csv/202402/b.txt": b"\xf1;1\r\n",
    }


def test_restart_skips_completed_tasks_unless_requested_again(spark, tables, out_dir):
    def dispatch(requests, *periods, value):
        data_dir = tables(
            run_requests=requests, **make_one_table_per_period(*periods, value=value)
        )
        tasks = runs.dispatch_requests(spark, data_dir, out_dir)
        assert sorted(
            row.period for row in tasks.collect() if row.outcome == "done"
        ) == list(periods)
        return sorted(
            (row["period"], row["total"]) for row in read_keyed(out_dir, "page_links")
        )

    initial_requests = [
        b.make_request(1, v.AGGREGATE_PORTFOLIOS, "2025"),
        b.make_request(2, "otro", "2025"),
    ]
    rerun_request = b.make_request(
        3, v.ALL_PORTFOLIOS, "202501", requested_at=b.moment(1)
    )
    assert dispatch(initial_requests, "202501", value="1") == [("202501", 1)]
    assert dispatch(initial_requests, "202501", "202502", value="2") == [
        ("202501", 1),
        ("202502", 2),
    ]
    assert dispatch(
        [*initial_requests, rerun_request], "202501", "202502", value="3"
    ) == [("202501", 3), ("202502", 2)]
    assert read_quarantine_reasons(out_dir, "requests") == ["unknown_dataset"]


def test_task_count_excludes_stale_results_from_earlier_runs(spark, tables, out_dir):
    page_landing.ingest_aggregate_portfolios(
        spark, tables(**make_one_table_per_period("202503")), out_dir
    )
    empty_index_dir = tables(
        run_requests=[b.make_request(1, v.AGGREGATE_PORTFOLIOS, "202503")],
        index_pages=[b.visit(9, "")],
    )
    (task,) = runs.dispatch_requests(spark, empty_index_dir, out_dir).collect()
    assert (task.landed, task.outcome) == (0, "no_data")


def test_successful_tasks_are_recorded_when_another_ingestion_fails(
    spark, tables, out_dir
):
    requests = [
        b.make_request(1, v.UNIT_VALUES, "2024"),
        b.make_request(2, v.STATEMENTS, "2024"),
    ]
    data_dir = tables(
        run_requests=requests,
        downloads=[b.make_download(1, v.UNIT_VALUES, "2024", b"x")],
    )
    Path(data_dir, "index_pages.parquet").write_text("made up, and not Parquet")
    with pytest.raises(Exception, match="index_pages"):
        runs.dispatch_requests(spark, data_dir, out_dir)
    assert [row["outcome"] for row in read_keyed(out_dir, "unit_value_tasks")] == [
        "done"
    ]


def test_dispatch_ingests_only_requested_months(spark, tables, out_dir):
    periods = ("202412", "202501", "202502", "202503", "202504")
    archive = b.make_archive(("b.txt", "x"))
    downloads = [
        b.make_download(n, v.MONTHLY_BALANCES, period, archive)
        for n, period in enumerate(periods)
    ]
    requested_tasks = product(
        [v.AGGREGATE_PORTFOLIOS, v.MONTHLY_BALANCES], ["202501", "202503"]
    )
    requests = [b.make_request(n, *task) for n, task in enumerate(requested_tasks)]
    data_dir = tables(
        run_requests=requests,
        downloads=downloads,
        **make_one_table_per_period(*periods),
    )
    assert [
        row.landed for row in runs.dispatch_requests(spark, data_dir, out_dir).collect()
    ] == [1] * 4
    for table_name in ("page_links", "balance_months"):
        assert sorted(row["period"] for row in read_keyed(out_dir, table_name)) == [
            "202501",
            "202503",
        ]


def test_dispatch_accepts_single_request_as_arguments(spark, tables, out_dir):
    data_dir = tables(
        downloads=[
            b.make_download(n, v.UNIT_VALUES, "2024", b"x", fund=fund)
            for n, fund in enumerate("AB")
        ]
    )
    tasks = runs.dispatch_requests(
        spark, data_dir, out_dir, dataset=v.UNIT_VALUES, years=(2024, 2025), fund="B"
    )
    outcomes = sorted(tasks.select("period", "fund", "outcome").collect())
    assert outcomes == [("2024", "B", "done"), ("2025", "B", "no_data")]
    assert len(read_files(f"{out_dir}/files")) == 1


def test_dispatch_rejects_invalid_request_arguments(spark, tables, out_dir):
    with pytest.raises(ValueError, match="unknown_dataset"):
        runs.dispatch_requests(
            spark, tables(), out_dir, dataset="carteras", period="2025"
        )
    assert not Path(out_dir).exists()


def test_invalid_requests_are_quarantined_with_their_reason(spark, tables, out_dir):
    invalid_requests = {
        "unknown_dataset": b.make_request(1, None, "2024"),
        "unknown_fund": b.make_request(2, v.UNIT_VALUES, "2024", fund="c"),
        "period_and_range": b.make_request(3, v.STATEMENTS, "2024", year_to=2024),
        "no_period_or_range": b.make_request(4, v.STATEMENTS, year_from=2024),
        "year_out_of_range": b.make_request(
            5, v.STATEMENTS, year_from=24, year_to=2024
        ),
        "reversed_range": b.make_request(6, v.STATEMENTS, year_from=2025, year_to=2024),
        "malformed_period": b.make_request(7, v.STATEMENTS, " 2024"),
        "month_of_yearly_dataset": b.make_request(8, v.DAILY_PRICES, "202401"),
        "not_a_quarter_close": b.make_request(9, v.STATEMENTS, "202401"),
    }
    assert runs.expand_requests(
        spark, tables(run_requests=invalid_requests.values()), out_dir
    ).isEmpty()
    quarantined = {
        row["reason"]: row["request_id"]
        for row in read_dicts(f"{out_dir}/quarantine/requests")
    }
    assert quarantined == {
        reason: row["request_id"] for reason, row in invalid_requests.items()
    }


def test_resume_overwrites_previous_work_list(spark, tables, out_dir):
    rows_by_table = make_one_table_per_period("202501", "202502")
    assert (
        runs.resume_stopped_runs(
            spark, tables(index_pages=rows_by_table["index_pages"]), out_dir
        ).count()
        == 2
    )
    runs.resume_stopped_runs(spark, tables(**rows_by_table), out_dir)
    assert read_dicts(f"{out_dir}/tables/work_list") == []


def test_rejected_pages_are_quarantined_and_raw_pages_kept(spark, tables, out_dir):
    visit = b.visit(1, "")
    fetches = [
        b.make_fetch(1, visit, "a", None, status=None),
        b.make_fetch(2, visit, "b", b.page(), status=503),
        b.make_fetch(3, visit, "c", "<table><tr><td>corta"),
        b.make_fetch(4, visit, "d", b.page(table="<table>")),
        b.make_fetch(5, visit, "e", b.page(table="<table><tr>")),
        b.make_fetch(6, visit, "f", b.page(), period="2025-3"),
    ]
    data_dir = tables(table_pages=fetches * 2)
    for job in (pages.accepted_pages, pages.table_cells, panels.page_panel):
        job(spark, data_dir, out_dir)
    rejection_reasons = ["http_error", "no_answer", "no_table", "too_short"]
    assert (
        sorted(row["verdict"] for row in read_dicts(f"{out_dir}/quarantine/page_tries"))
        == rejection_reasons
    )
    assert read_quarantine_reasons(out_dir, "page_grids") == ["no_table", "no_table"]
    assert read_quarantine_reasons(out_dir, "pages") == sorted(
        [*rejection_reasons, "no_cells", "bad_period"]
    )
    stored_content = {
        row["fetch_id"]: row["content"]
        for row in read_dicts(f"{out_dir}/tables/raw_pages")
    }
    assert stored_content == {row["fetch_id"]: row["content"] for row in fetches}


def test_fetch_joins_to_its_visit_even_when_periods_differ(spark, tables):
    visit = b.visit(1, b.table_link("a"))
    data_dir = tables(
        index_pages=[visit],
        table_pages=[b.make_fetch(1, visit, "a", b.page(), period="199901")],
    )
    assert (
        page_landing.ingest_aggregate_portfolios(spark, data_dir, period="202503")
        .first()
        .outcome
        == "ok"
    )
    assert monthly_reports.first_table_panel(spark, data_dir, years=2025).count() == 2


def test_extracts_each_member_of_archive_exceeding_batch_size(spark, tables):
    archive = b.make_archive(*[(f"{n}.txt", bytes([n]) * 9_000_000) for n in range(5)])
    downloads = [
        b.make_download(1, v.DAILY_PRICES, "20240102", archive),
        b.make_download(2, v.DAILY_PRICES, "20240103", b.make_archive()),
    ]
    members = file_landing.archive_members(spark, tables(downloads=downloads)).select(
        "download_id", "member_no", "bytes"
    )
    assert sorted(members.collect()) == [(1, n, 9_000_000) for n in range(1, 6)]


def test_oversized_colspan_quarantines_entire_table(spark, tables, out_dir):
    page = b.page(table=f"<table><tr><td>a<td colspan={'9' * 5000}>b")
    assert pages.table_cells(
        spark, tables(table_pages=[b.make_fetch(1, b.visit(1, ""), "a", page)]), out_dir
    ).isEmpty()
    assert read_quarantine_reasons(out_dir, "page_grids") == ["impossible_span"]
