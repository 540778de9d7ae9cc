"""Tests for the output files and reports of the monthly report jobs."""

from fundlake.plans import monthly_reports
from tests import builders as b
from tests.support import read_files, read_report

SPREADSHEET_PATH = "/genera_xsl2xls.php?id="


def months(
    pages: dict[str, str | None], name: str = "a", path: str = SPREADSHEET_PATH
) -> dict:
    visits = [
        b.visit(n, b.table_link(name, path), period=period)
        for n, period in enumerate(pages)
    ]
    fetches = [
        b.make_fetch(index["index_id"], index, name, pages[index["period"]], path)
        for index in visits
    ]
    return {"index_pages": visits, "table_pages": fetches}


def test_reports_outcome_per_month_and_isolates_failures(spark, tables, out_dir):
    too_wide = b.page(table="<table><tr>" + "<td>1" * 14)
    rows = months(
        {
            "202501": b.page(),
            "202502": None,
            "202503": b.page(table="<table><tr>"),
            "202504": too_wide,
        }
    )
    rows["index_pages"] += [
        b.visit(8, "", period="202505"),
        b.visit(9, "", period="202506", status=500),
    ]
    monthly_reports.fund_portfolio_panel(spark, tables(**rows), out_dir)
    outcomes = read_report(out_dir, "fund_portfolios_outcomes")
    assert sorted(
        (row["period"], row["outcome"], row["reason"]) for row in outcomes
    ) == [
        ("202501", "ok", ""),
        ("202502", "error", "no_page"),
        ("202503", "error", "no_table"),
        ("202504", "error", "unexpected_shape"),
        ("202505", "no_data", "no_link"),
        ("202506", "error", "no_index"),
    ]
    assert [
        row["value"]
        for row in read_report(out_dir, "fund_portfolios/year=2025/month=01")
    ] == ["1234.5"]
    assert (
        read_files(f"{out_dir}/files")[
            f"s{b.SITE_ID}/fund_portfolios/2025/html/table_202501.html"
        ]
        == b.page().encode()
    )


def test_unnamed_columns_can_be_parsed_as_labels(spark, tables):
    table_html = "<table><tr><th>Tipo<th><th>%<tr><td>Bonos<td>2030<td>1,5<tr><td><td>Letras<td>2,5</table>"
    data_dir = tables(**months({"202501": b.page(table=table_html), "202502": None}))

    def collect_values(**options) -> set:
        panel = monthly_reports.fund_portfolio_panel(spark, data_dir, **options)
        return set(panel.select("instrument", "metric", "value").collect())

    assert collect_values() == {
        ("Bonos", "MMUSD", 2030),
        ("Bonos", "PCT", 1.5),
        (None, "PCT", 2.5),
    }
    assert collect_values(unnamed_as_labels=True) == {
        ("Bonos", "PCT", 1.5),
        ("Letras", "PCT", 2.5),
    }
    wide_df = monthly_reports.fund_portfolio_wide(
        spark, data_dir, unnamed_as_labels=True
    )
    fund_a_df = wide_df.select("instrument", "fondo_a_mmusd", "fondo_a_pct")
    assert set(fund_a_df.collect()) == {("Bonos", None, 1.5), ("Letras", None, 2.5)}


def test_append_accumulates_years_across_runs_without_duplicates(
    spark, tables, out_dir
):
    data_dir = tables(**months(dict.fromkeys(["202312", "202401", "202501"], b.page())))
    for years in [(2024, 2024), (2025, 2025), (2025, 2025)]:
        assert (
            monthly_reports.fund_portfolio_panel(
                spark, data_dir, out_dir, years=years, append=True
            ).count()
            == 1
        )
    assert sorted(
        row["period"] for row in read_report(out_dir, "fund_portfolios_appended")
    ) == ["202401", "202501"]


def test_rerun_preserves_absent_months_and_clears_unreadable_months(
    spark, tables, out_dir
):
    initial_dir = tables(
        **months(dict.fromkeys(["202501", "202502", "202503"], b.page(value="1")))
    )
    monthly_reports.fund_portfolio_panel(spark, initial_dir, out_dir)
    rerun_dir = tables(**months({"202502": None, "202503": b.page(value="2")}))
    panel = monthly_reports.fund_portfolio_panel(spark, rerun_dir, out_dir)
    expected = [("202501", 1), ("202503", 2)]
    assert sorted(panel.select("period", "value").collect()) == expected
    assert [
        (row["period"], float(row["value"]))
        for row in read_report(out_dir, "fund_portfolios")
    ] == expected
    assert sorted(
        row["outcome"] for row in read_report(out_dir, "fund_portfolios_outcomes")
    ) == ["error", "ok"]


def test_first_table_panel_partitions_by_year_and_site_and_counts_months(
    spark, tables, out_dir
):
    data_dir = tables(
        **months({"202502": b.page(), "202501": b.page(), "202503": None})
    )
    monthly_reports.first_table_panel(spark, data_dir, out_dir)
    report_rows = read_report(out_dir, f"first_table/year=2025/site={b.SITE_ID}")
    assert [(row["period"], row["metric"]) for row in report_rows] == [
        (period, metric)
        for period in ("202501", "202502")
        for metric in ("MMUSD", "PCT")
    ]
    assert [
        row["months_loaded"] for row in read_report(out_dir, "first_table_months")
    ] == ["2"]


def test_each_fund_has_separate_outcome_and_partition(spark, tables, out_dir):
    index = b.visit(
        1,
        "<table>"
        + "".join(f"<tr><td><td>Fondo {fund}<td>{b.table_link(fund)}" for fund in "AB"),
    )
    data_dir = tables(
        index_pages=[index], table_pages=[b.make_fetch(1, index, "A", b.page())]
    )
    monthly_reports.administrator_portfolio_panel(spark, data_dir, out_dir)
    outcomes = {
        row["part"]: row["outcome"]
        for row in read_report(out_dir, "administrator_portfolios_outcomes")
    }
    assert outcomes == {"A": "ok", "B": "error"} | dict.fromkeys(
        ["C", "D", "E", "TOTAL"], "no_data"
    )
    (record,) = read_report(
        out_dir, "administrator_portfolios/year=2025/month=03/part=A"
    )
    assert (record["fund"], record["period"], record["value"]) == (
        "A",
        "202503",
        "1234.5",
    )


def test_append_unions_columns_by_name_on_schema_drift(spark, tables, out_dir):
    pages = {
        "202501": b.page(table="<table><tr><th>T<th>A.1<th>B<tr><td>x<td>1,5<td>2"),
        "202502": b.page(
            table="<table><tr><th>T<th>B<th>Period<th><tr><td>x<td>3<td>4<td>5"
        ),
    }
    rows = months(pages, "rep3div", b.TABLE_PATH)
    rows["index_pages"].append(other := b.visit(9, b.table_link("rep3div"), site_id=1))
    rows["table_pages"].append(
        b.make_fetch(
            9, other, "rep3div", b.page(table="<table><tr><th>T<th>C, D<tr><td>y<td>6")
        )
    )
    monthly_reports.diversification_report(spark, tables(**rows), out_dir, append=True)
    january_csv = read_files(f"{out_dir}/files")[
        f"s{b.SITE_ID}/diversification/2025/csv/table_202501.csv"
    ]
    assert january_csv.decode("utf-8-sig") == "T,A.1,B,PERIODO\nx,1.5,2.0,202501\n"
    files = read_files(f"{out_dir}/files")
    site_csv, other_csv = (
        files[f"s{site}/diversification/appended.csv"].decode("utf-8-sig")
        for site in (b.SITE_ID, 1)
    )
    assert (
        site_csv
        == "period,line_no,instrument,A.1,B,Period,(column 3)\n202501,0,x,1.5,2.0,,\n202502,0,x,,3.0,4.0,5.0\n"
    )
    assert other_csv == 'period,line_no,instrument,"C, D"\n202503,0,y,6.0\n'
