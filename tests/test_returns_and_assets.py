"""Tests for the returns and assets jobs and their outputs, using hand-calculated expected values."""

from datetime import date

import pytest
from pytest import approx

from fundlake.plans import assets, returns
from fundlake.vocabulary import FUNDS
from tests import builders as b
from tests.support import read_report, read_quarantine_reasons

VOLATILE_RETURNS = ["10", "-5", "2", "-20", "25"]
ADMINISTRATORS = [{"name": "NORTE", "list_no": 1}, {"name": "SUR", "list_no": 2}]


def sheet(percents: list, site_id: int = b.SITE_ID) -> list[dict]:
    return b.make_return_sheet(
        site_id,
        [
            (f"2021-{month:02d}-01", text)
            for month, text in enumerate(percents, start=1)
        ],
    )


def fund_a(df) -> list:
    return sorted(df.filter("fund = 'A'").collect())


@pytest.mark.parametrize(
    ("percents", "expected"),
    [
        (VOLATILE_RETURNS, ["5", "16.55", "58.1", "0.28", "-22.48", "60.0"]),
        ([*VOLATILE_RETURNS, "-"], ["6", "13.61", "58.1", "0.23", "-22.48", "50.0"]),
        (["-10"], ["1", "-71.76", "", "", "0.0", "0.0"]),
    ],
)
def test_fund_kpis_report(spark, tables, out_dir, percents, expected):
    returns.fund_kpis(spark, tables(return_rows=sheet(percents)), out_dir)
    assert [
        list(row.values())[2:]
        for row in read_report(out_dir, "fund_kpis")
        if row["fund"] == "A"
    ] == [expected]


def test_cumulative_return_over_range_is_written_with_half_even_rounding(
    spark, tables, out_dir
):
    data_dir = tables(return_rows=sheet(["50", "3.125", "100", "7"]))
    series = returns.cumulative_return(
        spark, data_dir, out_dir, first_month="202102", last_month="202103"
    )
    assert [row.cumulative_pct for row in fund_a(series)] == [3.125, 106.25]
    assert {
        row["cumulative_pct"] for row in read_report(out_dir, "cumulative_return")
    } == {"3.12", "106.25", ""}


def test_rebased_index_with_custom_base_month(spark, tables, out_dir):
    data_dir = tables(return_rows=sheet(VOLATILE_RETURNS) + sheet(["1"], site_id=5))
    index_rows = fund_a(
        returns.rebased_index(spark, data_dir, out_dir, base_month="202102")
    )
    assert [row.index_value for row in index_rows] == approx([1, 0.969, 0.7752, 0.969])
    assert [row.true_index for row in index_rows] == approx([1, 1.02, 0.816, 1.02])
    assert read_report(out_dir, "sites_without_base_month") == [{"site_id": "5"}]


def test_drawdown_episode_spans_first_decline_to_recovery(spark, tables):
    episodes = fund_a(
        returns.drawdown_episodes(
            spark, tables(return_rows=sheet([*VOLATILE_RETURNS, None, "9", "-1"]))
        )
    )
    assert [row[2:] for row in episodes] == [
        (date(2021, 2, 1), 4, approx(-22.48), date(2021, 4, 1), date(2021, 7, 1)),
        (date(2021, 8, 1), 1, approx(-1), date(2021, 8, 1), None),
    ]


def test_rejected_return_and_asset_rows_are_quarantined(spark, tables, out_dir):
    rows = [("2021-01-01", "1"), ("2021-01-31", "2"), ("Nota", "3")]
    cells = b.make_asset_sheet(1, "A", [("FECHA", "SUR"), *rows]) + b.make_asset_sheet(
        1, "B", [("fecha", "SUR"), *rows]
    )
    data_dir = tables(return_rows=b.make_return_sheet(1, rows), asset_cells=cells)
    assert [
        row.r for row in fund_a(returns.return_series_load(spark, data_dir, out_dir))
    ] == [0.01]
    assert [
        row.assets for row in assets.assets_load(spark, data_dir, out_dir).collect()
    ] == [1]
    assert (
        read_quarantine_reasons(out_dir, "return_rows")
        == read_quarantine_reasons(out_dir, "asset_rows")
        == ["repeated_month", "undated"]
    )
    assert read_report(out_dir, "sheets_without_header") == [
        {"site_id": "1", "fund": "B"}
    ]


def test_assets_summary_excludes_incomplete_workbooks_and_reports_gaps(
    spark, tables, out_dir
):
    sheets = dict.fromkeys(
        FUNDS, [["FECHA", "SISTEMA"], ["2022-06-01", "0"], ["2023-06-01", "0"]]
    ) | {
        "A": [
            ["FECHA", "NORTE", "SUR", "NORTE", "SISTEMA"],
            ["2022-06-01", "100", "50", "10", "160"],
            ["2023-06-01", "120", "-", "12", "132"],
        ],
        "B": [
            ["FECHA", "NORTE", "SISTEMA"],
            ["2022-06-01", "200", "200"],
            ["2023-06-01", "220", "220"],
        ],
    }
    incomplete_sheets = sheets | {
        "A": sheets["A"][1:],
        "B": sheets["B"][:2],
        "C": [["FECHA", "SUR"]],
    }
    workbooks = {1: sheets, 2: incomplete_sheets}
    cells = [
        cell
        for site, book in workbooks.items()
        for fund in FUNDS
        for cell in b.make_asset_sheet(site, fund, book[fund])
    ]
    data_dir = tables(asset_cells=cells, administrators=ADMINISTRATORS)
    summary = assets.assets_summary(spark, data_dir, out_dir, month="202306")
    assert summary.orderBy("position").select(
        "label", "fund_a", "fund_b", "total", "change_pct"
    ).collect() == [
        ("NORTE", 132, 220, 352, approx(13.548387)),
        ("SUR", 0, None, 0, -100),
        ("TOTAL", 132, 220, 352, approx(-2.222222)),
        (
            "Variación total 12 meses (%)",
            approx(-17.5),
            approx(10),
            approx(-2.222222),
            None,
        ),
    ]
    assert [row["position"] for row in read_report(out_dir, "assets_summary")] == [
        "1",
        "2",
        "3",
        "4",
    ]
    gaps = {
        row["fund"]: row["reason"]
        for row in read_report(out_dir, "assets_summary_gaps")
    }
    assert gaps == {"A": "no_header", "B": "month_missing", "C": "no_system_column"}
