"""Test jobs against hand-calculated results on small synthetic datasets with ties, gaps, nulls and boundary values."""

import math
from datetime import date

import pytest

from fundlake.plans import assets, panel_quality, portfolios, publishing, returns, runs
from fundlake.streaming import monitoring
from fundlake.streaming import panels as panel_streams
from fundlake.vocabulary import AGGREGATE_PORTFOLIOS, TOTAL_LINE, UNIT_VALUES
from tests import builders as b
from tests.support import assert_rows_equal, write_tables

CASES = {}


def register_case(job, expected_rows: list[tuple], **filters) -> None:
    """Register a job's expected output after applying ``filters``, which map column names to allowed values."""
    CASES[job] = filters, expected_rows


def month(period: int) -> date:
    return date(period // 100, period % 100, 1)


def make_amount_load(
    site_id: int,
    load_id: int,
    period: str,
    lines: list[tuple],
    hour: int = 0,
    stem: str = "t",
) -> list[dict]:
    """Build a panel load from (agent, instrument, value[, metric]) tuples. The metric defaults to MMUSD (amount)."""
    normalized_lines = [
        (agent, metric[0] if metric else "MMUSD", label, value)
        for agent, label, value, *metric in lines
    ]
    return b.load(
        load_id,
        period,
        normalized_lines,
        site_id=site_id,
        stem=stem,
        landed_at=b.moment(hour),
    )


def make_fund_a_lines(**values: float | None) -> list[tuple]:
    return [("A", label, value) for label, value in values.items()]


# Site 1: portfolios. Load 4 supersedes load 3 on the load ID tie-breaker, and agent R's amounts sum to zero.
FIRST_LOAD_LINES = [
    *make_fund_a_lines(x=30, y=20, u=20, z=math.nan),
    ("A", "x", 30),
    ("A", None, 5),
    ("TOTAL", "x", 9),
]
PANEL_ROWS = make_amount_load(1, 1, "202401", FIRST_LOAD_LINES)
PANEL_ROWS += make_amount_load(
    1, 2, "202412", make_fund_a_lines(x=50, y=50)
) * 2 + make_amount_load(1, 3, "202501", make_fund_a_lines(x=1))
OTHER_AGENT_LINES = [
    ("P", "x", 20),
    ("P", "w", 80),
    ("P", "q", 0),
    ("Q", "v", 10),
    ("R", "x", 5),
    ("R", "y", -5),
]
PANEL_ROWS += make_amount_load(
    1,
    4,
    "202501",
    [*make_fund_a_lines(x=75, w=50, y=-25), ("A", TOTAL_LINE, 100), *OTHER_AGENT_LINES],
)
register_case(
    portfolios.portfolio_weights,
    [
        (1, "t", "202401", "A", "x", "A", 60.0, 0.6),
        (1, "t", "202401", "A", "y", "A", 20.0, 0.2),
        (1, "t", "202401", "A", "u", "A", 20.0, 0.2),
        (1, "t", "202412", "A", "x", "A", 50.0, 0.5),
        (1, "t", "202412", "A", "y", "A", 50.0, 0.5),
        (1, "t", "202501", "A", "x", "A", 75.0, 0.75),
        (1, "t", "202501", "A", "w", "A", 50.0, 0.5),
        (1, "t", "202501", "A", "y", "A", -25.0, -0.25),
        (1, "t", "202501", "P", "x", None, 20.0, 0.2),
        (1, "t", "202501", "P", "w", None, 80.0, 0.8),
        (1, "t", "202501", "P", "q", None, 0.0, 0.0),
        (1, "t", "202501", "Q", "v", None, 10.0, 1.0),
    ],
    site_id=[1],
)
register_case(
    portfolios.allocation_change_12m,
    [
        (1, "t", "202501", "A", "x", 0.75, 0.6, 15.0, "held"),
        (1, "t", "202501", "A", "y", -0.25, 0.2, -45.0, "held"),
        (1, "t", "202501", "A", "u", 0.0, 0.2, -20.0, "left"),
        (1, "t", "202501", "A", "w", 0.5, 0.0, 50.0, "entered"),
    ],
    site_id=[1],
)
register_case(
    portfolios.portfolio_turnover,
    [
        (1, "t", "202401", "A", 3, 1 / 0.44, None),
        (1, "t", "202412", "A", 2, 2.0, None),
        (1, "t", "202501", "A", 3, 1 / 0.875, 0.75),
        (1, "t", "202501", "P", 3, 1 / 0.68, None),
        (1, "t", "202501", "Q", 1, 1.0, None),
    ],
    site_id=[1],
)
register_case(
    portfolios.portfolio_overlap,
    [
        (1, "t", "202501", "A", "P", 2, 0.7),
        (1, "t", "202501", "A", "Q", 0, 0.0),
        (1, "t", "202501", "P", "Q", 0, 0.0),
    ],
    site_id=[1],
)

# Site 2: period gaps across a year boundary. The invalid period 202413 does not fill a gap.
STEM_PERIODS = [
    ("a", "202411"),
    ("a", "202413"),
    ("a", "202502"),
    ("b", "202412"),
    ("b", "202502"),
    ("c", "202401"),
]
for number, (name, period) in enumerate(STEM_PERIODS):
    PANEL_ROWS += make_amount_load(
        2, 20 + number, period, make_fund_a_lines(x=None), stem=name
    )
register_case(
    panel_quality.panel_period_gaps,
    [(2, "a", "202412", "202501", 2), (2, "b", "202501", "202501", 1)],
    site_id=[2],
)
register_case(
    panel_quality.missing_periods, [(2, "202412", 1), (2, "202501", 2)], site_id=[2]
)

# Site 3: three loads of one table, the last two with the same timestamp.
PANEL_ROWS += make_amount_load(3, 39, "202501", make_fund_a_lines(same=9))
PANEL_ROWS += make_amount_load(
    3,
    31,
    "202501",
    make_fund_a_lines(same=1, moved=2, gone=3, blank=None, filled=None, split=3),
    1,
)
LATEST_LOAD_LINES = [
    *make_fund_a_lines(
        same=1.0000001, moved=-2.5, new=None, blank=math.nan, filled=1, split=1
    ),
    ("A", "split", 2),
]
PANEL_ROWS += make_amount_load(3, 32, "202501", LATEST_LOAD_LINES, 1) * 2
register_case(
    panel_quality.panel_revisions,
    [
        (3, "t", "202501", "A", "MMUSD", "moved", "changed", 2.0, -2.5),
        (3, "t", "202501", "A", "MMUSD", "gone", "removed", 3.0, None),
        (3, "t", "202501", "A", "MMUSD", "new", "added", None, None),
        (3, "t", "202501", "A", "MMUSD", "filled", "changed", None, 1.0),
    ],
    site_id=[3],
)
register_case(
    panel_streams.stream_panel_upsert,
    [(3, "t", "202501", 32, b.moment(1), 7, 5, 7.5000001)],
    site_id=[3],
)

# Sites 4 and 5: tolerance boundary for totals and shares. A difference of 0.05 passes and 0.06 fails.
TOTAL_CHECK_LINES = [
    ("B", "x", 5),
    ("TOTAL", "x", 15.05),
    ("TOTAL", "y", 1.06),
    ("TOTAL", "z", 2),
    ("A", TOTAL_LINE, 10.9),
]
PANEL_ROWS += make_amount_load(
    4, 40, "202501", [*make_fund_a_lines(x=10, y=1), *TOTAL_CHECK_LINES]
)
SHARE_LINES = [
    ("A", label, share, "PCT")
    for label, share in {"x": 25.05, "y": 75.06, "z": 3, TOTAL_LINE: 100}.items()
]
SHARE_LINES += [
    ("A", "y", 30),
    ("A", TOTAL_LINE, 200),
    ("B", TOTAL_LINE, 0),
    ("B", "x", 0),
    ("B", "x", 9, "PCT"),
]
PANEL_ROWS += make_amount_load(
    5, 50, "202501", [*make_fund_a_lines(x=50, y=120), *SHARE_LINES], 1
) + make_amount_load(5, 51, "202501", make_fund_a_lines(x=1, y=None))
register_case(
    panel_quality.panel_total_check,
    [
        (4, "t", "202501", "across", "y", 1.06, 1.0, 0.06),
        (4, "t", "202501", "across", "z", 2.0, 0.0, 2.0),
        (4, "t", "202501", "down", "A", 10.9, 11.0, -0.1),
    ],
    site_id=[4, 5],
)
register_case(
    panel_quality.panel_share_check, [(5, "t", "202501", "A", "y", 150.0, 75.06, 75.0)]
)

# Site 6: y is removed and later re-added. Load 61 is never current because load 62 has the same timestamp.
PANEL_ROWS += make_amount_load(
    6, 60, "202501", make_fund_a_lines(x=1, y=5)
) + make_amount_load(6, 61, "202501", make_fund_a_lines(x=None), 1)
PANEL_ROWS += make_amount_load(
    6, 62, "202501", make_fund_a_lines(x=1), 1
) + make_amount_load(6, 63, "202501", make_fund_a_lines(x=2, y=5), 2)
register_case(
    publishing.panel_history,
    [
        (6, "t", "202501", "A", "MMUSD", "x", b.moment(0), b.moment(2), 60, 1.0),
        (6, "t", "202501", "A", "MMUSD", "x", b.moment(2), None, 63, 2.0),
        (6, "t", "202501", "A", "MMUSD", "y", b.moment(0), b.moment(1), 60, 5.0),
        (6, "t", "202501", "A", "MMUSD", "y", b.moment(2), None, 63, 5.0),
    ],
    site_id=[6],
)
register_case(
    publishing.panel_release,
    [
        (4, "t", "202501", 1, 1, 3, 0, None, 0, "withheld"),
        (5, "t", "202501", 2, 1, 0, 1, 51, 2, "fallback"),
        (6, "t", "202501", 4, 1, 0, 0, 63, 2, "current"),
    ],
    site_id=[4, 5, 6],
)

# Site 1: a negative return in the first month, a duplicate month, missing returns, and a fund with a -100% return.
RETURN_ROWS = b.make_return_sheet(
    1,
    [
        ("2005-06-01", "100", "0"),
        ("2002-09-01", "-50", "10", "-100"),
        ("2003-05-01", "100", "-"),
        ("2003-06-30", "-25", "-"),
        ("2003-06-01", "7", "7"),
        ("2004-06-01", "-", "10"),
    ],
)
register_case(
    returns.index_calendar_sample,
    [(1, 2003, 0.75, None, None, None, None), (1, 2005, 1.5, 1.21, None, None, None)],
)
register_case(
    returns.drawdown_series,
    [
        (1, "A", month(200209), 0.5, 0.5, 0.0),
        (1, "A", month(200305), 1.0, 1.0, 0.0),
        (1, "A", month(200306), 0.75, 1.0, -0.25),
        (1, "A", month(200406), None, None, None),
        (1, "A", month(200506), 1.5, 1.5, 0.0),
    ],
    site_id=[1],
    fund=["A"],
)
register_case(
    panel_streams.stream_fund_growth,
    [
        (1, "A", 4, month(200506), 1.5, 1.5, -0.25),
        (1, "B", 3, month(200506), 1.21, 1.21, 0.0),
        (1, "C", 1, month(200209), 0.0, 0.0, None),
    ],
    site_id=[1],
)

# Site 2: a full year with ties for both the best and worst month, then two months after long gaps.
FULL_YEAR_RETURNS = [
    (f"2024-{month_num:02d}-01", "10" if month_num < 3 else "0")
    for month_num in range(1, 13)
]
RETURN_ROWS += b.make_return_sheet(
    2, [*FULL_YEAR_RETURNS, ("2025-06-01", "-"), ("2027-01-01", "0")]
)
register_case(
    returns.calendar_year_returns,
    [
        (2, "A", 2024, 12, True, 21.0, month(202401), month(202403)),
        (2, "A", 2025, 0, False, None, None, None),
        (2, "A", 2027, 1, False, 0.0, month(202701), month(202701)),
    ],
    site_id=[2],
    fund=["A"],
)
register_case(
    returns.rolling_risk,
    [
        (2, "A", month(202401), None, 1, None),
        (2, "A", month(202402), None, 2, 0.0),
        (2, "A", month(202412), 21.0, 12, 100 * math.sqrt(0.2 / 11)),
        (2, "A", month(202701), None, 12, 10.0),
    ],
    site_id=[2],
    fund=["A"],
    month=[month(202401), month(202402), month(202412), month(202701)],
)

# Site 3: the balance drops to zero and recovers through new contributions. October and December are missing.
RETURN_ROWS += b.make_return_sheet(
    3, [("2025-09-01", "-100", "10"), ("2025-11-01", "100", "-"), ("2026-01-01", "50")]
)
register_case(
    returns.contribution_backtest,
    [
        (3, "A", month(202509), 4, 2, 5.0, 1),
        (3, "B", month(202509), 4, 3, 4.1, 2),
        (3, "E", month(202509), 4, 4, 4.0, 3),
        (3, "A", month(202511), 2, 1, 3.0, 1),
        (3, "B", month(202511), 2, 2, 2.0, 2),
        (3, "E", month(202511), 2, 2, 2.0, 2),
    ],
    site_id=[3],
    fund=["A", "B", "E"],
)

# Site 10: duplicate, blank and unrecognized headers, empty cells, and totals that are off by 0.05 and 0.06.
ASSET_CELLS = b.make_asset_sheet(
    10, "B", [["FECHA", "LUMBRANTE"], ["2024-01-01", "10"]]
) + b.make_asset_sheet(
    10,
    "A",
    [
        ["fecha de corte"],
        ["FECHA ", "lumbra", " Lumbra", " ", "Nordal", "Ñandú", "SISTEMA"],
        ["2024-01-01", "30", "20", "999", "50", "0", "100.05"],
        ["2024-02-01", "-", None, None, "80", "20", "110"],
        ["2025-01-31", "60", "15", None, "25", "0", "100.06"],
        ["2025-02-01", "10", "0", None, "-5", "0", "5"],
    ],
)
HEADER_NAMES = {
    0: "FECHA",
    1: "LUMBRA",
    2: "LUMBRA_2",
    4: "NORDAL",
    5: "ÑANDÚ",
    6: "SISTEMA",
}
register_case(
    assets.asset_headers,
    [(10, "A", col_no, 1, name) for col_no, name in HEADER_NAMES.items()],
    site_id=[10],
    fund=["A"],
)
register_case(
    assets.assets_by_fund,
    [
        (10, "LUMBRA", month(202401), 50.0, 10.0, None, None, None, 60.0),
        (10, "LUMBRA", month(202402), 0.0, None, None, None, None, 0.0),
        (10, "LUMBRA", month(202501), 75.0, None, None, None, None, 75.0),
        (10, "LUMBRA", month(202502), 10.0, None, None, None, None, 10.0),
    ],
    administrator=["LUMBRA"],
)
register_case(
    assets.assets_yoy,
    [
        (10, "LUMBRA", month(202401), 60.0, None, None),
        (10, "LUMBRA", month(202402), 0.0, None, None),
        (10, "LUMBRA", month(202501), 75.0, 60.0, 25.0),
        (10, "LUMBRA", month(202502), 10.0, 0.0, None),
        (10, "NORDAL", month(202401), 50.0, None, None),
        (10, "NORDAL", month(202402), 80.0, None, None),
        (10, "NORDAL", month(202501), 25.0, 50.0, -50.0),
        (10, "NORDAL", month(202502), -5.0, 80.0, -106.25),
    ],
)
register_case(
    assets.assets_reconciliation,
    [
        (10, "A", month(202402), 110.0, 100.0, 20.0, 2, 10.0),
        (10, "A", month(202501), 100.06, 100.0, 0.0, 0, 0.06),
    ],
    site_id=[10],
)
register_case(
    assets.market_shares,
    [
        (10, "A", month(202401), "LUMBRA", 50.0, 50.0, 1, 5000.0),
        (10, "A", month(202401), "NORDAL", 50.0, 50.0, 1, 5000.0),
        (10, "A", month(202402), "NORDAL", 80.0, 100.0, 1, 10000.0),
        (10, "A", month(202501), "LUMBRA", 75.0, 75.0, 1, 6250.0),
        (10, "A", month(202501), "NORDAL", 25.0, 25.0, 2, 6250.0),
        (10, "A", month(202502), "LUMBRA", 10.0, 100.0, 1, 10000.0),
        (10, "B", month(202401), "LUMBRA", 10.0, 100.0, 1, 10000.0),
    ],
)

# Site 11: only fund A has asset data for February and April, and March is missing for all funds.
SYSTEM_HEADER = ["FECHA", "SISTEMA"]
FUND_A_ASSETS = [
    ["2024-01-01", "100"],
    ["2024-02-01", "120"],
    ["2024-04-01", "130"],
    ["2025-01-01", "150"],
]
ASSET_CELLS += b.make_asset_sheet(11, "A", [SYSTEM_HEADER, *FUND_A_ASSETS])
for fund, then, now in [
    ("B", "300", "300"),
    ("C", "200", "250"),
    ("D", "200", "250"),
    ("E", "200", "250"),
]:
    ASSET_CELLS += b.make_asset_sheet(
        11, fund, [SYSTEM_HEADER, ["2024-01-01", then], ["2025-01-01", now]]
    )
RETURN_ROWS += b.make_return_sheet(
    11, [("2024-02-01", "10", "2"), ("2024-03-01", "-50", "2"), ("2024-04-01", "10")]
)
register_case(
    assets.system_yoy,
    [
        (11, "A", month(202401), 100.0, None, None),
        (11, "A", month(202402), 120.0, None, None),
        (11, "A", month(202404), 130.0, None, None),
        (11, "A", month(202501), 150.0, 100.0, 50.0),
        (11, "TOTAL", month(202401), 1000.0, None, None),
        (11, "TOTAL", month(202402), None, None, None),
        (11, "TOTAL", month(202404), None, None, None),
        (11, "TOTAL", month(202501), 1200.0, 1000.0, 20.0),
    ],
    site_id=[11],
    fund=["A", "TOTAL"],
)
register_case(
    assets.net_flows, [(11, "A", month(202402), 1, "SISTEMA", 100.0, 120.0, 10.0, 10.0)]
)
register_case(
    assets.asset_weighted_return,
    [
        (11, month(202402), 2, 400.0, 0.04, 1.04),
        (11, month(202403), 1, 120.0, -0.5, 0.52),
    ],
)

# Site 12: assets double every month. June's zero counts as missing, so fund B has one month too few for a forecast.
DOUBLING_ASSETS = [
    [str(month(202400 + month_num)), str(2**month_num * (month_num != 6))]
    for month_num in range(1, 13)
]
ASSET_CELLS += b.make_asset_sheet(
    12, "A", [SYSTEM_HEADER, *DOUBLING_ASSETS, ["2025-01-01", "8192"]]
)
ASSET_CELLS += b.make_asset_sheet(12, "B", [SYSTEM_HEADER, *DOUBLING_ASSETS])
register_case(
    assets.assets_forecast,
    [
        (12, "A", 1, month(202502), 12, 2.0**14, 4096.0),
        (12, "A", 12, month(202601), 12, 2.0**25, 4096.0),
    ],
    horizon=[1, 12],
)

# Fetches covering every response category, plus one duplicate. The last falls exactly on the next hour boundary.
INDEX_VISIT = b.visit(1, b.table_link("a") * 2 + b.table_link("b"))
FETCHES = [
    b.make_fetch(1, INDEX_VISIT, "a", "err", status=500),
    *[b.make_fetch(2, INDEX_VISIT, "a", "ok", attempt=2, fetched_at=b.moment(0.99))]
    * 2,
    b.make_fetch(3, INDEX_VISIT, "b", None, status=404),
    b.make_fetch(4, INDEX_VISIT, "c", None, status=None, fetched_at=b.moment(1)),
]
DOWNLOADS = [
    b.make_download(1, UNIT_VALUES, "2025", None),
    b.make_download(2, UNIT_VALUES, "2025", None, fund="C", status=404),
]
PAGE_DATASET_KEY = b.SITE_ID, AGGREGATE_PORTFOLIOS
register_case(
    runs.attempt_coverage,
    [
        (*PAGE_DATASET_KEY, "2025", 4, 1, 1, 1, 1, 3, 1, 100 / 3),
        (b.SITE_ID, UNIT_VALUES, "2025", 2, 1, 1, 0, 0, 2, 1, 50.0),
    ],
)
register_case(
    monitoring.stream_fetch_health,
    [
        (*PAGE_DATASET_KEY, b.moment(0), 3, 1, 1, 1, 0, 1, 5),
        (*PAGE_DATASET_KEY, b.moment(1), 1, 0, 0, 0, 1, 0, 0),
    ],
)

VISITED_PERIODS = ["202501", "202502", "202505", "202603"]
VISITS = [
    INDEX_VISIT,
    *[
        b.visit(int(period), b.table_link("a"), period=period)
        for period in VISITED_PERIODS
    ],
]
VISITS.append(
    b.visit(2, b.table_link("a"), period="202502", status=500, fetched_at=b.moment(1))
)
LANDED_STEMS_BY_PERIOD = {"202501": "a", "202502": "a", "202504": "a", "202505": "ab"}
LANDED_FILES = [
    b.make_landed_file(period, stem, "")
    for period, stems in LANDED_STEMS_BY_PERIOD.items()
    for stem in stems
]
register_case(
    monitoring.stream_audit_coverage,
    [
        (*PAGE_DATASET_KEY, "202501", 1, 1, "OK"),
        (*PAGE_DATASET_KEY, "202502", 0, 1, "EMPTY"),
        (*PAGE_DATASET_KEY, "202503", 3, 0, "MISSING"),
        (*PAGE_DATASET_KEY, "202504", 0, 1, "EMPTY"),
        (*PAGE_DATASET_KEY, "202505", 1, 2, "INCOMPLETE"),
    ],
)


@pytest.fixture(scope="module")
def runs_by_job(start_jobs, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        panel_rows=PANEL_ROWS,
        return_rows=RETURN_ROWS,
        asset_cells=ASSET_CELLS,
        administrators=[
            {"name": "LUMBRA", "list_no": 1},
            {"name": "NORDAL", "list_no": 2},
        ],
        index_pages=VISITS,
        table_pages=FETCHES,
        downloads=DOWNLOADS,
        landed_files=LANDED_FILES,
    )
    return start_jobs(data_dir)


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(runs_by_job, job):
    filters, expected_rows = CASES[job]
    result = runs_by_job[job].result()
    assert_rows_equal(
        result.only(
            lambda row: all(row[column] in values for column, values in filters.items())
        ),
        expected_rows,
    )
