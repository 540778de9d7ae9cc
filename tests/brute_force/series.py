"""Sequential reference implementations of the time series jobs for loads, prices and savings."""

import math
from collections import defaultdict
from datetime import date

from fundlake.plans import returns_sql
from tests.brute_force import formats as f
from tests.support import distinct_rows, run_sql


def _get_load_history(data_dir):
    """Yield each table and period with its loads, oldest first, as (landed_at, load_id, row count, values by key)."""
    rows = [
        row
        for row in distinct_rows(data_dir, "panel_rows")
        if f.is_valid_period(row.period)
    ]
    for table_key, table_rows in f.group_by(
        rows, lambda row: (row.site_id, row.stem, row.period)
    ).items():
        loads = []
        for version, load_rows in sorted(
            f.group_by(table_rows, lambda row: (row.landed_at, row.load_id)).items()
        ):
            rows_by_key = f.group_by(
                load_rows, lambda row: (row.agent, row.metric, row.instrument)
            )
            finite_values = {
                key: [row.value for row in group if math.isfinite(_value_or_nan(row))]
                for key, group in rows_by_key.items()
            }
            loads.append((*version, len(load_rows), finite_values))
        yield table_key, loads


def _value_or_nan(row) -> float:
    return math.nan if row.value is None else row.value


def _count_mismatches(values_by_key: dict) -> tuple[int, int]:
    sums = {
        key: sum(values)
        for key, values in values_by_key.items()
        if values and key[2] is not None
    }
    amounts = {
        (agent, label): value
        for (agent, metric, label), value in sums.items()
        if metric == "MMUSD"
    }
    instrument_diffs = defaultdict(float)
    agent_diffs = defaultdict(float)
    for (agent, label), value in amounts.items():
        instrument_diffs[label] += value if agent == "TOTAL" else -value
        agent_diffs[agent] += value if label == "TOTAL ACTIVOS" else -value
    total_diffs = [
        diff for label, diff in instrument_diffs.items() if ("TOTAL", label) in amounts
    ]
    total_diffs += [
        diff
        for agent, diff in agent_diffs.items()
        if (agent, "TOTAL ACTIVOS") in amounts
    ]
    share_diffs = [
        sums[agent, "PCT", label] - 100 * value / amounts[agent, "TOTAL ACTIVOS"]
        for (agent, label), value in amounts.items()
        if (agent, "PCT", label) in sums
        and amounts.get((agent, "TOTAL ACTIVOS"), 0) > 0
    ]
    return sum(abs(round(diff, 2)) > 0.05 for diff in total_diffs), sum(
        abs(round(diff, 6)) > 0.05 for diff in share_diffs
    )


def panel_release(data_dir):
    for table_key, loads in _get_load_history(data_dir):
        valid_loads = [
            load
            for load in loads
            if any(load[3].values()) and _count_mismatches(load[3]) == (0, 0)
        ]
        state = (
            "withheld"
            if not valid_loads
            else "current" if valid_loads[-1] is loads[-1] else "fallback"
        )
        released = valid_loads[-1][1:3] if valid_loads else (None, 0)
        yield *table_key, len(loads), len(loads) - len(valid_loads), *_count_mismatches(
            loads[-1][3]
        ), *released, state


def panel_history(data_dir):
    for table_key, loads in _get_load_history(data_dir):
        open_versions = {}
        for landed_at, load_id, _, values_by_key in [
            *{load[0]: load for load in loads}.values(),
            (None, None, 0, {}),
        ]:
            snapshot = {
                key: round(sum(values), 6) if values else None
                for key, values in values_by_key.items()
                if key[2] is not None
            }
            for key, (valid_from, first_load_id, value) in list(open_versions.items()):
                if (key, value) not in snapshot.items():
                    yield *table_key, *key, valid_from, landed_at, first_load_id, value
                    del open_versions[key]
            open_versions = {
                key: (landed_at, load_id, value) for key, value in snapshot.items()
            } | open_versions


def contribution_backtest(data_dir):
    series = {
        row[:3]: row[3]
        for row in run_sql(data_dir, returns_sql.RETURN_SERIES).fetchall()
    }
    calendar = [
        date(year, month, 1) for year in range(2002, 2026) for month in range(1, 13)
    ][8:]
    results = {}
    for site_id, fund, start in (
        key for key in series if calendar[0] <= key[2] <= calendar[-1]
    ):
        balance = 0.0
        returns = [
            series.get((site_id, fund, month))
            for month in calendar[calendar.index(start) :]
        ]
        for r in returns:
            balance = (balance + 1) * (1 + (r or 0))
        results[site_id, fund, start] = len(returns), returns.count(None), balance
    for (site_id, fund, start), result in results.items():
        outperforming_funds = [
            other
            for other in "ABCDE"
            if results[site_id, other, start][2] - result[2] > 1e-9
        ]
        yield site_id, fund, start, *result, 1 + len(outperforming_funds)
