"""DuckDB SQL equivalents of the return jobs."""

from fundlake.plans.formats_sql import parse_month_sql, parse_number_sql

RETURNS_CTES = f"""
dated_returns AS (SELECT *, {parse_month_sql("date_text")} AS month FROM return_rows WHERE row_no >= 4),
return_cells AS (
    SELECT site_id, month, row_no, unnest(['A', 'B', 'C', 'D', 'E']) AS fund,
           unnest([ret_a, ret_b, ret_c, ret_d, ret_e]) AS cell
    FROM (FROM dated_returns WHERE month IS NOT NULL
          QUALIFY row_no = min(row_no) OVER (PARTITION BY site_id, month))
),
series AS (SELECT site_id, fund, month, {parse_number_sql("cell")} / 100 AS r, row_no FROM return_cells)"""


def build_growth_ctes(start_date: str, end_date: str) -> str:
    """Build the CTEs ending in ``curve``: each series' cumulative growth and running peak over a date range."""
    return f"""{RETURNS_CTES},
grown AS (
    SELECT *, CASE WHEN r IS NOT NULL
                   THEN product(1 + r) OVER (PARTITION BY site_id, fund ORDER BY month) END AS growth
    FROM series WHERE month BETWEEN DATE '{start_date}' AND DATE '{end_date}'
),
curve AS (
    SELECT *, CASE WHEN r IS NOT NULL
                   THEN max(growth) OVER (PARTITION BY site_id, fund ORDER BY month) END AS peak
    FROM grown
)"""


_FULL_HISTORY_CTES = build_growth_ctes("2002-09-01", "2025-12-01")

RETURN_SERIES = f"WITH {RETURNS_CTES} FROM series"

CUMULATIVE_RETURNS = f"""
WITH {build_growth_ctes("2021-01-01", "2025-12-01")}
SELECT site_id, fund, month,
       'Fondo ' || fund || ' ' || CASE fund WHEN 'A' THEN 'Más riesgoso' WHEN 'B' THEN 'Riesgoso'
           WHEN 'C' THEN 'Intermedio' WHEN 'D' THEN 'Conservador' ELSE 'Más conservador' END AS label,
       100 * (growth - 1) AS cumulative_pct,
       CASE WHEN month(month) = 6 THEN year(month)::VARCHAR END AS tick
FROM curve"""

REBASED_INDEX = f"""
WITH {_FULL_HISTORY_CTES}
SELECT site_id, fund, c.month, CASE WHEN c.month = base.month THEN 1 ELSE c.growth END AS index_value,
       c.growth / nullif(base.growth, 0) AS true_index
FROM curve c JOIN (FROM curve WHERE month = DATE '2002-09-01') base USING (site_id, fund)"""

BIENNIAL_INDEX = f"""
SELECT site_id, year(month)::INT AS year,
       {", ".join(f"max(index_value) FILTER (fund = '{fund}') AS index_{fund.lower()}" for fund in "ABCDE")}
FROM ({REBASED_INDEX}) WHERE month(month) = 6 AND year(month) % 2 = 1 GROUP BY ALL"""

FUND_INDICATORS = f"""
WITH {_FULL_HISTORY_CTES},
funds AS (
    SELECT site_id, fund, count(*) AS months, coalesce(product(1 + r), 1) AS total,
           100 * sqrt(12) * stddev_samp(r) AS volatility_pct,
           100 * min(growth / peak - 1) FILTER (peak > 0) AS max_drawdown_pct,
           100 * count(*) FILTER (r > 0) / count(*) AS positive_pct
    FROM curve GROUP BY ALL
)
SELECT site_id, fund, months,
       CASE WHEN total >= 0 THEN 100 * (pow(total, 12 / months) - 1) END AS annual_return_pct, volatility_pct,
       CASE WHEN volatility_pct >= 1e-9 THEN annual_return_pct / volatility_pct END AS efficiency,
       max_drawdown_pct, positive_pct
FROM funds"""

DRAWDOWNS = f"""
WITH {_FULL_HISTORY_CTES}
SELECT site_id, fund, month, growth, peak,
       CASE WHEN peak > 0 THEN if(abs(growth / peak - 1) <= 1e-12, 0, growth / peak - 1) END AS drawdown
FROM curve"""

DRAWDOWN_EPISODES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER months AS place, lead(month) OVER months AS next_month
    FROM ({DRAWDOWNS}) WHERE drawdown IS NOT NULL
    WINDOW months AS (PARTITION BY site_id, fund ORDER BY month)
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY site_id, fund ORDER BY month) AS run
    FROM numbered WHERE drawdown < -1e-9
),
depths AS (SELECT *, min(drawdown) OVER (PARTITION BY site_id, fund, run) AS depth FROM runs)
SELECT site_id, fund, min(month) AS start_month, count(*) AS months, 100 * min(drawdown) AS depth_pct,
       min(month) FILTER (drawdown - depth <= 1e-9) AS trough_month,
       last(next_month ORDER BY month) AS recovery_month
FROM depths GROUP BY site_id, fund, run"""

YEARLY_RETURNS = f"""
WITH {RETURNS_CTES}
SELECT site_id, fund, year(month)::INT AS year, count(r) AS months, count(r) = 12 AS complete,
       100 * (product(1 + r) - 1) AS return_pct,
       first(month ORDER BY r DESC, month) FILTER (r IS NOT NULL) AS best_month,
       first(month ORDER BY r, month) FILTER (r IS NOT NULL) AS worst_month
FROM series GROUP BY ALL"""

TRAILING_RISK = f"""
WITH {RETURNS_CTES}
SELECT site_id, fund, month,
       CASE WHEN count(r) OVER one_year = 12 THEN 100 * (product(1 + r) OVER one_year - 1) END AS return_12m_pct,
       count(r) OVER three_years AS months_36,
       100 * sqrt(12) * stddev_samp(r) OVER three_years AS volatility_36m_pct
FROM series
WINDOW one_year AS (PARTITION BY site_id, fund ORDER BY month RANGE INTERVAL 11 MONTH PRECEDING),
       three_years AS (PARTITION BY site_id, fund ORDER BY month RANGE INTERVAL 35 MONTH PRECEDING)"""

FUND_CORRELATIONS = f"""
WITH {RETURNS_CTES},
pairs AS (
    SELECT site_id, x.fund AS fund_x, y.fund AS fund_y, x.r + 0 * y.r AS x, y.r + 0 * x.r AS y
    FROM series x JOIN series y USING (site_id, month) WHERE x.fund < y.fund
)
SELECT site_id, fund_x, fund_y, count(x) AS months, covar_samp(x, y) AS covariance,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL"""
