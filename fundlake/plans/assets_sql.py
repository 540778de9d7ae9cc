"""DuckDB SQL equivalents of the asset jobs."""

from fundlake.plans.formats_sql import (
    WHITESPACE_CHARS,
    parse_month_sql,
    parse_number_sql,
)
from fundlake.plans.returns_sql import RETURNS_CTES

_ASSETS_CTES = f"""
sheet_cells AS (
    SELECT site_id, right(sheet, 1) AS fund, row_no, col_no, text,
           min(row_no) FILTER (col_no = 0 AND contains(text, 'FECHA'))
               OVER (PARTITION BY site_id, sheet) AS header_row
    FROM asset_cells WHERE regexp_full_match(sheet, 'Activos Fondo Tipo [A-E]')
),
headings AS (
    SELECT *, upper(trim(text, {WHITESPACE_CHARS})) AS heading,
           row_number() OVER (PARTITION BY site_id, fund, upper(trim(text, {WHITESPACE_CHARS})) ORDER BY col_no) AS n
    FROM sheet_cells WHERE row_no = header_row AND trim(text, {WHITESPACE_CHARS}) <> ''
),
named_columns AS (
    SELECT site_id, fund, col_no, header_row,
           CASE WHEN col_no = 0 THEN 'FECHA' WHEN n > 1 THEN heading || '_' || n ELSE heading END AS name
    FROM headings
),
month_rows AS (
    SELECT site_id, fund, {parse_month_sql("text")} AS month, min(row_no) AS row_no
    FROM sheet_cells WHERE col_no = 0 AND row_no > header_row GROUP BY ALL
),
loaded AS (
    SELECT site_id, fund, month, col_no, name, {parse_number_sql("text")} AS assets
    FROM month_rows JOIN named_columns USING (site_id, fund)
    LEFT JOIN sheet_cells USING (site_id, fund, row_no, col_no)
    WHERE col_no > 0 AND month IS NOT NULL
),
owned AS (
    SELECT l.*, a.name AS administrator FROM loaded l JOIN administrators a ON starts_with(l.name, a.name)
)"""


def _render_per_fund(template: str) -> str:
    return ", ".join(
        template.format(fund=fund, column=f"fund_{fund.lower()}") for fund in "ABCDE"
    )


COLUMN_NAMES = f"WITH {_ASSETS_CTES} FROM named_columns"

MONTHLY_ASSETS = f"WITH {_ASSETS_CTES} FROM loaded"

ASSETS_BY_FUND = f"""
WITH {_ASSETS_CTES}
SELECT site_id, administrator, month,
       {_render_per_fund("sum(coalesce(assets, 0)) FILTER (fund = '{fund}') AS {column}")},
       coalesce(sum(assets), 0) AS total
FROM owned GROUP BY ALL"""

ASSETS_REPORT = f"""
WITH {_ASSETS_CTES},
system_pairs AS (
    SELECT site_id, fund, n.assets AS now, t.assets AS before
    FROM loaded n JOIN loaded t USING (site_id, fund, name)
    WHERE name = 'SISTEMA' AND n.month = DATE '2025-12-01' AND t.month = DATE '2024-12-01'
),
changes AS (
    SELECT site_id,
           {_render_per_fund("max(100 * (now / before - 1)) FILTER (fund = '{fund}' AND before > 0) AS {column}")},
           CASE WHEN count(now + before) = 5 AND sum(before) > 0
                THEN 100 * (sum(now) / sum(before) - 1) END AS total
    FROM system_pairs GROUP BY site_id HAVING count(*) = 5
),
held AS ({ASSETS_BY_FUND}),
lines AS (
    SELECT c.site_id, a.name AS label, a.list_no AS position, {_render_per_fund("n.{column}")},
           coalesce(n.total, 0) AS total,
           CASE WHEN t.total > 0 THEN 100 * (coalesce(n.total, 0) / t.total - 1) END AS change_pct
    FROM changes c JOIN administrators a ON true
    LEFT JOIN held n ON n.site_id = c.site_id AND n.administrator = a.name AND n.month = DATE '2025-12-01'
    LEFT JOIN held t ON t.site_id = c.site_id AND t.administrator = a.name AND t.month = DATE '2024-12-01'
)
FROM lines
UNION ALL
SELECT site_id, 'TOTAL', 8, {_render_per_fund("coalesce(sum(l.{column}), 0)")}, sum(l.total), max(c.total)
FROM lines l JOIN changes c USING (site_id) GROUP BY site_id
UNION ALL
SELECT site_id, 'Variación total 12 meses (%)', 9, {_render_per_fund("{column}")}, total, NULL FROM changes"""

ADMINISTRATOR_GROWTH = f"""
WITH totals AS ({ASSETS_BY_FUND})
SELECT n.site_id, n.administrator, n.month, n.total, t.total AS previous,
       CASE WHEN t.total > 0 THEN 100 * (n.total / t.total - 1) END AS change_pct
FROM totals n LEFT JOIN totals t
  ON t.site_id = n.site_id AND t.administrator = n.administrator AND t.month = n.month - INTERVAL 12 MONTH"""

SYSTEM_GROWTH = f"""
WITH {_ASSETS_CTES},
totals AS (
    SELECT site_id, fund, month, assets FROM loaded WHERE name = 'SISTEMA'
    UNION ALL
    SELECT site_id, 'TOTAL', month, CASE WHEN count(assets) = 5 THEN sum(assets) END
    FROM loaded WHERE name = 'SISTEMA' GROUP BY site_id, month
)
SELECT n.*, t.assets AS previous, CASE WHEN t.assets > 0 THEN 100 * (n.assets / t.assets - 1) END AS change_pct
FROM totals n LEFT JOIN totals t
  ON t.site_id = n.site_id AND t.fund = n.fund AND t.month = n.month - INTERVAL 12 MONTH"""

RECONCILIATION = f"""
WITH {_ASSETS_CTES},
parts AS (
    SELECT *, NOT starts_with(name, 'SISTEMA') AS is_part,
           EXISTS (FROM administrators a WHERE starts_with(l.name, a.name)) AS listed
    FROM loaded l
),
months AS (
    SELECT site_id, fund, month, max(assets) FILTER (name = 'SISTEMA') AS published,
           coalesce(sum(assets) FILTER (is_part), 0) AS summed,
           coalesce(sum(assets) FILTER (is_part AND NOT listed), 0) AS unlisted,
           count(*) FILTER (is_part AND assets IS NULL) AS null_cells
    FROM parts GROUP BY ALL
)
SELECT *, round(published - summed, 2) AS gap FROM months WHERE abs(round(published - summed, 2)) > 0.05"""

MARKET_SHARES = f"""
WITH {_ASSETS_CTES},
held AS (SELECT site_id, fund, month, administrator, round(sum(assets), 6) AS assets FROM owned GROUP BY ALL),
shares AS (
    SELECT *, 100 * assets / sum(assets) OVER (PARTITION BY site_id, fund, month) AS share_pct,
           rank() OVER (PARTITION BY site_id, fund, month ORDER BY assets DESC)::INT AS rank
    FROM held WHERE assets > 0
)
SELECT *, sum(share_pct * share_pct) OVER (PARTITION BY site_id, fund, month) AS hhi FROM shares"""

NET_FLOWS = f"""
WITH {_ASSETS_CTES}, {RETURNS_CTES}
SELECT n.site_id, n.fund, n.month, n.col_no, n.name, p.assets AS opening, n.assets AS closing,
       p.assets * r AS gain, n.assets - p.assets - p.assets * r AS net_flow
FROM loaded n
JOIN loaded p ON (p.site_id, p.fund, p.col_no) = (n.site_id, n.fund, n.col_no)
             AND p.month = n.month - INTERVAL 1 MONTH
JOIN series s ON s.site_id = n.site_id AND s.fund = n.fund AND s.month = n.month
WHERE n.assets + p.assets + r IS NOT NULL"""

SYSTEM_RETURNS = f"""
WITH {_ASSETS_CTES}, {RETURNS_CTES},
months AS (
    SELECT s.site_id, s.month, count(*) AS funds, sum(assets) AS opening,
           sum(assets * r) / sum(assets) AS weighted_return
    FROM series s JOIN loaded l ON l.site_id = s.site_id AND l.fund = s.fund AND l.month = s.month - INTERVAL 1 MONTH
    WHERE name = 'SISTEMA' AND assets > 0 AND r IS NOT NULL GROUP BY ALL
)
SELECT *, product(1 + weighted_return) OVER (PARTITION BY site_id ORDER BY month) AS growth FROM months"""

GROWTH_FORECASTS = f"""
WITH {_ASSETS_CTES},
points AS (
    SELECT *, max(month) OVER (PARTITION BY site_id, fund) AS last_month
    FROM loaded WHERE name = 'SISTEMA' AND assets > 0
),
fits AS (
    SELECT site_id, fund, last_month, count(*) AS months,
           regr_slope(ln(assets), date_diff('month', last_month, month)) AS slope,
           regr_intercept(ln(assets), date_diff('month', last_month, month)) AS level
    FROM points GROUP BY ALL HAVING count(*) >= 12
)
SELECT site_id, fund, horizon, (last_month + to_months(horizon))::DATE AS month, months,
       exp(level + slope * horizon) AS forecast, exp(12 * slope) AS annual_factor
FROM (SELECT *, unnest(range(1, 13))::INT AS horizon FROM fits)"""
