"""DuckDB reference queries for the panel merge and export jobs."""

from fundlake.plans.formats_sql import VALID_PERIOD

PANEL_CTES = f"""
delivered AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value),
           dense_rank() OVER (PARTITION BY site_id, stem, period ORDER BY landed_at DESC, load_id DESC) AS age
    FROM (SELECT DISTINCT * FROM panel_rows WHERE {VALID_PERIOD})
),
panel AS (SELECT * EXCLUDE (age) FROM delivered WHERE age = 1)"""

CURRENT_PANEL = f"WITH {PANEL_CTES} SELECT * EXCLUDE (landed_at) FROM panel"

_FUND_SUMS = ", ".join(
    f"sum(value) FILTER (agent = '{fund}' AND metric = '{metric}') AS {fund.lower()}_{metric.lower()}"
    for fund in "ABCDE"
    for metric in ("MMUSD", "PCT")
)

WIDE_TABLES = f"""
WITH {PANEL_CTES}
SELECT site_id, stem, period, instrument, {_FUND_SUMS}
FROM panel
WHERE instrument IS NOT NULL AND agent IN ('A', 'B', 'C', 'D', 'E') AND metric IN ('MMUSD', 'PCT')
GROUP BY ALL"""
