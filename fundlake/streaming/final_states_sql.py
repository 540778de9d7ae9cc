"""DuckDB queries for the expected state of the streaming jobs after all input has been processed."""

from fundlake.plans.audit_sql import LANDED_TABLES, MONTHLY_COVERAGE
from fundlake.plans.panels_sql import PANEL_CTES
from fundlake.plans.returns_sql import build_growth_ctes

CURRENT_LOADS = f"""
WITH {PANEL_CTES}
SELECT site_id, stem, period, load_id, landed_at, count(*) AS lines, count(value) AS numbers,
       coalesce(sum(abs(value)), 0) AS total
FROM panel GROUP BY ALL"""

FUND_GROWTH = f"""
WITH {build_growth_ctes("0001-01-01", "9999-12-01")}
SELECT site_id, fund, count(*) AS months, max(month) AS last_month, arg_max(c.growth, month) AS growth,
       max(c.growth) AS peak, min(c.growth / c.peak - 1) FILTER (c.peak > 0) AS max_drawdown
FROM curve c WHERE r IS NOT NULL GROUP BY ALL"""

HOURLY_HEALTH = """
SELECT site_id, dataset, date_trunc('hour', fetched_at) AS hour_start, count(*) AS attempts,
       count(*) FILTER (status = 200) AS ok, count(*) FILTER (status = 404) AS absent,
       count(*) FILTER (status NOT IN (200, 404)) AS warnings, count(*) FILTER (status IS NULL) AS errors,
       count(*) FILTER (attempt > 1) AS retries, coalesce(sum(octet_length(content)), 0)::BIGINT AS bytes
FROM (SELECT DISTINCT * FROM table_pages) GROUP BY ALL"""

LIVE_AUDIT = f"""
SELECT site_id, dataset, period, published, landed, status
FROM ({MONTHLY_COVERAGE})
SEMI JOIN (SELECT site_id, dataset, period FROM index_pages
           UNION SELECT site_id, dataset, period FROM ({LANDED_TABLES})) USING (site_id, dataset, period)"""
