"""DuckDB SQL equivalents of the request expansion and fetch coverage jobs."""

from fundlake.plans.formats_sql import VALID_PERIOD

REQUESTED_TASKS = f"""
WITH grains(asked, dataset, suffix) AS (
    SELECT asked, dataset, unnest(suffixes) FROM (VALUES
        ('valores_cuota', 'valores_cuota', ['']),
        ('precios_if', 'precios_if', ['']),
        ('eeff', 'eeff', ['03', '06', '09', '12'])
    ) t(asked, dataset, suffixes)
    UNION ALL
    SELECT asked, dataset, lpad(unnest(range(1, 13))::VARCHAR, 2, '0') FROM (VALUES
        ('balance_d1', 'balance_d1'),
        ('carteras_inversion', 'carteras_inversion'),
        ('carteras_inversion_agregadas', 'carteras_inversion_agregadas'),
        ('ambos', 'carteras_inversion'),
        ('ambos', 'carteras_inversion_agregadas')
    ) t(asked, dataset)
),
years AS (
    SELECT *, unnest(range(year_from, year_to + 1))::VARCHAR AS year FROM run_requests
    WHERE period IS NULL AND year_from BETWEEN 1000 AND 9999 AND year_to BETWEEN 1000 AND 9999
    UNION ALL
    SELECT *, left(period, 4) FROM run_requests
    WHERE year_from IS NULL AND year_to IS NULL
      AND ({VALID_PERIOD} OR regexp_full_match(period, '[1-9][0-9][0-9][0-9]'))
)
SELECT request_id, g.dataset, year || suffix AS period, site_id,
       CASE WHEN g.dataset = 'valores_cuota' THEN coalesce(y.fund, 'C') ELSE '' END AS fund
FROM years y JOIN grains g ON g.asked = y.dataset
WHERE coalesce(y.fund, 'C') IN ('A', 'B', 'C', 'D', 'E') AND starts_with(year || suffix, coalesce(y.period, ''))"""

ATTEMPT_COVERAGE = """
WITH tries AS (
    SELECT DISTINCT fetch_id AS id, site_id, dataset, period, status, ['page', index_id::VARCHAR, url] AS item
    FROM table_pages
    UNION ALL
    SELECT DISTINCT download_id, site_id, dataset, period, status, ['file', period, fund] FROM downloads
)
SELECT site_id, dataset, left(period, 4) AS year, count(*) AS attempts, count(*) FILTER (status = 200) AS ok,
       count(*) FILTER (status = 404) AS absent, count(*) FILTER (status NOT IN (200, 404)) AS warnings,
       count(*) FILTER (status IS NULL) AS errors, count(DISTINCT item) AS wanted,
       count(DISTINCT item) FILTER (status = 200) AS obtained, 100 * obtained / wanted AS coverage_pct
FROM tries GROUP BY site_id, dataset, left(period, 4)"""
