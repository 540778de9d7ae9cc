"""DuckDB reference queries for the panel data quality checks."""

from fundlake.plans.panels_sql import PANEL_CTES

REVISIONS = f"""
WITH {PANEL_CTES},
figures AS (
    SELECT site_id, stem, period, agent, metric, instrument, age, round(sum(value), 6) AS value
    FROM delivered SEMI JOIN (FROM delivered WHERE age = 2) USING (site_id, stem, period)
    WHERE instrument IS NOT NULL GROUP BY ALL
)
SELECT site_id, stem, period, agent, metric, instrument,
       CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.value AS old_value, n.value AS new_value
FROM (FROM figures WHERE age = 1) n FULL JOIN (FROM figures WHERE age = 2) o
     USING (site_id, stem, period, agent, metric, instrument)
WHERE o.age IS NULL OR n.age IS NULL OR o.value IS DISTINCT FROM n.value"""

PERIOD_GAPS = f"""
WITH {PANEL_CTES},
months AS (SELECT DISTINCT site_id, stem, try_strptime(period, '%Y%m') AS month FROM delivered),
steps AS (SELECT *, lead(month) OVER (PARTITION BY site_id, stem ORDER BY month) AS next_month FROM months)
SELECT site_id, stem, strftime(month + INTERVAL 1 MONTH, '%Y%m') AS gap_from,
       strftime(next_month - INTERVAL 1 MONTH, '%Y%m') AS gap_to,
       (date_diff('month', month, next_month) - 1)::INT AS months
FROM steps WHERE date_diff('month', month, next_month) > 1"""

MONTHS_TO_REFETCH = f"""
WITH {PANEL_CTES},
expected AS (
    SELECT site_id, stem, strftime(unnest(range(first_month, last_month, INTERVAL 1 MONTH)), '%Y%m') AS period
    FROM (SELECT site_id, stem, strptime(min(period), '%Y%m') AS first_month,
                 strptime(max(period), '%Y%m') AS last_month
          FROM delivered GROUP BY ALL)
)
SELECT site_id, period, count(*) AS tables
FROM expected ANTI JOIN delivered USING (site_id, stem, period) GROUP BY ALL"""

TOTAL_BREAKS = f"""
WITH {PANEL_CTES},
amounts AS (FROM panel WHERE metric = 'MMUSD' AND instrument IS NOT NULL AND value IS NOT NULL),
checks AS (
    SELECT site_id, stem, period, 'across' AS direction, instrument AS label,
           sum(value) FILTER (agent = 'TOTAL') AS published,
           coalesce(sum(value) FILTER (agent <> 'TOTAL'), 0) AS summed
    FROM amounts GROUP BY ALL
    UNION ALL
    SELECT site_id, stem, period, 'down', agent, sum(value) FILTER (instrument = 'TOTAL ACTIVOS'),
           coalesce(sum(value) FILTER (instrument <> 'TOTAL ACTIVOS'), 0)
    FROM amounts GROUP BY ALL
)
SELECT *, round(published - summed, 2) AS gap FROM checks WHERE abs(round(published - summed, 2)) > 0.05"""

SHARE_MISMATCHES = f"""
WITH {PANEL_CTES},
figures AS (
    SELECT site_id, stem, period, agent, instrument, sum(value) FILTER (metric = 'MMUSD') AS amount,
           sum(value) FILTER (metric = 'PCT') AS published_pct
    FROM panel WHERE instrument IS NOT NULL GROUP BY ALL
),
checks AS (
    SELECT *, 100 * amount / max(amount) FILTER (instrument = 'TOTAL ACTIVOS' AND amount > 0)
                             OVER (PARTITION BY site_id, stem, period, agent) AS computed_pct
    FROM figures
)
FROM checks WHERE abs(round(published_pct - computed_pct, 6)) > 0.05"""

LABEL_VARIANTS = r"""
WITH spellings AS (
    SELECT site_id, instrument, count(DISTINCT load_id) AS loads,
           nfc_normalize(lower(trim(regexp_replace(instrument, '[\s\v\x85\pZ]+', ' ', 'g')))) AS spaced,
           strip_accents(replace(spaced, 'ñ', 'N')) AS label
    FROM panel_rows WHERE instrument IS NOT NULL GROUP BY site_id, instrument
),
commonest AS (
    SELECT site_id, label, first(instrument ORDER BY loads DESC, instrument) AS usual, max(loads) AS usual_loads
    FROM spellings GROUP BY ALL
)
SELECT site_id, instrument, loads, usual, usual_loads
FROM spellings JOIN commonest USING (site_id, label) WHERE instrument <> usual"""
