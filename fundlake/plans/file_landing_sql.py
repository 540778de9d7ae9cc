"""DuckDB reference query for unit value ingestion."""

UNIT_VALUE_FILES = """
WITH tries AS (
    SELECT DISTINCT download_id, site_id, coalesce(fund, 'C') AS fund, period, fetched_at, status,
           coalesce(content, ''::BLOB) AS content
    FROM downloads
    WHERE dataset = 'valores_cuota' AND regexp_full_match(period, '[0-9]{4}')
      AND coalesce(fund, 'C') IN ('A', 'B', 'C', 'D', 'E')
),
counts AS (
    SELECT site_id, fund, period, count(*) AS attempts, count(*) FILTER (status IS DISTINCT FROM 200) AS failures
    FROM tries GROUP BY ALL
),
landed AS (
    SELECT *, period || '/valores_cuota_' || fund || '_' || period || '.csv' AS path FROM tries WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY site_id, fund, period ORDER BY fetched_at DESC, download_id DESC) = 1
)
SELECT site_id, fund, period::INT AS year, attempts, failures, download_id, path,
       octet_length(content) AS bytes, sha256(content) AS sha256
FROM counts LEFT JOIN landed USING (site_id, fund, period)"""
