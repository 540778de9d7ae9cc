"""DuckDB SQL equivalents of the audit jobs."""

from fundlake.plans.formats_sql import VALID_PERIOD

_TABLE_FILES_CTE = f"""
table_files AS (
    FROM (SELECT *, split_part(path, '/', -2) AS period, split_part(path, '/', -1)[:-5] AS stem
          FROM landed_files WHERE path LIKE '%/%/%.csv')
    WHERE {VALID_PERIOD} AND stem <> ''
)"""

LANDED_TABLES = f"""
WITH {_TABLE_FILES_CTE}
SELECT site_id, dataset, period, stem, count(*) AS files, sum(octet_length(content))::BIGINT AS bytes,
       max(modified_at) AS modified_at
FROM table_files GROUP BY ALL"""

PERIOD_CATALOGUES = f"""
WITH {_TABLE_FILES_CTE}
SELECT site_id, dataset, period, list_sort(list(DISTINCT stem)) AS stems, count(DISTINCT stem)::INT AS n_stems
FROM table_files WHERE octet_length(content) > 0 GROUP BY ALL"""

EXPECTED_STEMS = r"""
WITH elements AS (
    SELECT site_id, dataset, unnest(CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END) AS element
    FROM catalogues
),
stems AS (
    SELECT site_id, dataset, regexp_replace(element ->> '$', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stem
    FROM elements WHERE json_type(element) = 'VARCHAR'
)
SELECT *, count(*) AS mentions FROM stems WHERE stem <> '' GROUP BY ALL"""

_HREFS = r"""regexp_extract_all(regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'),
    '(?is)<a\s(?:[^>]*\s)?href\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1)"""

_POINTS_TO_TABLE = """CASE dataset
    WHEN 'carteras_inversion_agregadas' THEN contains(href, 'genera_xsl_v2.0.php')
    WHEN 'carteras_inversion' THEN contains(href, 'genera_desagregada_xsl_v2.0.php')
    ELSE contains(href, 'loadCuadroFecuFondo.php') AND contains(href, 'tipo=html') END"""

FIRST_LISTINGS = f"""
WITH listings AS (
    SELECT index_id, fetched_at AS listed_at, count(*)::INT AS links
    FROM (SELECT *, unnest({_HREFS}) AS href FROM index_pages WHERE status = 200)
    WHERE {_POINTS_TO_TABLE} GROUP BY ALL
)
SELECT site_id, dataset, period, count(*) AS visits, min(listed_at) AS first_listed_at,
       (min(listed_at)::DATE - last_day(strptime(period, '%Y%m')))::INT AS delay_days,
       first(links ORDER BY listed_at NULLS LAST, index_id) AS first_links,
       last(links ORDER BY listed_at NULLS FIRST, index_id) AS last_links
FROM index_pages LEFT JOIN listings USING (index_id)
WHERE {VALID_PERIOD} AND dataset IN ('carteras_inversion_agregadas', 'carteras_inversion', 'eeff')
GROUP BY site_id, dataset, period"""

MONTHLY_COVERAGE = f"""
WITH visits AS (
    SELECT site_id, dataset, period, coalesce(status = 200, false) AND html IS NOT NULL AS index_read, {_HREFS} AS hrefs
    FROM index_pages WHERE {VALID_PERIOD}
    QUALIFY row_number() OVER (PARTITION BY site_id, dataset, period ORDER BY fetched_at DESC, index_id DESC) = 1
),
links AS (
    SELECT site_id, dataset, period, count(*) AS published
    FROM (SELECT *, unnest(hrefs) AS href FROM visits WHERE index_read)
    WHERE {_POINTS_TO_TABLE}
    GROUP BY ALL
),
items AS (SELECT site_id, dataset, period, count(*) AS landed FROM ({LANDED_TABLES}) GROUP BY ALL),
months AS (
    SELECT DISTINCT site_id, dataset, left(seen, 4) || lpad(unnest(range(1, 13))::VARCHAR, 2, '0') AS period
    FROM (SELECT site_id, dataset, period AS seen FROM visits UNION SELECT site_id, dataset, period FROM items)
    WHERE dataset IN ('carteras_inversion_agregadas', 'carteras_inversion', 'eeff')
),
counts AS (
    SELECT site_id, dataset, period, coalesce(index_read, false) AS index_read,
           coalesce(published, 0) AS published, coalesce(landed, 0) AS landed
    FROM months LEFT JOIN visits USING (site_id, dataset, period) LEFT JOIN links USING (site_id, dataset, period)
    LEFT JOIN items USING (site_id, dataset, period)
    WHERE period <= '202602'
)
SELECT *, CASE WHEN published = 0 THEN 'EMPTY' WHEN published = landed THEN 'OK'
               WHEN landed = 0 THEN 'MISSING' ELSE 'INCOMPLETE' END AS status,
       nullif(published, 0) - landed AS missing
FROM counts"""

YEARLY_COMPLETENESS = f"""
SELECT site_id, dataset, left(period, 4)::INT AS year, count(*) AS months,
       count(*) FILTER (c.landed > 0) AS months_loaded,
       count(*) FILTER (status IN ('MISSING', 'INCOMPLETE')) AS months_short,
       sum(c.published)::BIGINT AS published, sum(c.landed)::BIGINT AS landed,
       coalesce(100 * sum(c.landed) / nullif(sum(c.published), 0), 0) AS completeness_pct
FROM ({MONTHLY_COVERAGE}) c GROUP BY ALL"""

MISSING_TABLES = f"""
SELECT site_id, dataset, period, stem, stem || '.csv' AS file_name,
       row_number() OVER (PARTITION BY site_id, dataset, period ORDER BY stem)::INT AS position
FROM ({MONTHLY_COVERAGE}) JOIN ({EXPECTED_STEMS}) USING (site_id, dataset)
ANTI JOIN ({LANDED_TABLES}) USING (site_id, dataset, period, stem)
WHERE status = 'INCOMPLETE'"""
