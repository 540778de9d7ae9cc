"""DuckDB SQL equivalents of the portfolio jobs."""

from fundlake.plans.panels_sql import PANEL_CTES

_HOLDINGS_CTES = f"""{PANEL_CTES},
amounts AS (
    SELECT site_id, stem, period, agent, instrument, min(fund) AS fund, sum(value) AS amount
    FROM panel
    WHERE metric = 'MMUSD' AND value IS NOT NULL AND agent <> 'TOTAL' AND instrument <> 'TOTAL ACTIVOS'
    GROUP BY ALL
),
holdings AS (
    SELECT site_id, stem, period, agent, instrument,
           CASE WHEN agent IN ('A', 'B', 'C', 'D', 'E') THEN agent ELSE min(fund) OVER portfolio END AS fund,
           amount, amount / sum(amount) OVER portfolio AS weight
    FROM amounts WINDOW portfolio AS (PARTITION BY site_id, stem, period, agent)
    QUALIFY sum(amount) OVER portfolio >= 1e-6
)"""


def _build_weight_changes_sql(months: int) -> str:
    """Build the query comparing each portfolio's weights with its weights ``months`` months earlier."""
    return f"""
WITH {_HOLDINGS_CTES},
earlier AS (
    SELECT * REPLACE (strftime(try_strptime(period, '%Y%m') + INTERVAL {months} MONTH, '%Y%m') AS period)
    FROM holdings
)
SELECT site_id, stem, period, agent, instrument, coalesce(n.weight, 0) AS weight,
       coalesce(e.weight, 0) AS previous_weight,
       100 * (coalesce(n.weight, 0) - coalesce(e.weight, 0)) AS change_pp,
       CASE WHEN e.weight IS NULL THEN 'entered' WHEN n.weight IS NULL THEN 'left' ELSE 'held' END AS state
FROM (FROM holdings SEMI JOIN earlier USING (site_id, stem, period, agent)) n
FULL JOIN (FROM earlier SEMI JOIN holdings USING (site_id, stem, period, agent)) e
     USING (site_id, stem, period, agent, instrument)"""


WEIGHTS = f"WITH {_HOLDINGS_CTES} FROM holdings"

YEARLY_ALLOCATION_CHANGES = _build_weight_changes_sql(12)

TURNOVER = f"""
SELECT site_id, stem, period, agent, instruments, effective_instruments, turnover
FROM (SELECT site_id, stem, period, agent, count(*) AS instruments,
             1 / sum(weight * weight) AS effective_instruments
      FROM ({WEIGHTS}) GROUP BY ALL)
LEFT JOIN (SELECT site_id, stem, period, agent, sum(abs(weight - previous_weight)) / 2 AS turnover
           FROM ({_build_weight_changes_sql(1)}) GROUP BY ALL) USING (site_id, stem, period, agent)"""

LARGEST_INSTRUMENTS = f"""
WITH {_HOLDINGS_CTES},
instruments AS (
    SELECT site_id, stem, period, instrument, round(sum(h.amount), 6) AS amount,
           count(*) FILTER (round(h.amount, 6) > 0) AS holders,
           first(agent ORDER BY round(h.amount, 6) DESC, agent) AS top_agent
    FROM holdings h GROUP BY ALL
)
SELECT site_id, stem, period,
       row_number() OVER (PARTITION BY site_id, stem, period ORDER BY amount DESC, instrument)::INT AS position,
       instrument, amount, holders, top_agent
FROM instruments QUALIFY position <= 5"""

OVERLAP = f"""
WITH {_HOLDINGS_CTES},
portfolios AS (SELECT DISTINCT site_id, stem, period, agent FROM holdings),
pairs AS (
    SELECT site_id, stem, period, x.agent AS agent_x, y.agent AS agent_y
    FROM portfolios x JOIN portfolios y USING (site_id, stem, period) WHERE x.agent < y.agent
),
common AS (
    SELECT site_id, stem, period, x.agent AS agent_x, y.agent AS agent_y, least(x.weight, y.weight) AS weight
    FROM holdings x JOIN holdings y USING (site_id, stem, period, instrument)
    WHERE x.weight > 1e-12 AND y.weight > 1e-12
)
SELECT site_id, stem, period, agent_x, agent_y, count(weight) AS shared, coalesce(sum(weight), 0) AS overlap
FROM pairs LEFT JOIN common USING (site_id, stem, period, agent_x, agent_y) GROUP BY ALL"""
