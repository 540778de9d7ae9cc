"""Pivot and unpivot between wide tables, with a column per agent and metric, and the long-format panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import metric_name
from fundlake.vocabulary import FUNDS, METRICS

_AGENT_METRIC_PATTERN = r"(?s)\A(.*)_([^_]*)\z"


def flatten_header(first: Column, second: Column) -> Column:
    """Join two header levels as ``first_second`` using the panel's metric names; nulls become empty strings."""
    return metric_name(
        F.concat(
            F.coalesce(first, F.lit("")), F.lit("_"), F.coalesce(second, F.lit(""))
        )
    )


def split_header(header: Column) -> tuple[Column, Column]:
    """Split a flattened header into agent and metric; the agent name may itself contain ``_``."""
    return F.regexp_extract(header, _AGENT_METRIC_PATTERN, 1), F.regexp_extract(
        header, _AGENT_METRIC_PATTERN, 2
    )


def wide_column_name(agent: str, metric: str) -> str:
    """Return the wide-format column name for an agent and metric."""
    return f"{agent}_{metric}".lower()


def to_long(
    wide_df: DataFrame, id_columns: Sequence[str], drop_nulls: bool = False
) -> DataFrame:
    """Unpivot all columns except ``id_columns``, each named ``agent_metric``, into ``agent``, ``metric`` and ``value``."""
    agent, metric = split_header(metric_name(F.col("heading")))
    unpivoted = wide_df.unpivot(list(id_columns), None, "heading", "value")
    long_df = unpivoted.select(
        *id_columns, agent.alias("agent"), metric.alias("metric"), "value"
    )
    return long_df.dropna(subset=["value"]) if drop_nulls else long_df


def to_wide(
    panel: DataFrame, id_columns: Sequence[str], agents: Sequence[str] = FUNDS
) -> DataFrame:
    """Group by ``id_columns`` and pivot the sum for each of ``agents`` and each metric into columns such as ``a_pct``."""
    agent_col = F.col("agent")
    metric_col = F.col("metric")
    pivot_aggs = [
        F.sum(
            F.when((agent_col == agent) & (metric_col == metric), F.col("value"))
        ).alias(wide_column_name(agent, metric))
        for agent in agents
        for metric in METRICS
    ]
    return (
        panel.filter(agent_col.isin(*agents) & metric_col.isin(*METRICS))
        .groupBy(*id_columns)
        .agg(*pivot_aggs)
    )
