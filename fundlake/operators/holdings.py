"""Portfolio analytics on the current panel: weights, weight changes over time, and overlap between agents.

A portfolio is one agent's column of one table in one period. The analyses in this module take the
output of :func:`weights` and are run through :func:`analyse_holdings`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.periods import period_at, period_to_month_index
from fundlake.operators.groups import Analysis, GroupAggregator, Groups
from fundlake.operators.panel import (
    TABLE_KEYS,
    TABLE_PERIOD_KEYS,
    analyse_current,
    get_current_lines,
)
from fundlake.vocabulary import AMOUNT, FUNDS, SHARE, TOTAL, TOTAL_LINE

PORTFOLIO_KEYS = [*TABLE_PERIOD_KEYS, "agent"]
_BLOCK_KEYS = [*TABLE_PERIOD_KEYS, "block"]

# Portfolios below _MIN_ASSETS get no weights, and a weight must exceed _MIN_WEIGHT to count as a position.
_MIN_ASSETS = 1e-6
_MIN_WEIGHT = 1e-12

# For tables with more agents than this, the pairwise comparison is split into blocks of roughly this size.
_AGENTS_PER_BLOCK = 64


def _is_holding_line(metric: str) -> Column:
    """Check whether a line reports ``metric`` for a single labelled instrument and agent, excluding totals."""
    return (
        (F.col("metric") == metric)
        & (F.col("agent") != TOTAL)
        & (F.col("instrument") != TOTAL_LINE)
    )


def _compute_weights(lines: DataFrame, attach: GroupAggregator) -> DataFrame:
    holdings = lines.filter(F.col("value").isNotNull()).groupBy(
        *PORTFOLIO_KEYS, "instrument"
    )
    holdings = holdings.agg(F.sum("value").alias("amount"), F.min("fund").alias("fund"))
    holdings = attach(
        holdings, PORTFOLIO_KEYS, assets=F.sum("amount"), least_fund=F.min("fund")
    )
    fund = F.when(F.col("agent").isin(*FUNDS), F.col("agent")).otherwise(
        F.col("least_fund")
    )
    return holdings.filter(F.col("assets") >= _MIN_ASSETS).select(
        *PORTFOLIO_KEYS,
        "instrument",
        fund.alias("fund"),
        "amount",
        F.try_divide("amount", "assets").alias("weight"),
    )


def analyse_holdings(
    deliveries: DataFrame, analysis: Analysis, within: list[str] = TABLE_PERIOD_KEYS
) -> DataFrame:
    """Compute :func:`weights` and run ``analysis`` on them in the same shuffle; see :func:`analyse_current`."""

    def analyse_weights(lines: DataFrame, attach: GroupAggregator) -> DataFrame:
        return analysis(_compute_weights(lines, attach), attach)

    return analyse_current(
        deliveries, analyse_weights, _is_holding_line(AMOUNT), within
    )


def weights(deliveries: DataFrame) -> DataFrame:
    """Return each current holding's ``amount``, ``weight`` and portfolio ``fund``, summing duplicate labels."""
    return analyse_current(deliveries, _compute_weights, _is_holding_line(AMOUNT))


def _with_previous_weight(holdings: DataFrame, months: int) -> DataFrame:
    """Pair each ``weight`` with the ``previous_weight`` from ``months`` earlier; either is null if not held.

    Each holding is exploded into its own period and the later one, so a single aggregation can pair
    the two without an outer self-join.
    """
    later_period = period_at(period_to_month_index(F.col("period")) + months)
    is_unshifted = F.col("shift") == 0
    weight = F.col("weight")
    holding_keys = [*TABLE_KEYS, "agent", "instrument"]
    exploded = holdings.select(
        *holding_keys,
        weight,
        F.posexplode(F.array("period", later_period)).alias("shift", "period"),
    )
    return exploded.groupBy(*PORTFOLIO_KEYS, "instrument").agg(
        F.max(F.when(is_unshifted, weight)).alias("weight"),
        F.max(F.when(~is_unshifted, weight)).alias("previous_weight"),
    )


def allocation_changes(
    holdings: DataFrame, attach: GroupAggregator, months: int
) -> DataFrame:
    """Compute each weight's change over ``months`` calendar months and flag position entries and exits."""
    current = F.col("weight")
    previous = F.col("previous_weight")
    state = (
        F.when(previous.isNull(), "entered")
        .when(current.isNull(), "left")
        .otherwise("held")
    )
    pairs = attach(
        _with_previous_weight(holdings, months),
        PORTFOLIO_KEYS,
        held_now=F.count(current),
        held_before=F.count(previous),
    )
    pairs = pairs.filter(
        (F.col("held_now") > 0) & (F.col("held_before") > 0)
    ).withColumn("state", state)
    return pairs.fillna(0.0, ["weight", "previous_weight"]).select(
        *PORTFOLIO_KEYS,
        "instrument",
        current,
        previous,
        (100 * (current - previous)).alias("change_pp"),
        "state",
    )


def turnover(holdings: DataFrame) -> DataFrame:
    """Compute each portfolio's holding count, effective number of holdings and month-over-month turnover."""
    current = F.col("weight")
    previous = F.col("previous_weight")
    abs_change = F.abs(
        F.coalesce(current, F.lit(0.0)) - F.coalesce(previous, F.lit(0.0))
    )
    portfolios = (
        _with_previous_weight(holdings, 1)
        .groupBy(*PORTFOLIO_KEYS)
        .agg(
            F.count(current).alias("instruments"),
            F.try_divide(F.lit(1.0), F.sum(current * current)).alias(
                "effective_instruments"
            ),
            F.when(F.count(previous) > 0, F.sum(abs_change) / 2).alias("turnover"),
        )
    )
    return portfolios.filter(F.col("instruments") > 0)


def get_top_instruments(holdings: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` instruments by amount per table and period, with the largest holder of each."""
    agent_amount = F.col("own")
    instruments = (
        holdings.withColumn("own", F.round("amount", 6))
        .groupBy(*TABLE_PERIOD_KEYS, "instrument")
        .agg(
            F.round(F.sum("amount"), 6).alias("amount"),
            F.count_if(agent_amount > 0).alias("holders"),
            F.min(F.struct(-agent_amount, "agent"))["agent"].alias("top_agent"),
        )
    )
    rank_window = Window.partitionBy(*TABLE_PERIOD_KEYS).orderBy(
        F.desc("amount"), "instrument"
    )
    ranked = instruments.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(F.col("position") <= top_n)
    return ranked.select(
        *TABLE_PERIOD_KEYS, "position", "instrument", "amount", "holders", "top_agent"
    )


def positions(holdings: DataFrame, attach: GroupAggregator) -> DataFrame:
    """Return each portfolio's positive weights by ``label``, plus one sentinel row with an empty label.

    ``blocks`` is the number of blocks to split the agent pairs of that table and period into.
    """
    is_first = F.col("instrument") == F.col("first_instrument")
    holdings = attach(holdings, PORTFOLIO_KEYS, first_instrument=F.min("instrument"))
    holdings = attach(holdings, TABLE_PERIOD_KEYS, agents=F.count_if(is_first))
    labels = F.array(
        F.when(is_first, ""),
        F.when(F.col("weight") > _MIN_WEIGHT, F.concat(F.lit("="), "instrument")),
    )
    labelled = holdings.withColumn("label", F.explode(labels)).filter(
        F.col("label").isNotNull()
    )
    return labelled.select(
        *PORTFOLIO_KEYS,
        "label",
        F.when(F.col("label") != "", F.col("weight")).alias("weight"),
        F.ceil(F.col("agents") / _AGENTS_PER_BLOCK).alias("blocks"),
    )


def _compare_block_pairs(held: DataFrame, attach: GroupAggregator) -> DataFrame:
    in_block = F.pmod(F.xxhash64("agent"), "blocks") == F.col("block")
    holder = F.struct(
        F.col("agent").alias("agent_x"), F.col("weight").alias("weight_x")
    )
    held = attach(
        held, [*_BLOCK_KEYS, "label"], holders=F.collect_list(F.when(in_block, holder))
    )
    pairs = held.select(
        *_BLOCK_KEYS, F.inline("holders"), F.col("agent").alias("agent_y"), "weight"
    )
    return (
        pairs.filter(F.col("agent_x") < F.col("agent_y"))
        .groupBy(*_BLOCK_KEYS, "agent_x", "agent_y")
        .agg(
            F.count("weight_x").alias("shared"),
            F.coalesce(F.sum(F.least("weight_x", "weight")), F.lit(0.0)).alias(
                "overlap"
            ),
        )
    )


def overlap(held: DataFrame) -> DataFrame:
    """Compute the shared instrument count and weight overlap for each pair of agents in a table and period.

    The stored :func:`positions` are matched on label; the empty sentinel label preserves pairs with
    no shared instruments. To limit skew, pairs are split into blocks by their first agent, so no task
    processes all pairs of a table with many agents. Each block's pairs are built and aggregated in one shuffle.
    """
    replicated = held.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return (
        Groups(replicated, _BLOCK_KEYS)
        .apply(_compare_block_pairs, replicated)
        .drop("block")
    )


def compute_share_quantiles(deliveries: DataFrame) -> DataFrame:
    """Approximate the 5th, 50th and 95th percentiles of each instrument's current published share (0.1% rank error)."""
    quantiles = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy=1000)
    shares = get_current_lines(deliveries, _is_holding_line(SHARE)).filter(
        F.col("value").isNotNull()
    )
    return shares.groupBy("instrument").agg(
        F.count("*").alias("n"),
        quantiles[0].alias("p05"),
        quantiles[1].alias("p50"),
        quantiles[2].alias("p95"),
    )
