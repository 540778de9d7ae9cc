"""Data quality checks for the panel: reconciliation of totals and shares, label consistency and anomaly detection."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.arrays import stack_rows
from fundlake.functions.text import normalise_text
from fundlake.operators.groups import GroupAggregator
from fundlake.operators.holdings import PORTFOLIO_KEYS
from fundlake.operators.panel import (
    LINE_KEYS,
    SERIES_KEYS,
    TABLE_KEYS,
    TABLE_PERIOD_KEYS,
    analyse_current,
)
from fundlake.vocabulary import AMOUNT, SHARE, TOTAL, TOTAL_LINE

_PEER_GROUP_KEYS = [*TABLE_PERIOD_KEYS, "metric", "instrument"]

# Values are published with two decimals, so sums and shares may have this much rounding error.
TOLERANCE = 0.05

# Values are compared on a log10-like (asinh) scale that is roughly linear for magnitudes below this unit.
_UNIT = 0.01

# Deviations require a minimum sample size. The spread has a floor in log10 units (about 25%),
# so that noise in a flat series is not flagged as anomalous.
_MIN_SAMPLE_SIZE = 3
_MIN_SPREAD = 0.1

# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826

# Values scoring at or above this threshold are flagged for review.
ANOMALY_THRESHOLD = 6.0


def _filter_labelled_values(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("instrument").isNotNull() & F.col("value").isNotNull())


def check_totals(amounts: DataFrame, table: list[str] = TABLE_PERIOD_KEYS) -> DataFrame:
    """Return the totals that do not reconcile in deduplicated ``amounts``, grouped by the ``table`` keys."""
    agent, instrument, value, is_total = map(
        F.col, ("agent", "instrument", "value", "is_total")
    )
    directions = stack_rows(
        [
            (F.lit("across"), instrument, agent == TOTAL),
            (F.lit("down"), agent, instrument == TOTAL_LINE),
        ]
    )
    terms = _filter_labelled_values(amounts).select(
        *table, value, directions.alias("direction", "label", "is_total")
    )
    totals = terms.groupBy(*table, "direction", "label").agg(
        F.sum(F.when(is_total, value)).alias("published"),
        F.sum(F.when(is_total, 0.0).otherwise(value)).alias("summed"),
    )
    return totals.withColumn(
        "gap", F.round(F.col("published") - F.col("summed"), 2)
    ).filter(F.abs("gap") > TOLERANCE)


def total_breaks(deliveries: DataFrame) -> DataFrame:
    """Return published totals that differ from the sum of their parts, ``across`` agents or ``down`` instruments."""
    return analyse_current(
        deliveries, lambda lines, _: check_totals(lines), F.col("metric") == AMOUNT
    )


def check_shares(
    lines: DataFrame, attach: GroupAggregator, table: list[str] = TABLE_PERIOD_KEYS
) -> DataFrame:
    """Return the shares that do not match their amounts in deduplicated ``lines``, grouped by the ``table`` keys."""
    metric = F.col("metric")
    value = F.col("value")
    amount = F.col("amount")
    holdings = (
        _filter_labelled_values(lines)
        .groupBy(*table, "agent", "instrument")
        .agg(
            F.sum(F.when(metric == AMOUNT, value)).alias("amount"),
            F.sum(F.when(metric == SHARE, value)).alias("published_pct"),
        )
    )
    published_total = F.when((F.col("instrument") == TOTAL_LINE) & (amount > 0), amount)
    holdings = attach(holdings, [*table, "agent"], assets=F.max(published_total))
    shares = holdings.withColumn("computed_pct", 100 * amount / F.col("assets")).drop(
        "assets"
    )
    return shares.filter(
        F.abs(F.round(F.col("published_pct") - F.col("computed_pct"), 6)) > TOLERANCE
    )


def share_breaks(deliveries: DataFrame) -> DataFrame:
    """Return published percentages that differ from the amount's share of the agent's published total."""
    return analyse_current(deliveries, check_shares)


def find_spelling_variants(deliveries: DataFrame) -> DataFrame:
    """Return the labels that differ from their site's canonical spelling only in case, accents or spacing.

    The canonical spelling (``usual``) is the one found in the most ``loads``, with ties broken lexicographically.
    """
    labelled = deliveries.filter(F.col("instrument").isNotNull())
    spellings = labelled.groupBy("site_id", "instrument").agg(
        F.count_distinct("load_id").alias("loads")
    )
    frequency_window = Window.partitionBy("site_id", "label").orderBy(
        F.desc("loads"), "instrument"
    )
    with_canonical = spellings.withColumn(
        "label", normalise_text(F.col("instrument"))
    ).withColumns(
        {
            "usual": F.first("instrument").over(frequency_window),
            "usual_loads": F.first("loads").over(frequency_window),
        }
    )
    return with_canonical.filter(F.col("instrument") != F.col("usual")).drop("label")


def _with_robust_z_scores(
    df: DataFrame, attach: GroupAggregator, keys: list[str], **measures: str
) -> DataFrame:
    """Add a robust z-score for each of ``measures`` within the groups defined by ``keys``.

    ``{name}_gap`` is the deviation from the group median, and ``{name}_z`` scales it by the median absolute
    deviation. Unlike the mean and variance, these statistics remain stable until half of the values are outliers.
    """
    medians = {
        name: F.percentile_approx(column, 0.5) for name, column in measures.items()
    }
    counts = {f"{name}_count": F.count(column) for name, column in measures.items()}
    deviation_exprs = {
        f"{name}_gap": F.when(
            F.col(f"{name}_count") >= _MIN_SAMPLE_SIZE, F.col(column) - F.col(name)
        )
        for name, column in measures.items()
    }
    centred = (
        attach(df, keys, **medians, **counts)
        .withColumns(deviation_exprs)
        .drop(*medians, *counts)
    )
    deviations = {name: F.col(f"{name}_gap") for name in measures}
    with_mad = attach(
        centred,
        keys,
        **{
            name: F.percentile_approx(F.abs(deviation), 0.5)
            for name, deviation in deviations.items()
        },
    )
    spreads = {
        name: F.hypot(_MAD_SCALE_FACTOR * F.col(name), _MIN_SPREAD) for name in measures
    }
    return with_mad.withColumns(
        {
            f"{name}_z": deviation / spreads[name]
            for name, deviation in deviations.items()
        }
    ).drop(*measures)


def _score_lines(lines: DataFrame, attach: GroupAggregator) -> DataFrame:
    value = F.col("value")
    expected = F.col("expected")
    history_deviation = F.col("history_gap")
    columns = [*LINE_KEYS, *PORTFOLIO_KEYS, "metric", "instrument", "value"]
    observations = lines.filter(value.isNotNull()).select(
        *columns, (F.asinh(value / _UNIT) / math.log(10)).alias("level")
    )
    observations = _with_robust_z_scores(
        observations, attach, SERIES_KEYS, history="level"
    )
    observations = _with_robust_z_scores(
        observations, attach, _PEER_GROUP_KEYS, move="history_gap", size="level"
    )
    peer_z = F.coalesce("move_z", F.when(history_deviation.isNull(), F.col("size_z")))
    scored = observations.withColumns(
        {
            "expected": _UNIT
            * F.sinh((F.col("level") - history_deviation) * math.log(10)),
            "peer_z": peer_z,
            "score": F.coalesce(F.least(F.abs("history_z"), F.abs(peer_z)), F.lit(0.0)),
        }
    )
    anomaly_type = (
        F.when(F.col("score") < ANOMALY_THRESHOLD, None)
        .when(value == 0, "zero")
        .when(value * expected < 0, "sign")
        .when(F.round(F.abs(history_deviation)) == 3, "thousandfold")
        .otherwise("level")
    )
    return scored.select(
        *columns,
        expected,
        "history_z",
        "peer_z",
        "score",
        anomaly_type.alias("suspicion"),
    )


def compute_anomaly_scores(deliveries: DataFrame) -> DataFrame:
    """Compute an anomaly score for every non-null value in the current panel, labelled or not.

    ``history_z`` compares a value with its own series, whose median is ``expected``. ``peer_z`` compares
    that deviation with those of other agents in the same period, or the values themselves if there is
    too little history. ``score`` is the smaller absolute z-score, so a change shared by all agents is not
    flagged; it is 0 when neither is available. For high scores, ``suspicion`` gives the anomaly type.
    """
    return analyse_current(deliveries, _score_lines, within=TABLE_KEYS)
