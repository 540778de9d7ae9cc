"""Assets by administrator and fund: totals, year-over-year changes, market shares and reconciliation.

The input is the long-format output of :func:`fundlake.operators.asset_sheets.extract_monthly_assets`.
A column is attributed to every listed administrator whose name is a prefix of the column name, which
also captures the extra columns created by mergers or duplicate headings.
"""

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.numbers import change_pct
from fundlake.functions.periods import date_to_month_index
from fundlake.operators.asset_sheets import SHEET_KEYS
from fundlake.partitioning import BROADCAST_BYTES
from fundlake.vocabulary import FUNDS, SYSTEM, TOTAL

MARKET_KEYS = [*SHEET_KEYS, "month"]
_ADMINISTRATOR_KEYS = ["site_id", "administrator"]
CHANGE_LABEL = "Variación total 12 meses (%)"

# Assets are published with two decimals, so a total may be off by this much.
TOLERANCE = 0.05

# Estimated per-row overhead of a broadcast table, excluding its text.
_ROW_BYTES = 32
_FUND_COLUMNS = {fund: f"fund_{fund.lower()}" for fund in FUNDS}


class AdministratorLookup:
    """Administrator lookup table of any size; it is measured on creation and broadcast only if small."""

    def __init__(self, administrators: DataFrame):
        self._listed = administrators.select(
            F.col("name").alias("administrator"), "list_no"
        )
        estimated_bytes = F.sum(F.octet_length("name") + _ROW_BYTES)
        stats = administrators.agg(
            estimated_bytes, F.min(F.length("name")), F.max("list_no")
        ).first()
        self._bytes, self._shortest, self._last = (value or 0 for value in stats)

    def owners(self, assets: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to every ``administrator`` that is a prefix of its ``name``."""
        name = F.col("name")
        owner = F.col("administrator")
        # A prefix as long as the shortest administrator name provides an equi-join key.
        condition = (
            F.substring(name, 1, self._shortest)
            == F.substring(owner, 1, self._shortest)
        ) & name.startswith(owner)
        strategy = "broadcast" if self._bytes <= BROADCAST_BYTES else "merge"
        return assets.join(self._listed.select(owner).hint(strategy), condition, how)

    def report_lines(self, *footer_labels: str) -> Column:
        """Return an array of ``(label, position)`` structs for the administrators, then for ``footer_labels``."""
        lines = F.collect_list(
            F.struct(
                F.col("administrator").alias("label"),
                F.col("list_no").alias("position"),
            )
        )
        for position, label in enumerate(footer_labels, start=self._last + 1):
            lines = F.array_append(
                lines,
                F.struct(
                    F.lit(label).alias("label"), F.lit(position).alias("position")
                ),
            )
        return self._listed.agg(lines).scalar()


def _sum_or_zero(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0.0))


def _with_yoy_change(
    totals: DataFrame, partition_keys: list[str], amount_col: str
) -> DataFrame:
    """Add the ``previous`` amount from twelve calendar months (not rows) earlier, and the percentage change."""
    yoy_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(date_to_month_index(F.col("month")))
        .rangeBetween(-12, -12)
    )
    with_previous = totals.withColumn("previous", F.max(amount_col).over(yoy_window))
    return with_previous.withColumn(
        "change_pct", change_pct(F.col(amount_col), F.col("previous"))
    )


def compute_administrator_growth(
    assets: DataFrame, lookup: AdministratorLookup
) -> DataFrame:
    """Compute each administrator's monthly ``total`` across all funds and its year-over-year change."""
    by_month = lookup.owners(assets).groupBy(*_ADMINISTRATOR_KEYS, "month")
    return _with_yoy_change(
        by_month.agg(_sum_or_zero("assets").alias("total")),
        _ADMINISTRATOR_KEYS,
        "total",
    )


def compute_system_growth(assets: DataFrame) -> DataFrame:
    """Return published system totals and year-over-year changes per fund, and overall if all five are present."""
    published = assets.filter(F.col("name") == SYSTEM).withColumn(
        "fund", F.explode(F.array("fund", F.lit(TOTAL)))
    )
    is_complete = (F.col("fund") != TOTAL) | (F.count("assets") == len(FUNDS))
    totals = published.groupBy(*MARKET_KEYS).agg(
        F.when(is_complete, F.sum("assets")).alias("assets")
    )
    return _with_yoy_change(totals, SHEET_KEYS, "assets")


def reconcile_totals(assets: DataFrame, lookup: AdministratorLookup) -> DataFrame:
    """Return the months in which a fund's published total differs from its column sum by more than ``TOLERANCE``."""
    name, amount = F.col("name"), F.col("assets")
    is_component = ~name.startswith(SYSTEM)
    columns = (
        lookup.owners(assets, "left")
        .groupBy(*assets.columns)
        .agg(F.count("administrator").alias("owners"))
    )
    totals = columns.groupBy(*MARKET_KEYS).agg(
        F.max(F.when(name == SYSTEM, amount)).alias("published"),
        _sum_or_zero(F.when(is_component, amount)).alias("summed"),
        _sum_or_zero(F.when(is_component & (F.col("owners") == 0), amount)).alias(
            "unlisted"
        ),
        F.count_if(is_component & amount.isNull()).alias("null_cells"),
    )
    return totals.withColumn(
        "gap", F.round(F.col("published") - F.col("summed"), 2)
    ).filter(F.abs("gap") > TOLERANCE)


def compute_market_shares(assets: DataFrame, lookup: AdministratorLookup) -> DataFrame:
    """Compute each administrator's market share and rank per fund and month, and the market's Herfindahl index."""
    holdings = lookup.owners(assets).groupBy(*MARKET_KEYS, "administrator")
    holdings = holdings.agg(F.round(F.sum("assets"), 6).alias("assets")).filter(
        F.col("assets") > 0
    )
    rank_window = Window.partitionBy(*MARKET_KEYS).orderBy(F.desc("assets"))
    market_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = holdings.withColumns(
        {
            "share_pct": 100 * F.col("assets") / F.sum("assets").over(market_window),
            "rank": F.rank().over(rank_window),
        }
    )
    return ranked.withColumn(
        "hhi", F.sum(F.col("share_pct") * F.col("share_pct")).over(market_window)
    )


def pivot_by_fund(assets: DataFrame, lookup: AdministratorLookup) -> DataFrame:
    """Pivot to one row per administrator and month, with a column per fund and their ``total``.

    A fund's column is 0 if all of the administrator's cells are empty, and null if it has no cells in that fund.
    """
    amount = F.coalesce("assets", F.lit(0.0))
    return (
        lookup.owners(assets)
        .groupBy(*_ADMINISTRATOR_KEYS, "month")
        .agg(
            *[
                F.sum(F.when(F.col("fund") == fund, amount)).alias(column)
                for fund, column in _FUND_COLUMNS.items()
            ],
            F.sum(amount).alias("total"),
        )
    )


def is_report_month(month: date) -> Column:
    """Return whether a row belongs to ``month`` or to the same month of the previous year."""
    return F.col("month").isin(month, month.replace(year=month.year - 1))


def _expand_to_report_lines(
    assets: DataFrame, lookup: AdministratorLookup
) -> DataFrame:
    """Explode each value into one row per report line that uses it, keyed by the line's ``label``.

    An administrator's ``amount`` contributes to its own line and to the total. The ``published`` system values
    are replicated to all lines, so an administrator with no matching columns still gets a line.
    """
    amounts = lookup.owners(assets).select(
        *MARKET_KEYS,
        F.explode(F.array("administrator", F.lit(TOTAL))).alias("label"),
        F.coalesce("assets", F.lit(0.0)).alias("amount"),
    )
    system_totals = assets.filter(F.col("name") == SYSTEM).withColumn(
        "lines", lookup.report_lines(TOTAL, CHANGE_LABEL)
    )
    published = system_totals.select(
        *MARKET_KEYS,
        F.inline("lines"),
        F.col("assets").alias("published"),
        F.lit(True).alias("is_published"),
    )
    return amounts.unionByName(published, allowMissingColumns=True)


def build_summary(
    assets: DataFrame, lookup: AdministratorLookup, month: date
) -> DataFrame:
    """Build the report for ``month``: a line per administrator, their total, and the system's year-over-year changes.

    The overall change comes from the published system column, never from the sum of the lines. Sites
    missing that column for any fund in either month are excluded.
    """
    label = F.col("label")
    is_current = F.col("month") == month
    is_total = label == TOTAL
    is_change = label == CHANGE_LABEL
    fund_filters = [F.col("fund") == fund for fund in FUNDS]

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)))

    current, previous = (
        [sum_if("published", in_month & in_fund) for in_fund in fund_filters]
        for in_month in (is_current, ~is_current)
    )
    system_change = change_pct(reduce(add, current), reduce(add, previous))
    holdings = [
        F.coalesce(sum_if("amount", is_current & in_fund), F.when(is_total, 0.0))
        for in_fund in fund_filters
    ]
    total = F.coalesce(sum_if("amount", is_current), F.lit(0.0))
    lines = (
        _expand_to_report_lines(assets.filter(is_report_month(month)), lookup)
        .groupBy("site_id", label)
        .agg(
            F.max("position").alias("position"),
            *[
                F.when(is_change, change_pct(*pair)).otherwise(amount).alias(column)
                for *pair, amount, column in zip(
                    current, previous, holdings, _FUND_COLUMNS.values()
                )
            ],
            F.when(is_change, system_change).otherwise(total).alias("total"),
            F.when(is_total, system_change)
            .otherwise(change_pct(total, sum_if("amount", ~is_current)))
            .alias("change_pct"),
            (F.count_if("is_published") == 2 * len(FUNDS)).alias("complete"),
        )
    )
    return lines.filter("complete").drop("complete")


def find_summary_gaps(
    sites: DataFrame, column_names: DataFrame, assets: DataFrame, month: date
) -> DataFrame:
    """Return the sheets that cause :func:`build_summary` to exclude a site, with the ``reason``."""
    is_system = F.col("name") == SYSTEM
    expected = (
        sites.select("site_id")
        .distinct()
        .withColumn("fund", F.explode(F.lit(list(FUNDS))))
    )
    actual = column_names.unionByName(
        assets.filter(is_system & is_report_month(month)), allowMissingColumns=True
    )
    reason = (
        F.when(F.count("name") == 0, "no_header")
        .when(~F.bool_or(is_system), "no_system_column")
        .when(F.count("month") < 2, "month_missing")
    )
    checked = (
        expected.unionByName(actual, allowMissingColumns=True)
        .groupBy(*SHEET_KEYS)
        .agg(reason.alias("reason"))
    )
    return checked.filter(F.col("reason").isNotNull())
