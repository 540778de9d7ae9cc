"""Portfolio analytics jobs over the current panel."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.periods import validate_period
from fundlake.operators import holdings, styles
from fundlake.operators.holdings import PORTFOLIO_KEYS, analyse_holdings
from fundlake.operators.panel import TABLE_KEYS
from fundlake.sinks.output import JobOutput
from fundlake.sources.tables import read_table
from fundlake.vocabulary import FUNDS


def portfolio_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's holdings with their portfolio weights."""
    return holdings.weights(read_table(spark, data_dir, "panel_rows"))


def allocation_change_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's 12-month weight changes, including opened and closed positions."""
    panel_rows = read_table(spark, data_dir, "panel_rows")
    return analyse_holdings(
        panel_rows, partial(holdings.allocation_changes, months=12), within=TABLE_KEYS
    )


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's diversification and month-over-month turnover."""
    panel_rows = read_table(spark, data_dir, "panel_rows")
    return analyse_holdings(
        panel_rows,
        lambda holdings_df, _: holdings.turnover(holdings_df),
        within=TABLE_KEYS,
    )


def top_holdings(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the top instruments by total amount per table and period, each with its largest holder."""
    panel_rows = read_table(spark, data_dir, "panel_rows")
    return analyse_holdings(
        panel_rows,
        lambda holdings_df, _: holdings.get_top_instruments(holdings_df, count),
    )


def portfolio_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure herding as the portfolio weight overlap between each pair of agents, per table and month."""
    positions = analyse_holdings(
        read_table(spark, data_dir, "panel_rows"), holdings.positions
    )
    with JobOutput(spark, out_dir) as out:
        return holdings.overlap(out.table("positions").replace(positions))


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each instrument's published portfolio share."""
    return holdings.compute_share_quantiles(read_table(spark, data_dir, "panel_rows"))


def _write_weight_vectors(
    out: JobOutput, data_dir: str, table_name: str
) -> tuple[DataFrame, list[str]]:
    """Write portfolio weight vectors over the most widely held instruments; return the vectors and instruments."""
    weights = out.stage(portfolio_weights(out.spark, data_dir).drop("amount"))
    instruments = styles.get_most_held_instruments(weights)
    return (
        out.table(table_name).replace(
            styles.build_weight_vectors(weights, instruments)
        ),
        instruments,
    )


def _write_centroids(
    out: JobOutput,
    table_name: str,
    key_field: pa.Field,
    centroids: styles.Centroids,
    instruments: list[str],
) -> None:
    rows = [
        {key_field.name: label, "instrument": instrument, "weight": weight}
        for label, centroid in centroids.items()
        for instrument, weight in zip(instruments, centroid)
    ]
    model = pa.Table.from_pylist(
        rows,
        pa.schema([key_field, ("instrument", pa.string()), ("weight", pa.float64())]),
    )
    out.meanwhile(
        out.table(table_name).replace,
        out.spark.createDataFrame(model).hint("rebalance"),
    )


def allocation_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, count: int = 5
) -> DataFrame:
    """Cluster portfolios into allocation styles with k-means on their weights, and persist the centroids."""
    with JobOutput(spark, out_dir) as out:
        vectors, instruments = _write_weight_vectors(out, data_dir, "cluster_vectors")
        cluster, centroids = styles.k_means(vectors, len(instruments), count)
        _write_centroids(
            out,
            "cluster_centres",
            pa.field("cluster", pa.int32()),
            centroids,
            instruments,
        )
        clustered = vectors.withColumn("cluster", cluster)
        return clustered.select(
            *PORTFOLIO_KEYS,
            "cluster",
            styles.distance(F.col("cluster"), centroids).alias("distance")
        )


def fund_class_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    predict_from: str = "202501"
) -> DataFrame:
    """Predict each portfolio's fund from its weights, to fill in missing labels and detect mislabelled tables.

    Trains and persists a nearest-centroid classifier, using each fund's mean weights before ``predict_from``.
    Predictions and the reported accuracy cover the periods from ``predict_from`` onwards.
    """
    fund = F.col("fund")
    is_training = F.col("period") < validate_period(predict_from)
    with JobOutput(spark, out_dir) as out:
        vectors, instruments = _write_weight_vectors(
            out, data_dir, "fund_class_vectors"
        )
        centroids = styles.compute_centroids(
            vectors.filter(is_training & fund.isin(*FUNDS)), fund, len(instruments)
        )
        _write_centroids(
            out,
            "fund_class_model",
            pa.field("fund", pa.string()),
            centroids,
            instruments,
        )
        predicted_fund = (
            styles.find_nearest_centroid(centroids).cast("string").alias("predicted")
        )
        predictions = vectors.filter(~is_training).select(
            *PORTFOLIO_KEYS, fund, predicted_fund
        )
        accuracy = F.avg((fund == F.col("predicted")).cast("double")).alias("accuracy")
        out.report(
            "fund_class_accuracy",
            predictions.agg(F.count(fund).alias("labelled"), accuracy),
        )
        return predictions
