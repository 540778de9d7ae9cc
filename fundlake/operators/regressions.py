"""Least-squares regressions for all series, solved in closed form from moments computed in a single aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.arrays import stack_rows
from fundlake.functions.numbers import has_multiple_values
from fundlake.functions.periods import inclusive_range, date_to_month_index
from fundlake.operators.returns import MONTHS_PER_YEAR, SERIES_KEYS
from fundlake.vocabulary import FUNDS, SYSTEM

MIN_MONTHS = 12

# Two regressors are treated as collinear if their unshared fraction of variance (1 - r^2) is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_style_regressions(months: DataFrame) -> DataFrame:
    """Fit each intermediate fund's return as ``alpha + beta_a * A + beta_e * E``; null where the fit is not unique."""
    riskiest_fund, *intermediate_funds, safest_fund = FUNDS
    fund_returns = stack_rows((F.lit(fund), fund) for fund in intermediate_funds)
    observations = months.select(
        "site_id",
        F.col(riskiest_fund).alias("a"),
        F.col(safest_fund).alias("e"),
        fund_returns.alias("fund", "r"),
    )
    covariance_pairs = ["aa", "ae", "ee", "ar", "er", "rr"]
    moments = (
        observations.dropna()
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("months"),
            *[F.avg(name).alias(f"mean_{name}") for name in "aer"],
            *[
                F.when(
                    has_multiple_values(x) & has_multiple_values(y), F.covar_pop(x, y)
                )
                .otherwise(0.0)
                .alias(x + y)
                for x, y in covariance_pairs
            ],
        )
    )
    aa, ae, ee, ar, er, rr = map(F.col, covariance_pairs)
    determinant = F.when(
        aa * ee - ae * ae > _COLLINEARITY_TOLERANCE * aa * ee, aa * ee - ae * ae
    )
    beta_a = (ar * ee - er * ae) / determinant
    beta_e = (er * aa - ar * ae) / determinant
    return moments.filter(F.col("months") >= MIN_MONTHS).select(
        *SERIES_KEYS,
        "months",
        (F.col("mean_r") - beta_a * F.col("mean_a") - beta_e * F.col("mean_e")).alias(
            "alpha"
        ),
        beta_a.alias("beta_a"),
        beta_e.alias("beta_e"),
        F.try_divide(beta_a * ar + beta_e * er, rr).alias("r_squared"),
    )


def forecast_asset_growth(assets: DataFrame, horizon_months: int) -> DataFrame:
    """Fit a log-linear trend to each fund's system assets over calendar time and extrapolate ``horizon_months`` ahead."""
    month_index = date_to_month_index(F.col("month"))
    log_assets = F.log("assets")
    fits = (
        assets.filter((F.col("name") == SYSTEM) & (F.col("assets") > 0))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("months"),
            F.max("month").alias("last_month"),
            F.regr_slope(log_assets, month_index).alias("slope"),
            F.avg(log_assets).alias("mean_level"),
            (F.max(month_index) - F.avg(month_index)).alias("last_offset"),
        )
    )
    horizon = F.explode(inclusive_range(F.lit(1), F.lit(horizon_months)))
    forecast_rows = fits.filter(F.col("months") >= MIN_MONTHS).withColumn(
        "horizon", horizon
    )
    return forecast_rows.select(
        *SERIES_KEYS,
        "horizon",
        F.add_months("last_month", "horizon").alias("month"),
        "months",
        F.exp(
            F.col("mean_level")
            + F.col("slope") * (F.col("last_offset") + F.col("horizon"))
        ).alias("forecast"),
        F.exp(MONTHS_PER_YEAR * F.col("slope")).alias("annual_factor"),
    )
