"""Per-city seasonal temperature curves and the seven-day forecast based on them."""

from collections.abc import Sequence
from math import tau

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    date_sub,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    sqrt,
    unix_date,
    zeroifnull,
)

from skyledger.climate.days import city_date_window, valid_daily_means
from skyledger.observations import CITY_KEY
from skyledger.sources.scratch import checkpoint

DAYS_PER_YEAR = 365.25
MIN_BASELINE_DAYS = 90

FORECAST_DAYS = 7
# Z-score for an 80% prediction interval.
INTERVAL_Z_SCORE = 1.2816
# Priors for cities with little history, and their weight in days of observations.
PRIOR_PERSISTENCE = 0.6
PRIOR_STDDEV_C = 3.0
PRIOR_DAYS = 5
# Regularises the curve for short histories, where a warm spell can look like a seasonal change.
CURVE_RIDGE = 2.0
# Backtest forecast origins: every four weeks over the last year.
BACKTEST_DAYS_BACK = range(FORECAST_DAYS, 365, 28)


def _fourier_terms(date_col: str) -> tuple[Column, Column]:
    angle = tau * unix_date(date_col) / DAYS_PER_YEAR
    return F.cos(angle), F.sin(angle)


def _evaluate_curve(date_col: str) -> Column:
    cos, sin = _fourier_terms(date_col)
    return col("level_c") + col("cos_c") * cos + col("sin_c") * sin


def fit_curves(
    daily_df: DataFrame, keys: Sequence[str] = CITY_KEY, ridge: float = 0.0
) -> DataFrame:
    """Fit an annual sinusoid to each key's mean_c by least squares.

    The normal equations are centred and solved from covariances, which Spark aggregates in a
    numerically stable way.
    """
    cos, sin = _fourier_terms("weather_date")
    determinant = "(cc + ridge) * (ss + ridge) - cs * cs"
    return (
        daily_df.select(*keys, col("mean_c").alias("y"), cos.alias("c"), sin.alias("s"))
        .groupBy(*keys)
        .agg(
            count("*").alias("day_count"),
            (ridge / count("*")).alias("ridge"),
            *(avg(name).alias(name) for name in "ycs"),
            *(
                covar_pop(*pair).alias(pair)
                for pair in ("cc", "ss", "cs", "yc", "ys", "yy")
            ),
        )
        .withColumn(
            "cos_c", expr(f"try_divide(yc * (ss + ridge) - ys * cs, {determinant})")
        )
        .withColumn(
            "sin_c", expr(f"try_divide(ys * (cc + ridge) - yc * cs, {determinant})")
        )
        .selectExpr(
            *keys,
            "day_count",
            "y - cos_c * c - sin_c * s as level_c",
            "cos_c",
            "sin_c",
            "sqrt(abs(yy - cos_c * (yc + ridge * cos_c) - sin_c * (ys + ridge * sin_c))) as rmse_c",
        )
    )


def seasonal_baselines(raw_df: DataFrame) -> DataFrame:
    """Fit a baseline seasonal curve for each city with at least `MIN_BASELINE_DAYS` valid days."""
    return fit_curves(valid_daily_means(raw_df)).filter(
        col("day_count") >= MIN_BASELINE_DAYS
    )


def forecast_next_week(raw_df: DataFrame) -> DataFrame:
    """Forecast daily mean temperature for the seven days after each city's last observed date.

    Each forecast includes an 80% prediction interval.
    """
    return _forecast(checkpoint(valid_daily_means(raw_df)), CITY_KEY)


def week_ahead_backtest(raw_df: DataFrame) -> DataFrame:
    """Backtest the forecast over the past year, per horizon, against a no-change baseline.

    Each forecast uses only data up to its `origin`. Neighbouring cities have correlated weather
    and errors, so a single holdout week would be uninformative. Every city with data by the
    origin is included and forecast from its own last observed date. `unscored_count` counts the
    forecasts with no actual value to score against.
    """
    daily_df = checkpoint(valid_daily_means(raw_df))
    last_date = lit(daily_df.agg(F.max("weather_date")).first()[0]).cast("date")
    origins = array(
        *(date_sub(last_date, days_back) for days_back in BACKTEST_DAYS_BACK)
    )
    training_df = daily_df.withColumn("origin", explode(origins)).filter(
        "weather_date <= origin"
    )
    actuals_df = daily_df.selectExpr(
        "city_name", "weather_date as forecast_date", "mean_c as actual_c"
    )
    return (
        _forecast(training_df, [*CITY_KEY, "origin"])
        .join(actuals_df, ["city_name", "forecast_date"], "left")
        .groupBy("horizon_days")
        .agg(
            count("actual_c").alias("forecast_count"),
            count_if(isnull("actual_c")).alias("unscored_count"),
            expr("avg(predicted_c - actual_c)").alias("bias_c"),
            expr("sqrt(avg(pow(predicted_c - actual_c, 2)))").alias("rmse_c"),
            expr("sqrt(avg(pow(last_mean_c - actual_c, 2)))").alias("no_change_rmse_c"),
            expr("avg(int(actual_c between lower_c and upper_c))").alias(
                "share_in_band"
            ),
        )
    )


def _forecast(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forecast each key from its seasonal curve plus an AR(1) model of the residuals.

    The last residual decays by a factor of `persistence` each day, while the prediction interval
    widens towards the overall spread of the residuals.
    """
    lagged_residual = F.max("departure").over(
        city_date_window().partitionBy(*keys).rangeBetween(-1, -1)
    )
    models_df = (
        daily_df.join(fit_curves(daily_df, keys, CURVE_RIDGE), list(keys))
        .withColumn("departure", col("mean_c") - _evaluate_curve("weather_date"))
        .withColumn("jump", col("departure") - lagged_residual)
        .groupBy(*keys, "day_count", "level_c", "cos_c", "sin_c")
        .agg(
            F.max("weather_date").alias("last_date"),
            max_by("mean_c", "weather_date").alias("last_mean_c"),
            max_by("departure", "weather_date").alias("last_departure"),
            _shrunk_mean_square("departure", PRIOR_STDDEV_C**2).alias("variance"),
            _shrunk_mean_square(
                "jump", 2 * (1 - PRIOR_PERSISTENCE) * PRIOR_STDDEV_C**2
            ).alias("jumps"),
        )
        .withColumn("persistence", expr("greatest(0D, 1 - jumps / (2 * variance))"))
    )

    decay = F.pow("persistence", "horizon_days")
    # The curve has three fitted parameters; autocorrelation reduces the effective sample size.
    curve_uncertainty = expr(
        "least(1D, 3 * (1 + persistence) / (1 - persistence) / day_count)"
    )
    margin = INTERVAL_Z_SCORE * sqrt(
        col("variance") * (1 - decay**2) * (1 + curve_uncertainty)
    )
    predicted = _evaluate_curve("forecast_date") + decay * col("last_departure")
    return (
        models_df.withColumn(
            "horizon_days", expr(f"explode(sequence(1, {FORECAST_DAYS}))")
        )
        .withColumn("forecast_date", date_add("last_date", "horizon_days"))
        .select(
            *keys,
            "forecast_date",
            "horizon_days",
            predicted.alias("predicted_c"),
            (predicted - margin).alias("lower_c"),
            (predicted + margin).alias("upper_c"),
            "last_mean_c",
            "persistence",
            "day_count",
        )
    )


def _shrunk_mean_square(column: str, prior: float) -> Column:
    """Return a mean-square aggregate shrunk towards `prior`, weighted as `PRIOR_DAYS` days."""
    sum_of_squares = zeroifnull(F.sum(F.pow(column, 2)))
    return (sum_of_squares + PRIOR_DAYS * prior) / (count(column) + PRIOR_DAYS)
