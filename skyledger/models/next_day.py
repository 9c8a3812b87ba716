"""Next-day temperature, rain and risk models, trained on all cities and tested on the final weeks.

To avoid data leakage, each day's features come only from earlier days of the same city, and the
models are trained only on days before the test period.
"""

from math import tau

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    datediff,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    sin,
    struct,
    when,
)

from skyledger.climate.days import city_date_window
from skyledger.functions.means import float_mean
from skyledger.functions.times import DAY, to_micros, weather_date
from skyledger.functions.weather import (
    EXTREME_HEAT_C,
    null_if_out_of_range,
    is_at_risk,
    rain_flag,
)
from skyledger.models.training import (
    feature_vector,
    fit_classifier,
    fit_regression,
    report_metrics,
)
from skyledger.observations import CITY_KEY, CITY_DAY_KEY, deduplicate_readings
from skyledger.sources.files import Folder
from skyledger.sources.scratch import checkpoint

TEST_DAYS = 28

# Measures are centred on typical values so that missing ones can be imputed with 0.
TYPICAL_HUMIDITY_PCT = 60
TYPICAL_CLOUDS_PCT = 50
TYPICAL_PRESSURE_HPA = 1013
TYPICAL_WIND_MS = 4
# Higher wind speeds are treated as sensor faults.
MAX_WIND_MS = 100


def _rolling_mean(column: str, window_days: int) -> Column:
    """Return the trailing mean of a daily column over `window_days`, including the current day."""
    return avg(column).over(city_date_window().rangeBetween(1 - window_days, 0))


def _last_non_null(column: str) -> Column:
    """Return an aggregate expression for the group's latest non-null value."""
    return max_by(column, when(isnotnull(column), col("api_timestamp")))


def _build_examples(
    observations: DataFrame, days: DataFrame, feature_exprs: dict[str, Column]
) -> DataFrame:
    """Pair each day's `outcome` with the previous day's features and add an `is_test` flag.

    Days with no row for the previous calendar day are excluded.
    """
    last_date = observations.agg(F.max("api_timestamp").cast("date")).first()[0]
    next_row = lead(struct("weather_date", "outcome")).over(city_date_window())
    days_to_end = datediff(lit(last_date).cast("date"), "next.weather_date")
    return checkpoint(
        days.withColumns({**feature_exprs, "next": next_row})
        .filter("datediff(next.weather_date, weather_date) = 1")
        .select(
            *CITY_KEY,
            "next.*",
            *feature_exprs,
            (days_to_end < TEST_DAYS).alias("is_test"),
        )
    )


def forecast_temperature(observations: DataFrame, model_dir: Folder) -> DataFrame:
    """Forecast each test day's mean temperature by predicting the change from the previous day."""
    # Daily means are biased towards the hours polled, so encode time of day to correct for it.
    time_angle = tau * pmod(to_micros("api_timestamp"), lit(DAY)) / DAY
    days = (
        deduplicate_readings(
            observations, null_if_out_of_range("temperature_c").alias("temperature")
        )
        .filter("temperature is not null")
        .groupBy(*CITY_KEY, weather_date())
        .agg(
            float_mean("temperature").alias("outcome"),
            (
                _last_non_null("temperature") - min_by("temperature", "api_timestamp")
            ).alias("warming"),
            avg(cos(time_angle)).alias("by_night"),
            avg(sin(time_angle)).alias("by_morning"),
        )
    )
    deviations = {
        f"{name}_against_{window_days}_days": col(name)
        - _rolling_mean(name, window_days)
        for name, window_sizes in {
            "outcome": (2, 4, 7, 21),
            "warming": (7,),
            "by_night": (7,),
            "by_morning": (7,),
        }.items()
        for window_days in window_sizes
    }
    examples = _build_examples(
        observations, days, {"previous_c": col("outcome"), **deviations}
    )
    features = [col(name) for name in deviations]
    training = examples.filter("not is_test").withColumn(
        "label", expr("outcome - previous_c")
    )
    forecasts = (
        fit_regression(training, features, model_dir)
        .transform(
            examples.filter("is_test").withColumn("features", feature_vector(features))
        )
        .selectExpr(
            *CITY_DAY_KEY,
            "outcome as actual_c",
            "previous_c",
            "previous_c + prediction as predicted_c",
        )
    )
    metrics = forecasts.selectExpr(
        "count(*) as rows",
        "sqrt(avg(pow(predicted_c - actual_c, 2))) as rmse",
        "sqrt(avg(pow(previous_c - actual_c, 2))) as persistence_rmse",
    )
    report_metrics(model_dir, **metrics.first().asDict())
    return forecasts


def _daily_conditions(observations: DataFrame, event_flag: Column) -> DataFrame:
    """Aggregate the event outcome and the weather predictors per city and day."""
    wind = col("wind_speed_ms").cast("double")
    readings = deduplicate_readings(
        observations,
        event_flag.cast("int").alias("happened"),
        (null_if_out_of_range("temperature_c") - EXTREME_HEAT_C)
        .cast("double")
        .alias("heat"),
        (null_if_out_of_range("humidity_pct") - TYPICAL_HUMIDITY_PCT).alias("humidity"),
        (null_if_out_of_range("clouds_pct") - TYPICAL_CLOUDS_PCT).alias("clouds"),
        (null_if_out_of_range("pressure_hpa") - TYPICAL_PRESSURE_HPA).alias("pressure"),
        when(wind.between(0, MAX_WIND_MS), wind - TYPICAL_WIND_MS).alias("wind"),
    )
    end_of_day_columns = ("happened", "humidity", "clouds", "pressure", "wind")
    return readings.groupBy(*CITY_KEY, weather_date()).agg(
        (F.max("happened") == 1).alias("outcome"),
        F.max("happened").alias("happened"),
        avg("happened").alias("share"),
        log(count("*")).alias("polls"),
        F.max("heat").alias("heat"),
        F.max("wind").alias("wind"),
        *(_last_non_null(name).alias(f"closing_{name}") for name in end_of_day_columns),
    )


def _predict_probabilities(
    observations: DataFrame,
    event_flag: Column,
    feature_exprs: dict[str, Column],
    outcome_alias: str,
    model_dir: Folder,
) -> DataFrame:
    base_columns = (
        "happened",
        "share",
        "polls",
        "closing_happened",
        "closing_pressure",
        "closing_wind",
    )
    feature_exprs = {
        **{f"last_{column}": col(column) for column in base_columns},
        "pressure_trend": col("closing_pressure")
        - _rolling_mean("closing_pressure", 2),
        "frequency": _rolling_mean("happened", 14),
        **feature_exprs,
    }
    examples = _build_examples(
        observations, _daily_conditions(observations, event_flag), feature_exprs
    )
    examples = examples.withColumn("label", col("outcome").cast("double"))
    features = [col(name) for name in feature_exprs]
    predictions = fit_classifier(
        examples.filter("not is_test"), features, model_dir
    ).transform(
        examples.filter("is_test").withColumn("features", feature_vector(features))
    )
    probability = vector_to_array(col("probability"))[1]
    row_count, brier_score = predictions.agg(
        count("*"), avg(F.pow(probability - col("label"), 2))
    ).first()
    auc = BinaryClassificationEvaluator().evaluate(predictions) if row_count else None
    report_metrics(
        model_dir, rows=row_count, area_under_roc=auc, brier_score=brier_score
    )
    return predictions.select(
        *CITY_DAY_KEY,
        col("outcome").alias(outcome_alias),
        probability.alias("probability"),
    )


def predict_rain(observations: DataFrame, model_dir: Folder) -> DataFrame:
    """Return each test day's probability of rain and the actual outcome."""
    feature_exprs = {
        "last_humidity": col("closing_humidity"),
        "last_clouds": col("closing_clouds"),
        "damper_than_usual": col("closing_humidity")
        - _rolling_mean("closing_humidity", 14),
        "clouding_over": col("closing_clouds") - _rolling_mean("closing_clouds", 2),
        "pressure_anomaly": col("closing_pressure")
        - _rolling_mean("closing_pressure", 7),
    }
    return _predict_probabilities(
        observations, rain_flag(), feature_exprs, "rained", model_dir
    )


def predict_risk(observations: DataFrame, model_dir: Folder) -> DataFrame:
    """Return each test day's probability of extreme heat or high wind and the actual outcome."""

    def heat_hinge(heat: Column) -> Column:
        """Return degrees above (heat threshold - 10), clipped at 0 so all cool days score alike."""
        return greatest(heat + 10, lit(0))

    feature_exprs = {
        "last_heat": heat_hinge(col("heat")),
        "recent_heat": heat_hinge(_rolling_mean("heat", 7)),
        "last_wind": col("wind"),
        "usual_wind": _rolling_mean("wind", 14),
        "freshening": col("closing_wind") - _rolling_mean("closing_wind", 2),
    }
    return _predict_probabilities(
        observations, is_at_risk(), feature_exprs, "at_risk", model_dir
    )
