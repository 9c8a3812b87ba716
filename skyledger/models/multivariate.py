"""Per-city multivariate anomaly detection on temperature, humidity and wind."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, covar_samp, expr, stddev

from skyledger.observations import CITY_KEY, READING_KEY, deduplicate_readings
from skyledger.operators.lookups import join_lookup

MIN_READINGS = 30
MIN_DETERMINANT = 1e-6
SCORE_THRESHOLD = 16

_MEASURES = {"t": "temperature_c", "h": "humidity_pct", "w": "wind_speed_ms"}
_MEASURE_PAIRS = ("th", "tw", "hw")
_DETERMINANT = "1 + 2 * th * tw * hw - th * th - tw * tw - hw * hw"
# The quadratic form of the z-scores t, h and w with the adjugate of the correlation matrix.
_ADJUGATE_FORM = (
    "(1 - hw * hw) * t * t + (1 - tw * tw) * h * h + (1 - th * th) * w * w"
    " + 2 * ((tw * hw - th) * t * h + (th * hw - tw) * t * w + (th * tw - hw) * h * w)"
)


def _compute_city_stats(readings: DataFrame) -> DataFrame:
    """Compute the means, standard deviations and correlations of the measures per city.

    Exclude cities with too few readings, a constant measure or a near-singular correlation matrix.
    """
    # Rounding error can give a constant measure a nonzero stddev, so compare min and max instead.
    has_variance = " and ".join(
        f"min({measure}) < max({measure})" for measure in _MEASURES.values()
    )
    correlations = {
        p: expr(f"try_divide({p}, spread_{p[0]} * spread_{p[1]})")
        for p in _MEASURE_PAIRS
    }
    return (
        readings.groupBy(*CITY_KEY)
        .agg(
            expr(f"count(*) >= {MIN_READINGS} and {has_variance}").alias("is_usable"),
            *(
                avg(col(m).cast("double")).alias(f"mean_{key}")
                for key, m in _MEASURES.items()
            ),
            *(
                stddev(measure).alias(f"spread_{key}")
                for key, measure in _MEASURES.items()
            ),
            *(
                covar_samp(*map(_MEASURES.get, pair)).alias(pair)
                for pair in _MEASURE_PAIRS
            ),
        )
        .withColumns(correlations)
        .withColumn("determinant", expr(_DETERMINANT))
        .filter(f"is_usable and determinant >= {MIN_DETERMINANT}")
    )


def multivariate_anomalies(observations: DataFrame) -> DataFrame:
    """Return readings whose per-city squared Mahalanobis distance exceeds `SCORE_THRESHOLD`."""
    readings = deduplicate_readings(observations, "id", *_MEASURES.values()).dropna()
    z_scores = {
        key: expr(f"({measure} - mean_{key}) / spread_{key}")
        for key, measure in _MEASURES.items()
    }
    return (
        join_lookup(
            readings,
            _compute_city_stats(readings),
            CITY_KEY,
            split_by=["api_timestamp"],
        )
        .withColumns(z_scores)
        .withColumn("score", expr(f"({_ADJUGATE_FORM}) / determinant"))
        .filter(col("score") > SCORE_THRESHOLD)
        .select("id", *READING_KEY, *_MEASURES.values(), "score")
    )
