"""K-means clustering of cities by mean temperature, humidity, wind and cloud cover."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_pop, struct

from skyledger.functions.means import float_mean
from skyledger.functions.weather import is_in_valid_range
from skyledger.models.training import feature_vector
from skyledger.observations import CITY_KEY, deduplicate_readings
from skyledger.plans.steps import side_by_side
from skyledger.sources.scratch import checkpoint

MIN_READINGS = 30
# k-means converges to a local optimum, so keep the best of several initialisations.
NUM_INITIALISATIONS = 4
MAX_ITERATIONS = 50

_MEAN_FEATURES = {
    "mean_temperature": "temperature_c",
    "mean_humidity": "humidity_pct",
    "mean_wind": "wind_speed_ms",
    "mean_clouds": "clouds_pct",
}


def _standardise_features(city_means: DataFrame) -> list[Column]:
    """Return each feature's z-score across cities, or 0 if the feature is constant."""
    feature_stats = city_means.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in _MEAN_FEATURES
        )
    ).first()
    return [
        (col(name) - mean) / stddev if has_variance else lit(0)
        for name, (mean, stddev, has_variance) in zip(_MEAN_FEATURES, feature_stats)
    ]


def climate_clusters(observations: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster cities with enough readings on their four standardised means.

    Return each city's unscaled means and its cluster_no.
    """
    means = [
        float_mean(measure).alias(name) for name, measure in _MEAN_FEATURES.items()
    ]
    city_means = checkpoint(
        deduplicate_readings(observations, *_MEAN_FEATURES.values())
        .dropna()
        .filter(is_in_valid_range("temperature_c"))
        .groupBy(*CITY_KEY)
        .agg(count("*").alias("size"), *means)
        .filter(col("size") >= MIN_READINGS)
        .drop("size")
    )
    if city_means.isEmpty():
        return city_means.withColumn("cluster_no", lit(0))

    city_features = city_means.withColumn(
        "features", feature_vector(_standardise_features(city_means))
    )
    estimators = [
        KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            predictionCol="cluster_no",
        )
        for seed in range(NUM_INITIALISATIONS)
    ]
    models = side_by_side(
        observations.sparkSession,
        [partial(kmeans.fit, city_features) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(city_features).drop("features")
