"""K-means clustering of weather regimes across all stations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, when

from airstrata.models.linear import GIVE_UP_AFTER, require_convergence
from airstrata.plans.weather import filter_effective_versions
from airstrata.sources.scratch import materialize

FEATURE_COLUMNS = (
    "air_temperature",
    "pressure_sea",
    "humidity",
    "wind_speed",
    "horiz_vision",
)
SEED = 1


def weather_regimes(
    history: DataFrame, regimes: int = 6, partitions: int = 8
) -> DataFrame:
    """Assign a ``regime`` to each version that is ever effective and has all five features.

    The model is fitted on distinct feature combinations, weighted by version count. Partitioning
    and sort order depend only on the values and ``partitions``, so the seeded initialization and
    the clusters are deterministic. Raises ``ConvergenceError`` if the centroids do not converge.
    """
    versions = materialize(
        filter_effective_versions(history)
        .select("airport_rk", "effective_from_dttm", *FEATURE_COLUMNS)
        .dropna()
    )
    points = materialize(versions.groupBy(*FEATURE_COLUMNS).count())
    point_count = points.count()
    if point_count < 2:
        return versions.withColumn("regime", lit(0))

    features = _standardize_features(versions)
    training_df = points.repartition(partitions, *FEATURE_COLUMNS).sortWithinPartitions(
        *FEATURE_COLUMNS
    )
    k_means = KMeans(
        k=min(regimes, point_count),
        seed=SEED,
        weightCol="count",
        predictionCol="regime",
        maxIter=GIVE_UP_AFTER,
        tol=0.002,
    )
    model = k_means.fit(training_df.withColumn("features", features))
    require_convergence(model.summary.numIter, model.getMaxIter())
    return model.transform(versions.withColumn("features", features)).drop("features")


def _standardize_features(versions: DataFrame) -> Column:
    """Return a feature vector scaled to zero mean and unit variance. Constant features become 0."""

    def mean_and_stddev(name: str) -> Column:
        value = col(name).cast("double")
        return array(avg(value), when(F.min(value) < F.max(value), stddev_pop(value)))

    moments = versions.agg(*map(mean_and_stddev, FEATURE_COLUMNS))
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments.first())
    ]
    return array_to_vector(array(*scaled))
