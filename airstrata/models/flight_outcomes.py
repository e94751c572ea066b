"""Delay and cancellation prediction from the schedule and the weather at departure.

All three models are linear. Features are stateless row-level transforms, with categorical values
hashed rather than indexed, so nothing is learned from flights on or after ``score_from`` and unseen
categories are safe. Regularization is tuned on a holdout of the last month before ``score_from``.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    get,
    hour,
    lit,
    log1p,
    percentile,
    struct,
    unwrap_udt,
    when,
    zeroifnull,
)

from airstrata.marts import measures
from airstrata.marts.departures import (
    GOOD_VISIBILITY_KM,
    LOW_VISIBILITY_KM,
    STRONG_WIND_METRES_PER_SECOND,
)
from airstrata.models.linear import N_HASH_BUCKETS, fit_with_best_penalty
from airstrata.operators.joins import lookup_join
from airstrata.settings import DELAY_THRESHOLD_MINUTES
from airstrata.sources.scratch import materialize

FLIGHT_KEY = (
    "carrier_code",
    "carrier_flight_num",
    "origin_airport_dk",
    "scheduled_dep",
)
CATEGORICAL_COLUMNS = ("carrier_code", "origin_airport_dk", "dest_airport_dk")
CLEAR_VISIBILITY_KM = 16

# Clip training labels at these quantiles so outlier arrival times do not skew the fit.
CLIP_QUANTILES = [0.005, 0.995]

# Floating-point summation order varies between runs. Results are reproducible to this precision.
DECIMAL_PLACES = 6


def predict_departure_delay(with_weather: DataFrame, score_from: date) -> DataFrame:
    """Predict the departure delay probability of each flown flight on or after ``score_from``."""
    flown_flights = _filter_timed_departures(with_weather)
    labelled = flown_flights.withColumn(
        "delayed", col("dep_delay_min") >= DELAY_THRESHOLD_MINUTES
    )
    return _with_predicted_probability(labelled, "delayed", score_from).select(
        *FLIGHT_KEY, "horiz_vision", "delayed", col("chance").alias("delay_probability")
    )


def predict_cancellation(with_weather: DataFrame, score_from: date) -> DataFrame:
    """Predict the cancellation probability of each flight on or after ``score_from``."""
    scheduled_flights = with_weather.dropna(subset=["scheduled_dep"])
    return _with_predicted_probability(
        scheduled_flights, "cancelled_flag", score_from
    ).select(
        *FLIGHT_KEY,
        "horiz_vision",
        "cancelled_flag",
        col("chance").alias("cancel_probability"),
    )


def predict_arrival_delay(with_weather: DataFrame, score_from: date) -> DataFrame:
    """Predict the arrival delay of each flight on or after ``score_from``, given its departure delay.

    The target is arrival delay minus departure delay: the minutes gained or lost en route.
    """
    dep_delay = col("dep_delay_min")
    delay_change = col("arr_delay_min").cast("double") - dep_delay
    train_df, score_df = _split(
        _filter_timed_departures(with_weather).withColumn("label", delay_change),
        score_from,
    )
    if label_bounds := train_df.agg(percentile("label", CLIP_QUANTILES)).first()[0]:
        train_df = train_df.withColumn("label", _clip(col("label"), *label_bounds))
    clipped_delay = _clip(dep_delay, -60, 180)
    train_df, score_df = (
        _with_features(df, lateness=clipped_delay) for df in (train_df, score_df)
    )
    score_df = fit_with_best_penalty(
        train_df, _is_held_out(score_from), logistic=False
    )(score_df)
    predicted_delay = F.round(dep_delay + col("prediction"), DECIMAL_PLACES).alias(
        "predicted_arr_delay"
    )
    return score_df.select(
        *FLIGHT_KEY, "dep_delay_min", "arr_delay_min", predicted_delay
    )


def _with_predicted_probability(
    df: DataFrame, label_column: str, score_from: date
) -> DataFrame:
    labelled = _with_features(df).withColumn("label", col(label_column).cast("double"))
    train_df, score_df = _split(labelled, score_from)
    predictions = fit_with_best_penalty(
        train_df, _is_held_out(score_from), logistic=True
    )(score_df)
    return predictions.withColumn("chance", F.round("prediction", DECIMAL_PLACES))


def _is_held_out(score_from: date) -> Column:
    return col("flight_date") >= add_months(lit(score_from), -1)


def _with_features(df: DataFrame, **extra_features: Column) -> DataFrame:
    """Add numeric (``numbers``) and hashed categorical (``codes``) features.

    Measures are clipped to plausible ranges, and nulls are filled with 0.
    """
    visibility = _clip(col("horiz_vision"), 0, CLEAR_VISIBILITY_KM)
    wind_speed = _clip(col("wind_speed"), 0, 30)
    feature_exprs = {
        "low_visibility": visibility < LOW_VISIBILITY_KM,
        "reduced_visibility": visibility < GOOD_VISIBILITY_KM,
        "haze": math.log1p(CLEAR_VISIBILITY_KM) - log1p(visibility),
        "no_visibility_reading": visibility.isNull(),
        "strong_wind": wind_speed >= STRONG_WIND_METRES_PER_SECOND,
        "wind": wind_speed,
        "frost": col("air_temperature") <= 0,
        "dampness": _clip(col("humidity"), 0, 100),
        "phenomenon": col("description_rain").isNotNull(),
        "time_of_day": hour("scheduled_dep"),
        "distance": _clip(col("distance_miles"), 0, 5000),
        **extra_features,
    }
    numeric_features = (
        zeroifnull(value.cast("double")).alias(name)
        for name, value in feature_exprs.items()
    )
    hash_lookup = materialize(_build_feature_hash_lookup(df))
    categorical_features = []
    for column in CATEGORICAL_COLUMNS:
        df = lookup_join(
            df,
            hash_lookup.select(column, col("slot").alias(f"{column}_slot")),
            [column],
        )
        bucket = col(f"{column}_slot")
        indicator = bucket.isNotNull().cast("double")
        categorical_features.append(
            struct(zeroifnull(bucket).alias("slot"), indicator.alias("amount"))
        )
    return df.withColumns(
        {"numbers": struct(*numeric_features), "codes": struct(*categorical_features)}
    )


def _build_feature_hash_lookup(df: DataFrame) -> DataFrame:
    """Map each distinct categorical value to its hash bucket (``slot``), one value per row.

    Hashing only the distinct values is much faster than hashing every flight.
    """
    categories = df.groupingSets(
        [[column] for column in CATEGORICAL_COLUMNS], *CATEGORICAL_COLUMNS
    ).count()
    hasher = FeatureHasher(
        inputCols=list(CATEGORICAL_COLUMNS),
        outputCol="hashed",
        numFeatures=N_HASH_BUCKETS,
    )
    bucket = get(unwrap_udt("hashed")["indices"], 0)
    return hasher.transform(categories).select(
        *CATEGORICAL_COLUMNS, bucket.alias("slot")
    )


def _filter_timed_departures(with_weather: DataFrame) -> DataFrame:
    return with_weather.filter(measures.is_flown()).dropna(
        subset=["scheduled_dep", "dep_delay_min"]
    )


def _split(df: DataFrame, score_from: date) -> tuple[DataFrame, DataFrame]:
    """Split at ``score_from`` into a labelled training set and a scoring set."""
    is_training = col("flight_date") < score_from
    return df.filter(is_training & col("label").isNotNull()), df.filter(~is_training)


def _clip(value: Column, lower_bound: float, upper_bound: float) -> Column:
    return (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
