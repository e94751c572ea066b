"""Model queries over an extract. Flight models train on data through May 2024 and score June."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airstrata.extract import Extract
from airstrata.marts.queries import departure_weather
from airstrata.models import faults, flight_outcomes, regimes

SCORE_FROM = date(2024, 6, 1)


def predict_departure_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of a delayed departure for each June flight."""
    return flight_outcomes.predict_departure_delay(
        departure_weather(spark, folder), SCORE_FROM
    )


def predict_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of cancellation for each June flight."""
    return flight_outcomes.predict_cancellation(
        departure_weather(spark, folder), SCORE_FROM
    )


def predict_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the arrival delay of each June flight, including those with no reported arrival."""
    return flight_outcomes.predict_arrival_delay(
        departure_weather(spark, folder), SCORE_FROM
    )


def weather_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the weather history versions into six regimes."""
    return regimes.weather_regimes(Extract(spark, folder).history())


def detect_faulty_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes and stuck sensors in the staged readings."""
    return faults.faulty_readings(Extract(spark, folder).staged_weather())
