"""Publish model outputs to the ``dm`` layer, computed from stored warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from airstrata.marts.publish import Mart
from airstrata.models import faults, flight_outcomes, regimes
from airstrata.tables import STAGED_WEATHER, WEATHER_HISTORY


def model_marts(score_from: date) -> dict[str, Mart]:
    """Return the model marts. Flight models train before ``score_from`` and score the rest."""

    def build_prediction_mart(predict: Callable[..., DataFrame]) -> Mart:
        return Mart(partial(predict, score_from=score_from), ["dm.departure_weather"])

    return {
        "predict_departure_delay": build_prediction_mart(
            flight_outcomes.predict_departure_delay
        ),
        "predict_cancellation": build_prediction_mart(
            flight_outcomes.predict_cancellation
        ),
        "predict_arrival_delay": build_prediction_mart(
            flight_outcomes.predict_arrival_delay
        ),
        "weather_regimes": Mart(regimes.weather_regimes, [WEATHER_HISTORY]),
        "faulty_readings": Mart(faults.faulty_readings, [STAGED_WEATHER]),
    }
