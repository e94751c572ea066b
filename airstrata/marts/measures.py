"""Flight measure definitions shared by all marts and streams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit, rtrim, when

from airstrata.functions.timestamps import month_start
from airstrata.settings import DELAY_THRESHOLD_MINUTES

WEATHER_CANCELLATION_CODE = "B"


def flight_month() -> Column:
    return month_start(col("flight_date")).alias("flight_month")


def is_flown() -> Column:
    return ~col("cancelled_flag")


def flown_delay() -> Column:
    """Return the departure delay if the flight was not cancelled, otherwise null."""
    return when(is_flown(), col("dep_delay_min"))


def flights() -> Column:
    return count("*").alias("flights")


def cancelled_count() -> Column:
    return count_if("cancelled_flag").alias("cancelled")


def weather_cancelled_count() -> Column:
    has_weather_code = rtrim("cancellation_code") == WEATHER_CANCELLATION_CODE
    return count_if(col("cancelled_flag") & has_weather_code).alias("weather_cancelled")


def delayed() -> Column:
    return count_if(flown_delay() >= DELAY_THRESHOLD_MINUTES).alias("delayed")


def mean_dep_delay() -> Column:
    return avg(flown_delay()).alias("mean_dep_delay")


def total_delay_minutes() -> Column:
    """Sum departure delay minutes, counting early departures as zero."""
    return F.sum(greatest(flown_delay(), lit(0))).alias("delay_minutes")
