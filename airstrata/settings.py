"""Default warehouse scope and reporting settings, which jobs can override."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the period starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def of_month(cls, year: int, month: int) -> Period:
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    def months(self) -> list[str]:
        """Return the months that overlap the period, formatted as ``YYYY-MM``."""
        first_index, last_index = (
            day.year * 12 + day.month - 1 for day in (self.first, self.last)
        )
        return [
            f"{index // 12:04d}-{index % 12 + 1:02d}"
            for index in range(first_index, last_index + 1)
        ]


# IATA codes of the airports whose departures populate the two flight fact tables.
HOME_AIRPORTS = ("JAC", "LAR", "GCC", "RIW")

# ICAO codes of the weather stations at those airports.
HOME_STATIONS = ("KGCC", "KJAC", "KLAR", "KRIW")

# Staging filters flights to this date range.
REPORTING_PERIOD = Period(date(2024, 1, 1), date(2024, 6, 30))

# Minimum delay, in minutes, for a flight to count as delayed.
DELAY_THRESHOLD_MINUTES = 15
