"""Default job parameters. Each can be overridden per call."""

from datetime import date
from typing import NamedTuple

from geoloom.operators.quakes.search import Box, CellRange


class Period(NamedTuple):
    """A date range. Weather jobs include the last day; earthquake jobs end at 00:00 on that day."""

    first: date
    last: date

    @property
    def years(self) -> tuple[int, int]:
        """The first and last year."""
        return self.first.year, self.last.year


# Jobs never read the system clock. The CLI overrides this default with the current date.
TODAY = date(2024, 3, 10)
LATEST_BATCH_SINCE = date(2024, 3, 1)

TOUR_STEP = 3
WEEKLY_QUAKES = 666

STATION = "104217X"
MAP_DAY = date(2024, 2, 15)
FORECAST_DAY = date(2023, 2, 15)
BACKTEST_CUT_OFF = date(2024, 1, 1)
CHART_PERIOD = Period(date(2022, 12, 1), date(2024, 2, 29))
TWELVE_MONTHS = Period(date(2023, 2, 1), date(2024, 1, 31))
SUMMER = Period(date(2023, 6, 1), date(2023, 8, 31))

QUAKE_YEAR = Period(date(2023, 1, 1), date(2024, 1, 1))
RECENT_MONTHS = Period(date(2023, 7, 1), date(2024, 3, 7))
NORTH_AMERICA = Box(south=20, north=60, west=-130, east=-60)
DATE_LINE = Box(south=-40, north=60, west=170, east=-170)
AZORES_TO_LEVANT = Box(south=30, north=50, west=-40, east=40)
WEST_PACIFIC_CELLS = CellRange(min_x=4, max_x=6, min_y=3, max_y=5)
NORTH_AMERICA_CELLS = CellRange(min_x=7, max_x=10, min_y=1, max_y=3)
