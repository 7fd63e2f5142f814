"""The retail holiday calendar and the flags derived from it."""

import calendar
from collections.abc import Collection, Iterable
from datetime import date, timedelta
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql.functions import lit, unix_date

from salescast.functions.columns import ColumnOrName

# Brazil's national holidays that fall on the same month and day every year.
FIXED_HOLIDAYS = (
    "01-01",
    "04-21",
    "05-01",
    "09-07",
    "10-12",
    "11-02",
    "11-15",
    "12-25",
)

# Years covered by the default calendar.
HOLIDAY_YEARS = (2016, 2017, 2018)


def black_friday(year: int) -> date:
    """Return the day after the fourth Thursday of November."""
    earliest = date(year, 11, 23)
    return earliest + timedelta(days=(calendar.FRIDAY - earliest.weekday()) % 7)


def holiday_calendar(years: Iterable[int]) -> dict[date, str]:
    """Map each holiday in ``years`` to its type (``fixed`` or ``black_friday``), sorted by date."""
    holiday_types = {}
    for year in years:
        holiday_types.update(
            {
                date.fromisoformat(f"{year:04d}-{month_day}"): "fixed"
                for month_day in FIXED_HOLIDAYS
            }
        )
        holiday_types[black_friday(year)] = "black_friday"
    return dict(sorted(holiday_types.items()))


HOLIDAYS = MappingProxyType(holiday_calendar(HOLIDAY_YEARS))


def holiday_features(
    date_col: ColumnOrName, holidays: Collection[date] = HOLIDAYS
) -> dict[str, Column]:
    """Build independent 0/1 flags for a holiday on the same, next and previous day. Date literals avoid a join."""
    epoch_days = [lit((holiday - date(1970, 1, 1)).days) for holiday in holidays]
    offsets = {"is_holiday": 0, "is_pre_holiday": 1, "is_post_holiday": -1}
    return {
        flag: (unix_date(date_col) + offset).isin(epoch_days).cast("int")
        for flag, offset in offsets.items()
    }


def is_holiday(date_col: ColumnOrName, holidays: Collection[date] = HOLIDAYS) -> Column:
    """Return whether the date is in ``holidays``."""
    return holiday_features(date_col, holidays)["is_holiday"] == 1
