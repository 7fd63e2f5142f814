"""Calendar arithmetic on dates and timezone-naive timestamps, independent of time zone and locale."""

import calendar
import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    datediff,
    dayofmonth,
    extract,
    hour,
    last_day,
    lit,
    make_dt_interval,
    month,
    quarter,
    sin,
    substring_index,
    to_date,
    trunc,
    weekday,
    weekofyear,
    year,
)

from salescast.functions.columns import ColumnOrName, as_column


def time_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Extract the date, year, month, quarter, hour and weekday (Monday is 0) from a timestamp."""
    return {
        "date": to_date(timestamp),
        "year": year(timestamp),
        "month": month(timestamp),
        "quarter": quarter(timestamp),
        "hour": hour(timestamp),
        "dayofweek": weekday(timestamp),
    }


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in days, floored: 23:00 to 01:00 is 0, and minus one hour is -1."""
    elapsed = as_column(end) - as_column(start)
    truncated_days = extract(lit("DAY"), elapsed)
    return truncated_days - (elapsed < make_dt_interval(truncated_days)).cast("int")


def is_weekend(date_col: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(date_col) >= int(calendar.SATURDAY)


def calendar_features(date_col: ColumnOrName) -> dict[str, Column]:
    """Build features for a date's position in its week, month and year, using ISO 8601 week numbers."""
    return {
        "month": month(date_col),
        "quarter": quarter(date_col),
        "dayofweek": weekday(date_col),
        "day": dayofmonth(date_col),
        "is_weekend": is_weekend(date_col).cast("int"),
        "days_to_month_end": datediff(last_day(date_col), date_col),
        "week_of_year": weekofyear(date_col),
    }


def cyclical_features(date_col: ColumnOrName) -> dict[str, Column]:
    """Encode month and weekday as sine and cosine pairs, so that December is adjacent to January."""
    month_angle = month(date_col) * math.tau / 12
    weekday_angle = weekday(date_col) * math.tau / 7
    return {
        "month_sin": sin(month_angle),
        "month_cos": cos(month_angle),
        "dayofweek_sin": sin(weekday_angle),
        "dayofweek_cos": cos(weekday_angle),
    }


def month_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(date_col, "month")


def month_label(date_col: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM``, avoiding ``date_format`` because it depends on the session time zone."""
    return substring_index(as_column(date_col).cast("string"), "-", 2)


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar months between two dates: 31 January to 1 February is 1."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
