"""Calendar effects in gap-free daily series. Days without sales count as 0 in every mean."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    month,
    monthname,
    when,
    year,
)

from salescast.functions.dates import is_weekend
from salescast.functions.holidays import HOLIDAYS, is_holiday
from salescast.functions.money import mean_amount, percent_change, ratio
from salescast.operators.joins import literal_table


def month_of_year_average(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute mean daily revenue per month of the year, across all years."""
    return _aggregate_daily_means(
        series.groupBy(
            *keys, month("date").alias("month"), monthname("date").alias("month_name")
        )
    )


def weekend_average(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute mean daily revenue on weekdays and on weekends."""
    weekend = is_weekend("date")
    day_type = when(weekend, "Weekend").otherwise("Weekday")
    return _aggregate_daily_means(
        series.groupBy(
            *keys, weekend.cast("int").alias("is_weekend"), day_type.alias("day_type")
        )
    )


def holiday_uplift(
    series: DataFrame, keys: Sequence[str] = (), holidays: Collection[date] = HOLIDAYS
) -> DataFrame:
    """Compute mean revenue on holidays and non-holidays, and the holiday uplift as a percentage."""
    holiday = is_holiday("date", holidays)
    means = series.groupBy(*keys).agg(
        count_if(holiday).alias("holiday_days"),
        count_if(~holiday).alias("normal_days"),
        _mean_where(holiday).alias("holiday_mean"),
        _mean_where(~holiday).alias("normal_mean"),
    )
    return means.withColumn("uplift_pct", percent_change("holiday_mean", "normal_mean"))


def yearly_calendar_effects(
    series: DataFrame, keys: Sequence[str] = (), holidays: Collection[date] = HOLIDAYS
) -> DataFrame:
    """Compute the weekend-to-weekday revenue gap and the holiday uplift per series and year."""
    weekend = is_weekend("date")
    holiday = is_holiday("date", holidays)
    weekday_mean = _mean_where(~weekend)
    weekend_mean = _mean_where(weekend)
    normal_mean = _mean_where(~holiday)
    holiday_mean = _mean_where(holiday)
    return series.groupBy(*keys, year("date").alias("year")).agg(
        weekday_mean.alias("weekday_mean"),
        weekend_mean.alias("weekend_mean"),
        percent_change(weekend_mean, weekday_mean).alias("weekend_gap_pct"),
        normal_mean.alias("normal_mean"),
        holiday_mean.alias("holiday_mean"),
        percent_change(holiday_mean, normal_mean).alias("holiday_uplift_pct"),
    )


def revenue_around_holidays(
    series: DataFrame, holidays: Mapping[date, str] = HOLIDAYS
) -> DataFrame:
    """Return a single series' revenue on each holiday, the day before and the day after; null outside its date range."""
    if not holidays:
        raise ValueError("The holiday calendar is empty.")
    offset_dates = (
        literal_table(series.sparkSession, holidays.items(), ["holiday_date", "kind"])
        .withColumn("shift", explode(lit([-1, 0, 1])))
        .withColumn("date", date_add("holiday_date", "shift"))
    )
    global_window = Window.partitionBy()
    mean = ratio(F.sum("revenue").over(global_window), count("*").over(global_window))

    def value_at_offset(offset: int, measure: str) -> Column:
        return F.max(when(col("shift") == offset, col(measure)))

    return (
        offset_dates.join(
            series.withColumn("times_mean", ratio("revenue", mean)), "date", "left"
        )
        .groupBy("holiday_date", "kind")
        .agg(
            value_at_offset(0, "revenue").alias("revenue"),
            value_at_offset(-1, "revenue").alias("revenue_day_before"),
            value_at_offset(1, "revenue").alias("revenue_day_after"),
            value_at_offset(0, "times_mean").alias("times_mean"),
        )
    )


def _aggregate_daily_means(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        count("*").alias("day_count"), mean_amount("revenue").alias("mean_revenue")
    )


def _mean_where(condition: Column) -> Column:
    return mean_amount(when(condition, col("revenue")))
