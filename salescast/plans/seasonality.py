"""Jobs that analyse weekly, yearly and holiday seasonality over the full daily revenue series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salescast.functions.money import cast_totals_to_double
from salescast.operators import correlation, seasonality
from salescast.operators.correlation import MAX_LAG
from salescast.operators.features import LAGS
from salescast.plans.inputs import read_daily_totals, read_series


def month_of_year_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily revenue for each month of the year."""
    return seasonality.month_of_year_average(read_series(spark, data_dir))


def weekend_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily revenue for weekdays and weekends."""
    return seasonality.weekend_average(read_series(spark, data_dir))


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uplift in mean revenue on holidays relative to non-holidays."""
    return seasonality.holiday_uplift(read_series(spark, data_dir))


def holiday_calendar_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue on and around each holiday to quantify spikes such as Black Friday."""
    return cast_totals_to_double(
        seasonality.revenue_around_holidays(read_series(spark, data_dir))
    )


def category_calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekend and holiday effects on revenue per category and year."""
    return seasonality.yearly_calendar_effects(
        read_series(spark, data_dir, "category_en"), ["category_en"]
    )


def autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute the autocorrelation of daily revenue with confidence bands. Peaks suggest useful lag features."""
    return correlation.autocorrelation(
        read_daily_totals(spark, data_dir), max_lag=max_lag
    ).drop("day_count")


def category_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute the autocorrelation of daily revenue per category."""
    daily_totals = read_daily_totals(spark, data_dir, "category_en")
    return correlation.autocorrelation(daily_totals, ["category_en"], max_lag).drop(
        "band_99"
    )


def lag_correlation(
    spark: SparkSession, data_dir: str, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Compute the Pearson correlation between daily revenue and its lagged values."""
    return correlation.lag_correlation(read_daily_totals(spark, data_dir), lags=lags)
