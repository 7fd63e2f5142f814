"""Jobs that forecast future revenue and backtest forecast accuracy by horizon.

``holiday_years`` should cover both the data and the forecast horizon; other years are treated as having no holidays.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    isnull,
    lit,
    sequence,
    when,
    zeroifnull,
)

from salescast.forecasting.recursive import (
    add_prediction_intervals,
    backtest_horizons,
    errors_by_horizon,
    fit_and_forecast,
)
from salescast.forecasting.ridge import Ridge
from salescast.forecasting.splits import FOLDS
from salescast.functions.holidays import HOLIDAY_YEARS, holiday_calendar
from salescast.operators.facts import filter_not_null
from salescast.operators.features import History
from salescast.operators.series import (
    aligned_daily_totals,
    all_daily_totals,
    pack_series,
)
from salescast.plans.inputs import read_daily_totals, read_item_facts
from salescast.runtime import checkpoint
from salescast.sources.outputs import OutputFolder


def recursive_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    days: int = 30,
    holiday_years: Sequence[int] = HOLIDAY_YEARS,
    model: Ridge = Ridge(),
) -> DataFrame:
    """Forecast daily revenue past the end of the data, feeding each prediction into the next day's features."""
    return fit_and_forecast(
        read_daily_totals(spark, data_dir),
        days,
        (),
        model,
        holiday_calendar(holiday_years),
    )


def revenue_forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    days: int = 30,
    coverage: float = 0.8,
    holiday_years: Sequence[int] = HOLIDAY_YEARS,
    model: Ridge = Ridge(),
) -> DataFrame:
    """Forecast daily revenue with prediction intervals derived from the backtest errors at each horizon."""
    totals = checkpoint(read_daily_totals(spark, data_dir))
    holidays = holiday_calendar(holiday_years)
    backtest_df = backtest_horizons(totals, days, ridge=model, holidays=holidays)
    return add_prediction_intervals(
        fit_and_forecast(totals, days, ridge=model, holidays=holidays),
        backtest_df,
        coverage,
    )


def category_next_week_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = 7,
    min_days: int = 90,
    holiday_years: Sequence[int] = HOLIDAY_YEARS,
    model: Ridge = Ridge(),
) -> DataFrame:
    """Write next week's daily revenue forecast, fitting one ridge model per category with enough history."""
    keys = ["category_en"]
    series = pack_series(
        aligned_daily_totals(read_item_facts(spark, data_dir), keys), keys, min_days
    )
    forecasts = fit_and_forecast(
        series, days, keys, model, holiday_calendar(holiday_years)
    )
    return OutputFolder(spark, output_dir).write("category_forecast", forecasts)


def product_next_week_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = 7,
    holiday_years: Sequence[int] = HOLIDAY_YEARS,
    model: Ridge = Ridge(),
) -> DataFrame:
    """Write next week's daily revenue forecast for each product with sales, for inventory planning.

    All products share one pooled ridge model. Each series extends to the shop's latest date, so the model also trains
    on products that have stopped selling. Days before a new product's first sale are treated as zero revenue.
    """
    keys = ["product_id"]
    totals = aligned_daily_totals(read_item_facts(spark, data_dir), keys)
    forecasts = fit_and_forecast(
        totals, days, keys, model, holiday_calendar(holiday_years), pooled=True
    )
    return OutputFolder(spark, output_dir).write("product_forecast", forecasts)


def forecast_horizon_backtest(
    spark: SparkSession,
    data_dir: str,
    days: int = 30,
    folds: int = FOLDS,
    holiday_years: Sequence[int] = HOLIDAY_YEARS,
    model: Ridge = Ridge(),
) -> DataFrame:
    """Backtest the recursive forecast and return errors by horizon, showing how far ahead it is reliable."""
    totals = read_daily_totals(spark, data_dir)
    return errors_by_horizon(
        backtest_horizons(
            totals, days, (), folds, model, holiday_calendar(holiday_years)
        )
    )


def category_horizon_backtest(
    spark: SparkSession,
    data_dir: str,
    days: int = 7,
    folds: int = FOLDS,
    holiday_years: Sequence[int] = HOLIDAY_YEARS,
    model: Ridge = Ridge(),
) -> DataFrame:
    """Compare each category's forecast with a weekly seasonal naive baseline at each horizon.

    If a category has insufficient history, its error metrics are null and ``reason`` explains why.
    """
    keys = ["category_en"]
    totals = filter_not_null(
        all_daily_totals(read_item_facts(spark, data_dir), keys), *keys
    )
    min_days = History.behind(model.features).warm_up_days() + folds + 1
    series = pack_series(filter_not_null(totals, "date"), keys, min_days)
    backtest_df = backtest_horizons(
        series, days, keys, folds, model, holiday_calendar(holiday_years)
    )
    date_spans = totals.groupBy(*keys).agg(
        zeroifnull(datediff(F.max("date"), F.min("date")) + 1).alias("span")
    )
    category_horizons = date_spans.withColumn(
        "horizon", explode(sequence(lit(1), lit(days)))
    )
    reason = when(
        col("span") < min_days, f"fewer than {min_days} days of history"
    ).when(isnull("forecasts"), "no test day has actual revenue this far ahead")
    metrics = category_horizons.join(
        errors_by_horizon(backtest_df, keys), [*keys, "horizon"], "left"
    )
    return metrics.withColumns(
        {"reason": reason, "forecasts": zeroifnull("forecasts")}
    ).drop("span")
