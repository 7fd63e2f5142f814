"""Jobs that build forecasting features and measure their correlation with revenue."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from salescast.functions.holidays import HOLIDAY_YEARS, holiday_calendar
from salescast.operators import correlation, features, point_in_time
from salescast.operators.facts import add_purchase_times, order_facts, filter_not_null
from salescast.operators.features import LAGS, WINDOWS
from salescast.plans.inputs import load_shop_tables, read_daily_totals, read_features
from salescast.sources.outputs import OutputFolder
from salescast.sources.schemas import ORDER_UPDATE_COLUMNS, SHOP_COLUMNS
from salescast.sources.tables import read_table


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    holiday_years: Sequence[int] = HOLIDAY_YEARS,
) -> DataFrame:
    """Write the daily series with lag, rolling, calendar, cyclical and holiday features, excluding warm-up days."""
    output = OutputFolder(spark, output_dir)
    daily_totals = read_daily_totals(spark, data_dir)
    matrix = features.feature_matrix(
        daily_totals,
        lags=lags,
        windows=windows,
        holidays=holiday_calendar(holiday_years),
    )
    stored_matrix = output.write("feature_matrix", matrix)
    output.report(feature_summary=features.summarize_matrix(stored_matrix))
    return stored_matrix


def point_in_time_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    holiday_years: Sequence[int] = HOLIDAY_YEARS,
) -> DataFrame:
    """Write a point-in-time training set whose features use only order versions known at the start of each day.

    Late-arriving deliveries, cancellations and corrections affect the target but do not leak into past features.
    The written ``training_set`` also includes the calendar and holiday features.
    """
    tables = load_shop_tables(spark, data_dir)
    updates = read_table(spark, data_dir, "order_updates", ORDER_UPDATE_COLUMNS)
    facts = order_facts(
        replace(
            tables,
            shop_orders=point_in_time.build_order_history(tables.shop_orders, updates),
        )
    )
    history_features = point_in_time.point_in_time_features(facts, lags, windows)
    training_set = features.add_date_features(
        history_features, holiday_calendar(holiday_years)
    )
    return (
        OutputFolder(spark, output_dir)
        .write("training_set", training_set)
        .select(*history_features.columns)
    )


def feature_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days and features available after the warm-up period, without writing the feature matrix."""
    return features.summarize_matrix(read_features(spark, data_dir))


def daily_lag_rolling_features(
    spark: SparkSession,
    data_dir: str,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Return the full daily series with lags and rolling statistics for trend analysis."""
    return features.add_history_features(
        read_daily_totals(spark, data_dir), lags=lags, windows=windows
    )


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features and target as doubles, with a row index ordered by date."""
    return features.prepare_model_input(read_features(spark, data_dir))


def order_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar, cyclical and holiday features for each order with a non-null purchase timestamp."""
    orders = add_purchase_times(
        read_table(spark, data_dir, "shop_orders", SHOP_COLUMNS["shop_orders"])
    )
    return features.add_date_features(
        filter_not_null(orders, "order_purchase_timestamp").select(
            "order_id", "date", "hour"
        )
    )


def product_lag_rolling_features(
    spark: SparkSession,
    data_dir: str,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Return each product's daily series with lag and rolling features, which are null during the warm-up period."""
    daily_totals = read_daily_totals(spark, data_dir, "product_id")
    return features.add_history_features(daily_totals, ["product_id"], lags, windows)


def category_state_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature matrix for each combination of category and customer state."""
    matrix = read_features(spark, data_dir, "category_en", "customer_state")
    return OutputFolder(spark, output_dir).write(
        "category_state_feature_matrix", matrix
    )


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model features by their correlation with daily revenue."""
    return correlation.ranked_target_correlations(read_features(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and revenue to identify redundant features."""
    return correlation.correlation_matrix(read_features(spark, data_dir))


def pooled_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with revenue, pooled across all products' daily series."""
    return correlation.target_correlations(read_features(spark, data_dir, "product_id"))
