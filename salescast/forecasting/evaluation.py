"""Forecast metrics, comparisons and diagnostics. Inputs have ``revenue`` and ``prediction`` columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    row_number,
    stddev_pop,
    when,
)

from salescast.functions.columns import alias_columns
from salescast.functions.statistics import forecast_errors
from salescast.operators.distributions import histogram
from salescast.operators.features import TARGET
from salescast.operators.joins import literal_table
from salescast.operators.ranking import value_counts

METRICS = ("mae", "rmse", "mape")
RESIDUAL_BINS = 50


def error_metrics(condition: Column | None = None) -> dict[str, Column]:
    """Return aggregate expressions for ``METRICS``, optionally restricted to rows matching ``condition``."""
    return forecast_errors(
        TARGET if condition is None else when(condition, col(TARGET)), "prediction"
    )


def score(
    predictions: DataFrame, keys: Sequence[str] = (), with_nonzero: bool = False
) -> DataFrame:
    """Compute ``scored_days`` and ``METRICS`` per group.

    A single zero-revenue day severely inflates ``mape``. Set ``with_nonzero`` to add ``nonzero_days`` and
    ``mape_nonzero``, which exclude those days.
    """
    aggregations = {"scored_days": count("*"), **error_metrics()}
    if with_nonzero:
        is_nonzero = col(TARGET) != 0
        aggregations |= {
            "nonzero_days": count_if(is_nonzero),
            "mape_nonzero": error_metrics(is_nonzero)["mape"],
        }
    return predictions.groupBy(*keys).agg(*alias_columns(aggregations))


def score_folds(backtest: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, date range and error metrics of each fold's test set."""
    test_stats = {
        "test_rows": count("*"),
        "test_start": F.min("date"),
        "test_end": F.max("date"),
    }
    return (
        backtest.filter(_is_test())
        .groupBy("fold", *keys)
        .agg(*alias_columns(test_stats | error_metrics()))
    )


def summarize_folds(fold_scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each metric's unweighted mean and population standard deviation across folds."""
    return (
        fold_scores.unpivot(list(keys), list(METRICS), "metric", "value")
        .groupBy(*keys, "metric")
        .agg(avg("value").alias("fold_mean"), stddev_pop("value").alias("fold_std"))
    )


def average_fold_scores(fold_scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the total test row count (``scored_days``) and each metric's unweighted mean per group."""
    means = [avg(metric).alias(f"mean_{metric}") for metric in METRICS]
    return fold_scores.groupBy(*keys).agg(
        F.sum("test_rows").alias("scored_days"), *means
    )


def predictions_with_scores(backtest: DataFrame) -> DataFrame:
    """Join test predictions to their fold's test metrics and training RMSE. Expects a ``with_training`` backtest."""
    is_test = _is_test()
    scores = backtest.groupBy("fold").agg(
        *alias_columns(error_metrics(is_test)),
        error_metrics(~is_test)["rmse"].alias("train_rmse"),
    )
    test_predictions = backtest.filter(is_test).select(
        "fold", "date", col(TARGET).alias("actual"), "prediction"
    )
    # Safe to broadcast: scores has only one row per fold.
    return test_predictions.join(broadcast(scores), "fold")


def compute_residuals(predictions: DataFrame) -> DataFrame:
    """Return the actual revenue, prediction and residual for each day."""
    daily_df = predictions.select("date", col(TARGET).alias("actual"), "prediction")
    return daily_df.withColumn("residual", col("actual") - col("prediction"))


def residual_histogram(residuals: DataFrame, bins: int = RESIDUAL_BINS) -> DataFrame:
    """Count days per equal-width ``residual`` bin. Unbiased residuals are centred on 0."""
    counts = histogram(value_counts(residuals, "residual"), bins).withColumnRenamed(
        "row_count", "day_count"
    )
    return counts.withColumn(
        "total_days", F.sum("day_count").over(Window.partitionBy())
    )


def rank_feature_importances(
    spark: SparkSession, importances: Mapping[str, float]
) -> DataFrame:
    """Rank a fitted model's features by descending importance, breaking ties by name."""
    rank = row_number().over(Window.orderBy(desc("importance"), "feature"))
    return literal_table(
        spark, importances.items(), ["feature", "importance"]
    ).withColumn("importance_rank", rank)


def _is_test() -> Column:
    return col("role") == "test"
