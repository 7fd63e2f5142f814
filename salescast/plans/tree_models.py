"""Backtest, holdout and diagnostic jobs for random forests and gradient-boosted trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salescast.forecasting import evaluation
from salescast.forecasting.base import Forecaster
from salescast.forecasting.boosting import GradientBoosting
from salescast.forecasting.evaluation import RESIDUAL_BINS
from salescast.forecasting.forest import RandomForest
from salescast.forecasting.splits import FOLDS, expanding_folds, holdout
from salescast.plans.inputs import read_features, read_reusable_features
from salescast.plans.linear_models import TEST_DAYS
from salescast.runtime import checkpoint
from salescast.sources.outputs import OutputFolder


def random_forest_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = FOLDS,
    model: Forecaster = RandomForest(),
) -> DataFrame:
    """Backtest a random forest, write each fold's test predictions and report error summary statistics."""
    features_df = read_reusable_features(spark, data_dir, features=model.features)
    return run_and_write_backtest(
        OutputFolder(spark, output_dir), features_df, model, folds
    )


def gradient_boosting_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = FOLDS,
    model: Forecaster = GradientBoosting(),
) -> DataFrame:
    """Backtest gradient boosting, write each fold's test predictions and report error summary statistics."""
    features_df = read_reusable_features(spark, data_dir, features=model.features)
    return run_and_write_backtest(
        OutputFolder(spark, output_dir), features_df, model, folds
    )


def holdout_forecast(
    spark: SparkSession,
    data_dir: str,
    test_days: int = TEST_DAYS,
    model: Forecaster = RandomForest(),
) -> DataFrame:
    """Return actual and predicted revenue for the last ``test_days`` days, training on all earlier days."""
    features_df = read_reusable_features(spark, data_dir, features=model.features)
    backtest_df = model.backtest(holdout(features_df, test_days), with_training=True)
    return evaluation.predictions_with_scores(backtest_df).drop("fold")


def pooled_forest_holdout(
    spark: SparkSession,
    data_dir: str,
    test_days: int = TEST_DAYS,
    model: Forecaster = RandomForest(),
) -> DataFrame:
    """Return actual and predicted holdout revenue per category, using one forest trained on all categories."""
    features_df = checkpoint(
        read_features(spark, data_dir, "category_en", features=model.features)
    )
    predictions_df = model.backtest(holdout(features_df, test_days))
    return predictions_df.select(
        "category_en", "date", col("revenue").alias("actual"), "prediction"
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: RandomForest = RandomForest(),
) -> DataFrame:
    """Fit a forest on the full history, rank its features by importance and report the top 15 and top 10."""
    fitted_model = model.fit(
        read_reusable_features(spark, data_dir, features=model.features)
    )
    ranked_df = evaluation.rank_feature_importances(spark, fitted_model.importances())
    top_features = {
        f"top_{n}_features": ranked_df.filter(f"importance_rank <= {n}")
        for n in (15, 10)
    }
    return OutputFolder(spark, output_dir).report(
        feature_importance=ranked_df, **top_features
    )["feature_importance"]


def forest_residuals(
    spark: SparkSession, data_dir: str, model: Forecaster = RandomForest()
) -> DataFrame:
    """Return the daily in-sample residuals of a forest fitted on the full history."""
    features_df = read_reusable_features(spark, data_dir, features=model.features)
    return evaluation.compute_residuals(model.fit(features_df).transform(features_df))


def residual_histogram(
    spark: SparkSession,
    data_dir: str,
    bins: int = RESIDUAL_BINS,
    model: Forecaster = RandomForest(),
) -> DataFrame:
    """Group the forest's in-sample residuals into equal-width bins to show bias and outliers."""
    return evaluation.residual_histogram(forest_residuals(spark, data_dir, model), bins)


def run_and_write_backtest(
    output: OutputFolder, features_df: DataFrame, model: Forecaster, folds: int = FOLDS
) -> DataFrame:
    """Backtest a model, then write its test predictions with per-fold error metrics and a summary across folds."""
    backtest_df = model.backtest(
        expanding_folds(features_df, folds), with_training=True
    )
    return output.report(
        test_predictions=evaluation.predictions_with_scores(backtest_df),
        fold_summary=evaluation.summarize_folds(evaluation.score_folds(backtest_df)),
    )["test_predictions"]
