"""Jobs for time series splits, baseline evaluation, and ridge regression backtesting, tuning and export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salescast.forecasting import evaluation, experiments
from salescast.forecasting.base import SeasonalBaseline
from salescast.forecasting.ridge import Ridge, RidgeModel
from salescast.forecasting.scaling import standardize
from salescast.forecasting.splits import FOLDS, expanding_folds, holdout
from salescast.functions.columns import alias_columns
from salescast.functions.statistics import forecast_errors
from salescast.operators.features import MODEL_FEATURES, TARGET, add_history_features
from salescast.operators.joins import union_with_label
from salescast.plans.inputs import (
    read_features_by_series,
    read_daily_totals,
    read_features,
    read_reusable_features,
)
from salescast.runtime import checkpoint
from salescast.sources.outputs import OutputFolder

# Holdout jobs evaluate models on the last three months.
TEST_DAYS = 90


def time_series_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Return the training and test dates of each expanding-window fold."""
    split = expanding_folds(
        checkpoint(read_features(spark, data_dir).select("date")), folds
    )
    return split.rows_by_fold().select("fold", "date", "role")


def standardize_features(
    spark: SparkSession, data_dir: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Assign each day a holdout role and standardise its features using training set statistics only."""
    scaled = standardize(holdout(read_reusable_features(spark, data_dir), test_days))
    return scaled.select("date", "role", *MODEL_FEATURES, TARGET)


def baseline_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the seasonal naive baseline, which uses the revenue from seven days earlier."""
    return evaluation.score(
        SeasonalBaseline().transform(read_features(spark, data_dir))
    )


def product_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal baseline error metrics per product, including MAPE over days with nonzero revenue."""
    keys = ["product_id"]
    lagged = add_history_features(
        read_daily_totals(spark, data_dir, *keys), keys, lags=[7], windows=()
    )
    return evaluation.score(
        SeasonalBaseline().transform(lagged), keys, with_nonzero=True
    )


def ridge_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = FOLDS,
    model: Ridge = Ridge(),
) -> DataFrame:
    """Write per-fold error metrics for ridge regression and report their mean and standard deviation."""
    output = OutputFolder(spark, output_dir)
    matrix = read_reusable_features(spark, data_dir, features=model.features)
    scores = output.write("fold_scores", _ridge_fold_scores(matrix, model, folds))
    output.report(fold_summary=evaluation.summarize_folds(scores))
    return scores


def pooled_ridge_backtest(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, model: Ridge = Ridge()
) -> DataFrame:
    """Compute per-fold error metrics for one ridge model pooled across all products, using shared split dates."""
    return _ridge_fold_scores(
        read_reusable_features(spark, data_dir, "product_id", features=model.features),
        model,
        folds,
    )


def cv_summary(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, model: Ridge = Ridge()
) -> DataFrame:
    """Summarise cross-validation metrics for ridge regression and the seasonal baseline on the same test days."""
    split = expanding_folds(
        read_reusable_features(spark, data_dir, features=model.features), folds
    )
    candidates = {"baseline": SeasonalBaseline(), "ridge": model}
    scores = {
        name: evaluation.score_folds(candidate.backtest(split))
        for name, candidate in candidates.items()
    }
    return evaluation.summarize_folds(union_with_label("model", scores), ["model"])


def ridge_variant_backtest(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, model: Ridge = Ridge()
) -> DataFrame:
    """Backtest ridge variants to measure the effect of holiday flags, revenue history and a log-transformed target."""
    matrix = read_reusable_features(spark, data_dir, features=model.features)
    return experiments.compare_variants(expanding_folds(matrix, folds), model)


def category_ridge_alpha_search(
    spark: SparkSession,
    data_dir: str,
    min_days: int = 360,
    exponents: Sequence[int] = experiments.ALPHA_EXPONENTS,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Tune the ridge penalty for each category with enough history by backtesting on per-category folds."""
    keys = ["category_en"]
    matrix = read_features_by_series(
        spark, data_dir, *keys, min_days=min_days, features=features
    )
    return experiments.search_alpha(
        expanding_folds(matrix, keys=keys), exponents, Ridge(features=tuple(features))
    )


def category_state_ridge_holdout(
    spark: SparkSession,
    data_dir: str,
    test_days: int = TEST_DAYS,
    min_days: int = 150,
    model: Ridge = Ridge(),
) -> DataFrame:
    """Fit one ridge model per category and state, and compare each with the seasonal baseline on its holdout set."""
    keys = ["category_en", "customer_state"]
    matrix = read_features_by_series(
        spark, data_dir, *keys, min_days=min_days, features=model.features
    )
    predictions = model.backtest(holdout(matrix, test_days, keys))
    baseline_mae = forecast_errors(TARGET, SeasonalBaseline().feature)["mae"]
    return predictions.groupBy(*keys, "train_rows").agg(
        *alias_columns(evaluation.error_metrics()), baseline_mae.alias("baseline_mae")
    )


def ridge_model_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Ridge = Ridge(),
) -> DataFrame:
    """Fit ridge regression on all days, save it for later scoring, and return the saved weights.

    Raises ``RuntimeError`` if any prediction differs between the reloaded and fitted models.
    """
    matrix = read_reusable_features(spark, data_dir, features=model.features)
    path = OutputFolder(spark, output_dir).path_of("ridge_model")
    fitted_model = model.fit(matrix)
    fitted_model.save(path)
    loaded_model = RidgeModel.load(spark, path)
    predictions = loaded_model.transform(
        fitted_model.transform(matrix).withColumnRenamed("prediction", "expected")
    )
    if not predictions.filter("NOT (prediction <=> expected)").isEmpty():
        raise RuntimeError(
            f"The model read back from {path} does not give the fitted model's predictions."
        )
    return loaded_model.terms()


def _ridge_fold_scores(matrix: DataFrame, model: Ridge, folds: int) -> DataFrame:
    return evaluation.score_folds(
        model.backtest(expanding_folds(matrix, folds)), ["train_rows"]
    )
