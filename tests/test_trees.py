"""Test the tree model jobs: holdout accuracy against exact-split NumPy trees, and invariants of any fitted model.

The two backtests use the jobs' default hyperparameters. Other ensembles are smaller, since MLlib runs a Spark job per
tree level.
"""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import dayofmonth, lit, rand

from salescast.forecasting.boosting import GradientBoosting
from salescast.forecasting.forest import RandomForest
from salescast.forecasting.mllib import Regressor
from salescast.forecasting.ridge import Ridge
from salescast.forecasting.splits import expanding_folds, holdout
from salescast.operators.features import feature_matrix
from salescast.plans import studies, tree_models
from salescast.runtime import checkpoint
from salescast.sources.tables import read_table
from tests import brute_force, shops
from tests.brute_force import (
    boosted_predictions,
    compute_error_metrics,
    fit_ridge,
    iter_folds,
    forest_predictions,
)
from tests.comparison import to_sorted_rows

FOREST = RandomForest(trees=20)
BOOSTING = GradientBoosting(trees=15, learning_rate=0.2)


@pytest.fixture(scope="module")
def matrix(messy_shop):
    return brute_force.read_matrix(messy_shop)


def assert_valid_backtest(results, train, test):
    """Assert that rows match the test set, metrics match the predictions, and training RMSE beats a mean baseline."""
    results = results.sort_values("date")
    assert list(results.date) == list(test.date)
    assert list(results.actual) == pytest.approx(list(test.revenue))
    for metric, value in compute_error_metrics(
        results.actual, results.prediction
    ).items():
        assert list(results[metric]) == pytest.approx([value] * len(results))
    assert results.train_rmse.between(
        0, train.revenue.std(ddof=0), inclusive="neither"
    ).all()


def test_default_hyperparameters_are_passed_to_mllib(spark):
    forest = RandomForest().new_estimator()
    booster = GradientBoosting().new_estimator()
    assert (
        forest.getNumTrees(),
        forest.getMaxDepth(),
        forest.getMinInstancesPerNode(),
    ) == (300, 10, 5)
    assert (
        forest.getFeatureSubsetStrategy(),
        forest.getBootstrap(),
        forest.getSeed(),
    ) == ("all", True, 42)
    assert (
        booster.getMaxIter(),
        booster.getMaxDepth(),
        booster.getSubsamplingRate(),
    ) == (300, 4, 0.8)


@pytest.mark.parametrize("row_count", [4, 200_000])
def test_boosting_step_scales_residual_by_learning_rate_at_any_row_count(
    spark, row_count
):
    df = spark.range(row_count).selectExpr(
        "id % 2 AS a", "id div 2 % 2 AS b", "1000 * a + 100 * b AS revenue"
    )
    model = GradientBoosting(
        trees=2, max_depth=1, subsample=1.0, features=("a", "b")
    ).fit(df)
    predictions = [row[-1] for row in to_sorted_rows(model.transform(df.distinct()))]
    assert predictions == pytest.approx([47.5, 52.5, 1047.5, 1052.5])


def test_forest_backtest_mae_is_close_to_reference(spark, messy_shop, matrix, tmp_path):
    results = tree_models.random_forest_backtest(spark, messy_shop, tmp_path).toPandas()
    reference_maes = []
    for fold, train, test in iter_folds(matrix):
        assert_valid_backtest(results[results.fold == fold], train, test)
        assert (
            results.prediction[results.fold == fold]
            .between(train.revenue.min(), train.revenue.max())
            .all()
        )
        reference_maes.append(
            compute_error_metrics(test.revenue, forest_predictions(train, test, 300))[
                "mae"
            ]
        )
    assert results.mae.mean() <= 1.25 * np.mean(reference_maes)
    summary = to_sorted_rows(read_table(spark, tmp_path, "fold_summary"))
    assert summary[0] == pytest.approx(
        ("mae", results.mae.mean(), results.mae.std(ddof=0))
    )


def test_boosting_backtest_mae_is_close_to_mean_initialized_reference(
    spark, messy_shop, matrix
):
    results = tree_models.gradient_boosting_backtest(spark, messy_shop).toPandas()
    reference_maes = []
    for fold, train, test in iter_folds(matrix):
        assert_valid_backtest(results[results.fold == fold], train, test)
        reference_maes.append(
            compute_error_metrics(
                test.revenue, boosted_predictions(train, test, 300, 0.05)
            )["mae"]
        )
    assert results.mae.mean() <= 1.5 * np.mean(reference_maes)


def test_pooled_holdout_mae_is_close_to_reference(spark, messy_shop):
    pooled = brute_force.read_matrix(messy_shop, "category_en")
    is_test = pooled.date >= sorted(set(pooled.date))[-90]
    train, test = pooled[~is_test], pooled[is_test]
    results = tree_models.pooled_forest_holdout(
        spark, messy_shop, model=FOREST
    ).toPandas()
    assert sorted(zip(results.category_en, results.date, results.actual)) == sorted(
        zip(test.category_en, test.date, test.revenue)
    )
    reference_metrics = compute_error_metrics(
        test.revenue, forest_predictions(train, test, FOREST.trees)
    )
    assert (
        compute_error_metrics(results.actual, results.prediction)["mae"]
        <= 1.25 * reference_metrics["mae"]
    )


def test_residual_histogram_is_consistent_with_residuals(spark, messy_shop, matrix):
    residuals = (
        tree_models.forest_residuals(spark, messy_shop, model=FOREST)
        .toPandas()
        .sort_values("date")
    )
    assert list(residuals.residual + residuals.prediction) == pytest.approx(
        list(matrix.revenue)
    )
    assert (residuals.residual**2).mean() < matrix.revenue.var(ddof=0)
    counts, edges = np.histogram(residuals.residual, 50)
    expected = [
        (i + 1, *edges[i : i + 2], counts[i], len(residuals)) for i in range(50)
    ]
    actual_df = tree_models.residual_histogram(spark, messy_shop, model=FOREST)
    assert to_sorted_rows(actual_df) == list(map(pytest.approx, expected))


def test_feature_importances_are_normalized_and_ranked(spark, messy_shop, tmp_path):
    results = (
        tree_models.feature_importance(spark, messy_shop, tmp_path, FOREST)
        .orderBy("importance_rank")
        .toPandas()
    )
    assert sorted(results.feature) == sorted(brute_force.FEATURES)
    assert results.importance.sum() == pytest.approx(1)
    assert results.importance.is_monotonic_decreasing and results.importance.min() >= 0
    assert read_table(spark, tmp_path, "top_10_features").count() == 10


def test_forest_identifies_informative_feature(spark):
    noise = np.random.default_rng(5).normal(size=(2, 200))
    df = shops.make_df(
        spark,
        signal=np.sign(noise[0]),
        noise=noise[1],
        flat=[1] * 200,
        revenue=100 * np.sign(noise[0]),
    )
    model = RandomForest(trees=10, features=("signal", "noise", "flat")).fit(df)
    assert model.importances() == {"signal": 1, "noise": 0, "flat": 0}
    assert model.transform(df).where("abs(prediction - revenue) > 1e-9").isEmpty()


def test_predictions_are_independent_of_row_order_and_future_revenue(spark):
    revenues = list(np.random.default_rng(2).gamma(2, 100, 150))

    def get_first_prediction(revenues, num_partitions):
        df = checkpoint(
            feature_matrix(shops.make_series(spark, revenues)).repartition(
                num_partitions, rand(num_partitions)
            )
        )
        return FOREST.backtest(holdout(df, 10)).orderBy("date").first().prediction

    assert get_first_prediction(revenues, 1) == get_first_prediction(
        revenues[:-10] + [1e6] * 10, 5
    )


def test_forest_predicts_near_training_mean_on_tiny_dataset(spark):
    df = shops.make_series(spark, [100, 101, 102, 103]).withColumn("x", lit(1))
    predictions_df = RandomForest(features=("x",)).backtest(expanding_folds(df, 3))
    assert dict(to_sorted_rows(predictions_df, "fold", "prediction")) == pytest.approx(
        {1: 100, 2: 100.5, 3: 101}, abs=0.1
    )


def test_forest_importances_are_zero_for_constant_revenue(spark):
    df = checkpoint(feature_matrix(shops.make_series(spark, [1234.1] * 100)))
    model = FOREST.fit(df)
    assert set(model.importances().values()) == {0}
    assert set(to_sorted_rows(model.transform(df), "prediction")) == {(1234.1,)}


def test_any_mllib_regressor_can_be_backtested(spark):
    df = shops.make_series(spark, range(0, 36, 3)).withColumn("day", dayofmonth("date"))
    predictions = (
        Regressor(LinearRegression(), features=("day",))
        .backtest(expanding_folds(df, 2))
        .collect()
    )
    assert len(predictions) == 8
    assert [row.prediction for row in predictions] == pytest.approx(
        [row.revenue for row in predictions]
    )


def test_model_study_is_consistent_with_output_tables(
    spark, messy_shop, matrix, tmp_path
):
    models = {"forest": FOREST, "boosting": BOOSTING, "holdout_model": Ridge(alpha=5)}
    comparison_df = studies.model_evaluation_job(spark, messy_shop, tmp_path, **models)
    holdout_metrics = compute_error_metrics(
        matrix.revenue[-90:], fit_ridge(matrix[:-90], alpha=5)(matrix[-90:])
    )
    assert read_table(spark, tmp_path, "holdout_scores").first().mae == pytest.approx(
        holdout_metrics["mae"]
    )
    saved_predictions = (
        read_table(spark, tmp_path, "test_predictions").toPandas().fillna({"fold": 0})
    )
    expected = []
    for model, predictions in saved_predictions.groupby("model"):
        fold_metrics = [
            list(compute_error_metrics(fold.actual, fold.prediction).values())
            for _, fold in predictions.groupby("fold")
        ]
        expected.append((model, len(predictions), *np.mean(fold_metrics, axis=0)))
    assert to_sorted_rows(comparison_df) == list(map(pytest.approx, expected))

    mean_mae = dict(to_sorted_rows(comparison_df, "model", "mean_mae"))
    ridge_maes = [
        compute_error_metrics(test.revenue, fit_ridge(train)(test))["mae"]
        for _, train, test in iter_folds(matrix)
    ]
    assert mean_mae["Baseline (lag_7)"] == pytest.approx(
        compute_error_metrics(matrix.revenue, matrix.lag_7)["mae"]
    )
    assert mean_mae["Linear Regression (Ridge)"] == pytest.approx(np.mean(ridge_maes))
    expected_counts = {
        "holdout_predictions": 90,
        "feature_importance": 19,
        "residuals": len(matrix),
        "residual_histogram": 50,
    }
    assert {
        name: read_table(spark, tmp_path, name).count() for name in expected_counts
    } == expected_counts


def test_tree_jobs_raise_on_insufficient_data(spark, small_shop):
    with pytest.raises(ValueError, match="no rows with complete features"):
        tree_models.forest_residuals(spark, small_shop)
    with pytest.raises(ValueError, match="no rows with complete features"):
        tree_models.forest_residuals(spark, small_shop, model=BOOSTING)
    with pytest.raises(ValueError, match="a hold-out of 90 days"):
        studies.model_evaluation_job(spark, small_shop)
