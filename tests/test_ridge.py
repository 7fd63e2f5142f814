"""Test the ridge regression jobs on messy data against a NumPy least-squares reference."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from salescast.forecasting.moments import Moments
from salescast.forecasting.ridge import Ridge, RidgeModel
from salescast.plans import forecasts, linear_models
from tests import brute_force, shops
from tests.brute_force import FEATURES, compute_error_metrics, fit_ridge, iter_folds
from tests.comparison import assert_same_rows, to_sorted_rows

TOLERANCE = 1e-7


def fold_scores(matrix, fit=fit_ridge):
    return pd.DataFrame(
        {
            "fold": fold,
            "train_rows": len(train),
            "test_rows": len(test),
            "test_start": test.date.min(),
            "test_end": test.date.max(),
            **compute_error_metrics(test.revenue, fit(train)(test)),
        }
        for fold, train, test in iter_folds(matrix)
    )


@pytest.fixture(scope="module")
def matrix(messy_shop):
    return brute_force.read_matrix(messy_shop)


def test_merged_partial_moments_match_full_dataset():
    values = np.random.default_rng(0).normal(1e9, 1, (50, 3))
    merged = (
        Moments.of(values[:1])
        .merge(Moments.of(values[1:20]))
        .merge(Moments.of(values[20:]))
    )
    assert merged.rows == 50
    assert merged.means == pytest.approx(values.mean(axis=0), rel=1e-15)
    assert merged.scatter == pytest.approx(np.cov(values.T) * 49, abs=1e-4)


def test_backtest_and_cv_summary_match_reference(spark, messy_shop, matrix):
    scores = {
        "ridge": fold_scores(matrix),
        "baseline": fold_scores(matrix, lambda train: lambda test: test.lag_7),
    }
    assert_same_rows(
        linear_models.ridge_backtest(spark, messy_shop), scores["ridge"], TOLERANCE
    )
    expected_summary = pd.DataFrame(
        {
            "model": model,
            "metric": metric,
            "fold_mean": folds[metric].mean(),
            "fold_std": folds[metric].std(ddof=0),
        }
        for model, folds in scores.items()
        for metric in ("mae", "rmse", "mape")
    )
    assert_same_rows(
        linear_models.cv_summary(spark, messy_shop), expected_summary, TOLERANCE
    )


def test_pooled_backtest_merges_moments_from_many_batches(
    spark, messy_shop, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    monkeypatch.setattr("salescast.forecasting.ridge.MOMENTS_PER_TASK", 3)
    expected = fold_scores(brute_force.read_matrix(messy_shop, "product_id"))
    assert_same_rows(
        linear_models.pooled_ridge_backtest(spark, messy_shop), expected, TOLERANCE
    )


def test_variant_backtest_matches_reference(spark, messy_shop, matrix):
    def fit_log_target(train):
        predict = fit_ridge(train.assign(revenue=np.log1p(train.revenue.clip(lower=0))))
        return lambda test: np.expm1(predict(test))

    variants = {
        "full": fit_ridge,
        "no_holidays": lambda train: fit_ridge(
            train, features=FEATURES[:14] + FEATURES[17:]
        ),
        "no_history": lambda train: fit_ridge(train, features=FEATURES[8:]),
        "log_target": fit_log_target,
    }
    expected = pd.concat(
        fold_scores(matrix, fit).assign(variant=name) for name, fit in variants.items()
    )
    columns = ["variant", "fold", "mae", "rmse", "mape"]
    assert_same_rows(
        linear_models.ridge_variant_backtest(spark, messy_shop),
        expected[columns],
        TOLERANCE,
    )


def test_alpha_search_matches_reference(spark, messy_shop):
    expected = []
    for category, group in brute_force.read_matrix(messy_shop, "category_en").groupby(
        "category_en"
    ):
        if len(group) >= 360:
            trials = {
                exponent: fold_scores(
                    group,
                    lambda train, exponent=exponent: fit_ridge(train, 10.0**exponent),
                )
                for exponent in range(-1, 6)
            }
            best_exponent = min(
                trials, key=lambda exponent: trials[exponent].mae.mean()
            )
            expected += [
                (
                    category,
                    exponent,
                    folds.mae.mean(),
                    folds.rmse.mean(),
                    exponent == best_exponent,
                )
                for exponent, folds in trials.items()
            ]
    actual_df = linear_models.category_ridge_alpha_search(spark, messy_shop)
    assert expected
    assert_same_rows(
        actual_df, pd.DataFrame(expected, columns=actual_df.columns), TOLERANCE
    )


def test_fits_one_model_per_category_and_state(spark, messy_shop, as_if_large):
    group_cols = ["category_en", "customer_state"]
    expected = []
    for group_key, group in brute_force.read_matrix(messy_shop, *group_cols).groupby(
        group_cols
    ):
        if len(group) >= 150:
            train, test = group[:-90], group[-90:]
            scores = compute_error_metrics(
                test.revenue, fit_ridge(train)(test)
            ).values()
            expected.append(
                (
                    *group_key,
                    len(train),
                    *scores,
                    compute_error_metrics(test.revenue, test.lag_7)["mae"],
                )
            )
    actual_df = linear_models.category_state_ridge_holdout(spark, messy_shop)
    assert expected
    assert_same_rows(
        actual_df, pd.DataFrame(expected, columns=actual_df.columns), TOLERANCE
    )


def test_exported_model_scores_new_rows(spark, messy_shop, matrix, tmp_path):
    means, scales, weights = brute_force.solve_ridge(
        matrix[FEATURES].to_numpy(float), matrix.revenue.to_numpy()
    )
    expected = pd.DataFrame(
        {
            "term": FEATURES,
            "feature_mean": means,
            "feature_scale": scales,
            "weight": weights,
        }
    )
    expected.loc[len(FEATURES)] = ["intercept", np.nan, np.nan, matrix.revenue.mean()]
    assert_same_rows(
        linear_models.ridge_model_export(spark, messy_shop, tmp_path),
        expected,
        TOLERANCE,
    )
    new_rows = matrix.assign(lag_7=matrix.lag_7 * 2)
    scored_df = RidgeModel.load(spark, f"{tmp_path}/ridge_model.parquet").transform(
        shops.make_df(spark, **new_rows)
    )
    assert_same_rows(
        scored_df, new_rows.assign(prediction=fit_ridge(matrix)(new_rows)), TOLERANCE
    )


def test_fit_gives_constant_feature_zero_weight_and_ignores_incomplete_rows(spark):
    df = shops.make_df(spark, x=[-1.0, 1.0, None], revenue=[2.0, 8.0, 99.0]).withColumn(
        "flat", lit(0.1)
    )
    terms_df = Ridge(features=("flat", "x")).fit(df.repartition(3)).terms()
    assert to_sorted_rows(terms_df) == [
        ("flat", 0.1, 1, 0),
        ("intercept", None, None, 5),
        ("x", 0, 1, 2),
    ]


@pytest.mark.parametrize(
    "job", [linear_models.ridge_model_export, forecasts.recursive_revenue_forecast]
)
def test_single_model_jobs_raise_on_empty_input(spark, empty_shop, job):
    with pytest.raises(ValueError, match="no rows with complete features"):
        job(spark, empty_shop)


@pytest.mark.parametrize(
    "job",
    [
        linear_models.category_ridge_alpha_search,
        linear_models.category_state_ridge_holdout,
        forecasts.category_next_week_forecast,
    ],
)
def test_per_series_jobs_skip_short_series(spark, small_shop, job):
    assert job(spark, small_shop).collect() == []


def test_backtest_reports_short_series_with_null_metrics(spark, small_shop):
    actual_rows = forecasts.category_horizon_backtest(
        spark, small_shop, days=1
    ).collect()
    unscored_values = (1, 0, None, None, None, "fewer than 36 days of history")
    assert sorted(actual_rows) == [
        ("beauty", *unscored_values),
        ("jogos", *unscored_values),
    ]
