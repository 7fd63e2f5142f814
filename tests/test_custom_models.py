"""Tests for the configurable modelling pipeline and its options, using pandas and NumPy as a reference."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from salescast import cli
from salescast.forecasting.recursive import forecast_ahead, forecast_stepwise
from salescast.forecasting.ridge import Ridge
from salescast.functions.holidays import HOLIDAYS
from salescast.operators.features import feature_matrix
from salescast.plans.custom_models import configured_forecast_job
from salescast.sources.tables import read_table
from tests import shops
from tests.brute_force import compute_error_metrics, fit_ridge, iter_folds, read_series
from tests.comparison import assert_same_rows, assert_same_table, to_sorted_rows


def compute_expected_features(day, history):
    lags = {f"lag_{days}": history[-days] for days in (1, 7, 28)}
    means = {f"mean_{days}": np.mean(history[-days:]) for days in (3, 21)}
    stddevs = {f"std_{days}": np.std(history[-days:], ddof=1) for days in (3, 21)}
    return (
        lags
        | means
        | stddevs
        | {"weekday": day.weekday(), "month": day.month, "holiday": day in HOLIDAYS}
    )


def test_all_stages_and_scores_match_reference_implementation(
    spark, messy_shop, tmp_path
):
    series = read_series(messy_shop)[["date", "revenue"]]
    revenues = list(series.revenue)
    features = pd.DataFrame(
        compute_expected_features(series.date[i], revenues[:i])
        for i in range(28, len(series))
    )
    matrix = series[28:].reset_index(drop=True).join(features)
    splits = [("backtest", *fold) for fold in iter_folds(matrix, 4)] + [
        ("holdout", None, matrix[:-120], matrix[-120:])
    ]
    expected, scores = [], []
    for stage, fold, train, test in splits:
        predicted = fit_ridge(train, 10, list(features))(test)
        expected += [
            (stage, fold, *row) for row in zip(test.date, test.revenue, predicted)
        ]
        scores.append(
            {
                "stage": stage,
                "fold": fold,
                "scored_days": len(test),
                **compute_error_metrics(test.revenue, predicted),
            }
        )
    predict = fit_ridge(matrix, 10, list(features))
    for day in (series.date.max() + timedelta(horizon) for horizon in range(1, 15)):
        revenues += list(
            predict(pd.DataFrame([compute_expected_features(day, revenues)]))
        )
        expected.append(("forecast", None, day, None, revenues[-1]))

    result_df = configured_forecast_job(spark, messy_shop, tmp_path)
    assert (
        result_df.schema.simpleString()
        == "struct<stage:string,fold:int,date:date,actual:double,prediction:double>"
    )
    assert_same_rows(result_df, pd.DataFrame(expected, columns=result_df.columns), 1e-7)
    assert_same_rows(read_table(spark, tmp_path, "scores"), pd.DataFrame(scores), 1e-7)


@pytest.mark.parametrize(
    "model", ["forest", "boosting --learning-rate 0.5 --subsample 1"]
)
def test_tree_models_use_cli_hyperparameters(spark, messy_shop, tmp_path, model):
    model_args = f"--model {model} --trees 2 --max-depth 1 --min-leaf-rows 3 --features is_weekend --lags 2 --windows"
    job_args = "--folds 2 --holdout-days 10 --horizon 7"
    options = cli.parse_arguments(
        ["configured_forecast_job", messy_shop, *model_args.split(), *job_args.split()]
    )
    result_df = options.pop("job")(spark, **options | {"output_dir": tmp_path})
    forecast = to_sorted_rows(
        result_df.where("stage = 'forecast'"), "date", "prediction"
    )
    assert len(forecast) == 7 and result_df.where("stage = 'holdout'").count() == 10
    assert (
        len({value for _, value in forecast})
        == len({(day.weekday() > 4, value) for day, value in forecast})
        == 2
    )


def test_stepwise_forecast_matches_single_expression_forecast(spark):
    series_df = shops.make_series(spark, [day * day % 17 for day in range(40)])
    features = ("lag_1", "rolling_std_3", "dayofweek")
    model = Ridge(features=features).fit(
        feature_matrix(series_df, lags=[1], windows=[3])
    )
    assert_same_table(
        forecast_stepwise(series_df, model, features, 4),
        forecast_ahead(series_df, model, 4).toArrow(),
    )


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"features": ["lag_2"]}, "Unknown features"),
        ({"features": ["revenue"]}, "Unknown features"),
        ({"model": "lasso"}, "Unknown model"),
        ({"trees": 5}, "has no settings"),
        ({"horizon": 0}, "at least one day ahead"),
        ({}, "at least 121 days"),
    ],
)
def test_invalid_options_and_short_series_fail_before_training(
    spark, small_shop, monkeypatch, options, message
):
    monkeypatch.delattr(Ridge, "_fit_folds")
    with pytest.raises(ValueError, match=message):
        configured_forecast_job(spark, small_shop, **options)
