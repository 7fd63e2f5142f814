"""Tests that compare out-of-sample forecasts on messy data with a day-by-day NumPy reference implementation."""

import numpy as np
import pandas as pd
import pytest

from salescast.forecasting.ridge import Ridge
from salescast.plans import facts_sql, forecasts
from tests import shops
from tests.brute_force import (
    FEATURES,
    forecast_recursively,
    compute_error_metrics,
    fit_ridge,
    iter_folds,
    read_matrix,
    read_series,
)
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql

TOLERANCE = 1e-7
HORIZON = 9


def backtest_forecasts(series, matrix, horizon):
    records = []
    for _, train, test in iter_folds(matrix):
        predict = fit_ridge(train)
        for day in test.date:
            history = series[series.date < day]
            actuals = series.revenue[series.date >= day]
            seasonal_naive = np.resize(history.revenue[-7:], horizon)
            for forecast, actual, baseline in zip(
                forecast_recursively(history, predict, horizon), actuals, seasonal_naive
            ):
                records.append({**forecast, "actual": actual, "repeated": baseline})
    return pd.DataFrame(records)


def horizon_errors(backtest_pdf):
    return pd.DataFrame(
        {
            "horizon": horizon,
            "forecasts": len(group),
            **compute_error_metrics(group.actual, group.prediction),
            "baseline_mae": compute_error_metrics(group.actual, group.repeated)["mae"],
        }
        for horizon, group in backtest_pdf.groupby("horizon")
    ).drop(columns="mape")


@pytest.fixture(scope="module")
def past(messy_shop):
    return backtest_forecasts(read_series(messy_shop), read_matrix(messy_shop), HORIZON)


@pytest.fixture(scope="module")
def next_month(messy_shop):
    return pd.DataFrame(
        forecast_recursively(
            read_series(messy_shop), fit_ridge(read_matrix(messy_shop)), 30
        )
    )


@pytest.fixture(scope="module")
def stretched_shop(messy_shop, tmp_path_factory):
    """Write the messy dataset plus a zero-value order for all products, extending every series to the latest date."""
    dataset = shops.make_messy_dataset()
    dataset["shop_orders"].append(
        shops.make_order("last", "c0", str(read_series(messy_shop).date.max()))
    )
    dataset["order_items"] += [
        ("last", product_id, 0, 0) for product_id, _ in dataset["products"]
    ]
    dataset["order_payments"].append(("last", 0))
    return shops.write_shop(tmp_path_factory.mktemp("stretched"), dataset)


def test_recursive_forecast(spark, messy_shop, next_month):
    assert_same_rows(
        forecasts.recursive_revenue_forecast(spark, messy_shop), next_month, TOLERANCE
    )


def test_years_outside_holiday_calendar_have_no_holidays(spark, messy_shop):
    no_holiday_matrix = read_matrix(messy_shop).assign(
        is_holiday=0, is_pre_holiday=0, is_post_holiday=0
    )
    expected = pd.DataFrame(
        forecast_recursively(read_series(messy_shop), fit_ridge(no_holiday_matrix), 30)
    )
    assert_same_rows(
        forecasts.recursive_revenue_forecast(spark, messy_shop, holiday_years=[2030]),
        expected,
        TOLERANCE,
    )


def test_prediction_intervals_use_backtest_residuals_per_horizon(
    spark, messy_shop, next_month, past
):
    residuals = (past.actual - past.prediction).groupby(past.horizon)
    forecast = next_month[:HORIZON]
    expected = forecast.assign(
        lower=forecast.prediction + residuals.quantile(0.1).to_numpy(),
        upper=forecast.prediction + residuals.quantile(0.9).to_numpy(),
    )
    assert_same_rows(
        forecasts.revenue_forecast_intervals(spark, messy_shop, HORIZON),
        expected,
        TOLERANCE,
    )


def test_categories_use_separate_models_and_common_forecast_origin(
    spark, messy_shop, stretched_shop
):
    matrices = read_matrix(stretched_shop, "category_en").groupby("category_en")
    expected = pd.DataFrame(
        {"category_en": category, **forecast}
        for category, history in read_series(stretched_shop, "category_en").groupby(
            "category_en"
        )
        if len(history) >= 90
        for forecast in forecast_recursively(
            history, fit_ridge(matrices.get_group(category)), 7
        )
    )
    assert_same_rows(
        forecasts.category_next_week_forecast(spark, messy_shop), expected, TOLERANCE
    )


def test_products_share_one_model(spark, messy_shop, stretched_shop):
    predict = fit_ridge(read_matrix(stretched_shop, "product_id"))
    expected = pd.DataFrame(
        {"product_id": product_id, **forecast}
        for product_id, history in read_series(stretched_shop, "product_id").groupby(
            "product_id"
        )
        for forecast in forecast_recursively(history, predict, 7)
    )
    assert_same_rows(
        forecasts.product_next_week_forecast(spark, messy_shop), expected, TOLERANCE
    )


def test_errors_by_horizon(spark, messy_shop, past):
    assert_same_rows(
        forecasts.forecast_horizon_backtest(spark, messy_shop, HORIZON),
        horizon_errors(past),
        TOLERANCE,
    )


def test_errors_by_category_and_horizon(spark, messy_shop):
    matrices = read_matrix(messy_shop, "category_en").groupby("category_en")
    expected = pd.concat(
        horizon_errors(
            backtest_forecasts(series, matrices.get_group(category), 2)
        ).assign(category_en=category)
        for category, series in read_series(messy_shop, "category_en").groupby(
            "category_en"
        )
    )
    result_df = forecasts.category_horizon_backtest(spark, messy_shop, days=2).drop(
        "reason"
    )
    assert_same_rows(result_df, expected[result_df.columns], TOLERANCE)


def test_recursive_forecast_uses_previous_prediction_as_lag_1(spark, messy_shop):
    series = read_series(messy_shop)
    matrix = read_matrix(messy_shop)
    features = ["lag_1", *FEATURES]
    predict = fit_ridge(
        matrix.assign(lag_1=series.revenue[29:-1].to_numpy()), 20, features
    )
    result_df = forecasts.recursive_revenue_forecast(
        spark, messy_shop, model=Ridge(20, tuple(features))
    )
    assert_same_rows(
        result_df, pd.DataFrame(forecast_recursively(series, predict, 30)), TOLERANCE
    )


def test_includes_products_and_categories_with_only_recent_or_undated_sales(
    spark, tmp_path
):
    dataset = shops.make_messy_dataset()
    for name, purchased in (("new", "2018-10-29 12:00"), ("undated", None)):
        dataset["shop_orders"].append(shops.make_order(name, "c0", purchased))
        dataset["order_items"].append((name, name, 9, 0))
        dataset["order_payments"].append((name, 9))
        dataset["products"].append((name, name))
    data_dir = shops.write_shop(tmp_path, dataset)
    master_pdf = run_sql(data_dir, facts_sql.MASTER_TABLE).to_pandas()

    products_df = forecasts.product_next_week_forecast(spark, data_dir, days=1).dropna()
    assert to_sorted_rows(products_df, "product_id") == sorted(
        zip(master_pdf.product_id.unique())
    )
    scores_pdf = (
        forecasts.category_horizon_backtest(spark, data_dir, days=1)
        .toPandas()
        .set_index("category_en")
    )
    assert sorted(scores_pdf.index) == sorted(master_pdf.category_en.dropna().unique())
    expected_reasons = dict.fromkeys(
        ["new", "undated"], "fewer than 36 days of history"
    )
    assert (
        scores_pdf.reason.dropna().to_dict()
        == scores_pdf.reason[scores_pdf.mae.isna()].to_dict()
        == expected_reasons
    )
