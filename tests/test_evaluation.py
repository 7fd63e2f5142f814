"""Tests for time series splits and forecast error metrics."""

import pytest
from pyspark.sql.functions import lit

from salescast.forecasting import evaluation
from salescast.forecasting.base import SeasonalBaseline
from salescast.forecasting.splits import expanding_folds, holdout
from salescast.operators.features import feature_matrix
from salescast.operators.joins import union_with_label
from tests import shops
from tests.comparison import to_sorted_rows


def fold_sizes(split):
    counts_df = (
        split.rows_by_fold()
        .groupBy(*split.keys, "fold")
        .pivot("role", ["train", "test"])
        .count()
    )
    return [row[-2:] for row in to_sorted_rows(counts_df)]


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [
        ([100, 200, 400], [110, 180, 400], (3, 10, 12.909944, 6.666667, 3, 6.666667)),
        (
            [100, 200, 400, 0],
            [110, 180, 400, 5],
            (4, 8.75, 11.456439, 12_500_000_005, 3, 6.666667),
        ),
    ],
)
def test_error_metrics(spark, actual, predicted, expected):
    scores_df = evaluation.score(
        shops.make_df(spark, revenue=actual, prediction=predicted), with_nonzero=True
    )
    assert to_sorted_rows(scores_df) == [pytest.approx(expected)]


def test_seasonal_baseline_lags_linear_trend_by_one_week(spark):
    predictions_df = SeasonalBaseline().transform(
        feature_matrix(shops.make_series(spark, range(1, 41)))
    )
    assert to_sorted_rows(evaluation.score(predictions_df)) == [
        pytest.approx((10, 7, 7, 19.848914))
    ]


def test_fold_summary_uses_population_stddev(spark):
    scores_df = shops.make_df(
        spark, **dict.fromkeys(evaluation.METRICS, [1.0, 2.0, 3.0, 4.0, 5.0])
    )
    assert (
        to_sorted_rows(evaluation.summarize_folds(scores_df), "fold_mean", "fold_std")
        == [pytest.approx((3, 2**0.5))] * 3
    )


@pytest.mark.parametrize(
    ("days", "folds", "sizes"),
    [
        (20, 5, [(5, 3), (8, 3), (11, 3), (14, 3), (17, 3)]),
        (6, 5, [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1)]),
        (11, 2, [(5, 3), (8, 3)]),
    ],
)
def test_training_sets_grow_by_one_test_block(spark, days, folds, sizes):
    assert (
        fold_sizes(expanding_folds(shops.make_series(spark, range(days)), folds))
        == sizes
    )


def test_holdout_splits_on_shared_dates_or_per_series(spark):
    series_df = union_with_label(
        "name",
        {
            "long": shops.make_series(spark, range(10)),
            "short": shops.make_series(spark, range(8)),
        },
    )
    assert fold_sizes(holdout(series_df, 3)) == [(14, 4)]
    assert fold_sizes(holdout(series_df, 3, ["name"])) == [(7, 3), (5, 3)]


def test_holdout_defaults_to_120_days(spark):
    assert fold_sizes(holdout(shops.make_series(spark, range(121)))) == [(1, 120)]


def test_splits_raise_on_insufficient_history(spark):
    five_days_df = shops.make_series(spark, range(5)).withColumn("name", lit("a"))
    with pytest.raises(ValueError, match="5 folds need at least 6 days .* there are 5"):
        expanding_folds(five_days_df)
    with pytest.raises(ValueError, match="To leave training rows"):
        holdout(five_days_df, 5)
    with pytest.raises(
        Exception, match="at least 6 days with complete features per series"
    ):
        expanding_folds(five_days_df, keys=["name"]).rows.collect()
