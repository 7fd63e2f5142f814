"""Single-machine reference implementations of the features and models, for jobs that SQL cannot verify."""

from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd

from salescast.functions.holidays import HOLIDAYS
from salescast.operators.features import MODEL_FEATURES
from salescast.plans.inputs_sql import with_series
from tests.comparison import run_sql

FEATURES = list(MODEL_FEATURES)

Predictor = Callable[[pd.DataFrame], np.ndarray]


def read_matrix(data_dir: str, *keys: str) -> pd.DataFrame:
    """Compute the feature matrix per ``keys`` in DuckDB, sorted by date."""
    return run_sql(
        data_dir, f"{with_series(*keys)} FROM matrix ORDER BY date"
    ).to_pandas()


def read_series(data_dir: str, *keys: str) -> pd.DataFrame:
    """Compute the gap-filled time series per ``keys`` in DuckDB, sorted by date."""
    query = f"{with_series(*keys)} SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM series ORDER BY date"
    return run_sql(data_dir, query).to_pandas()


def iter_folds(
    df: pd.DataFrame, num_folds: int = 5
) -> Iterator[tuple[int, pd.DataFrame, pd.DataFrame]]:
    """Yield the fold number, training set and test set for each expanding-window fold."""
    dates = sorted(set(df.date))
    test_size = len(dates) // (num_folds + 1)
    for fold in range(1, num_folds + 1):
        test_dates = dates[len(dates) - (num_folds + 1 - fold) * test_size :][
            :test_size
        ]
        yield fold, df[df.date < test_dates[0]], df[df.date.isin(test_dates)]


def compute_error_metrics(
    actual: Sequence[float], predicted: Sequence[float]
) -> dict[str, float]:
    """Compute MAE, RMSE and MAPE."""
    actual = np.asarray(actual)
    errors = actual - np.asarray(predicted)
    return {
        "mae": abs(errors).mean(),
        "rmse": (errors**2).mean() ** 0.5,
        "mape": 100 * abs(errors / (actual + 1e-8)).mean(),
    }


def solve_ridge(
    x: np.ndarray, y: np.ndarray, alpha: float = 1.0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return feature means, scales and ridge weights, using least squares with one penalty row added per feature."""
    means = x.mean(axis=0)
    scales = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
    design_matrix = np.vstack([(x - means) / scales, alpha**0.5 * np.eye(len(means))])
    return (
        means,
        scales,
        np.linalg.lstsq(design_matrix, np.append(y - y.mean(), np.zeros(len(means))))[
            0
        ],
    )


def fit_ridge(
    train: pd.DataFrame, alpha: float = 1.0, features: list[str] = FEATURES
) -> Predictor:
    """Fit ridge regression on standardized features and return a prediction function."""
    means, scales, weights = solve_ridge(
        train[features].to_numpy(float), train.revenue.to_numpy(), alpha
    )
    return (
        lambda df: train.revenue.mean()
        + (df[features].to_numpy(float) - means) / scales @ weights
    )


def forecast_recursively(
    history: pd.DataFrame, predict: Predictor, horizon: int
) -> list[dict]:
    """Forecast one day at a time, recomputing features from the history and earlier predictions."""
    revenues = [0.0] * 30 + list(history.revenue)
    forecasts = []
    for step in range(1, horizon + 1):
        day = history.date.iloc[-1] + timedelta(days=step)
        timestamp = pd.Timestamp(day)
        row = {
            **{f"lag_{k}": revenues[-k] for k in (1, 7, 14, 30)},
            **{f"rolling_mean_{k}": np.mean(revenues[-k:]) for k in (7, 14, 30)},
            **{f"rolling_std_{k}": np.std(revenues[-k:], ddof=1) for k in (7, 30)},
            **{
                f"month_{trig_fn.__name__}": trig_fn(2 * np.pi * day.month / 12)
                for trig_fn in (np.sin, np.cos)
            },
            **{
                f"dayofweek_{trig_fn.__name__}": trig_fn(2 * np.pi * day.weekday() / 7)
                for trig_fn in (np.sin, np.cos)
            },
            "quarter": timestamp.quarter,
            "is_weekend": day.weekday() > 4,
            "is_holiday": day in HOLIDAYS,
            "is_pre_holiday": day + timedelta(days=1) in HOLIDAYS,
            "is_post_holiday": day - timedelta(days=1) in HOLIDAYS,
            "days_to_month_end": timestamp.days_in_month - day.day,
            "week_of_year": timestamp.week,
        }
        revenues.append(predict(pd.DataFrame([row], dtype=float))[0])
        forecasts.append({"date": day, "horizon": step, "prediction": revenues[-1]})
    return forecasts


def tree_predictions(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, depth: int, min_leaf_size: int = 1
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return its predictions for ``x_test``."""
    predictions = np.full(len(x_test), y.mean())
    if depth == 0 or len(y) < 2 * min_leaf_size or len(x_test) == 0:
        return predictions
    x_sorted = np.sort(x, axis=0)
    left_sums = np.cumsum((y - y.mean())[np.argsort(x, axis=0)], axis=0)[:-1]
    left_counts = np.arange(1, len(y))[:, None]
    valid_splits = (x_sorted[:-1] < x_sorted[1:]) & (
        np.minimum(left_counts, len(y) - left_counts) >= min_leaf_size
    )
    gains = valid_splits * left_sums**2 / (left_counts * (len(y) - left_counts))
    if gains.max() > 1e-9:
        split_idx, feature_idx = np.unravel_index(gains.argmax(), gains.shape)
        left_mask = x[:, feature_idx] <= x_sorted[split_idx, feature_idx]
        test_left_mask = (
            x_test[:, feature_idx]
            <= x_sorted[split_idx : split_idx + 2, feature_idx].mean()
        )
        for mask, test_mask in (
            (left_mask, test_left_mask),
            (~left_mask, ~test_left_mask),
        ):
            predictions[test_mask] = tree_predictions(
                x[mask], y[mask], x_test[test_mask], depth - 1, min_leaf_size
            )
    return predictions


def forest_predictions(
    train: pd.DataFrame, test: pd.DataFrame, num_trees: int
) -> np.ndarray:
    """Average the predictions of trees fitted on bootstrap samples (max depth 10, at least five rows per leaf)."""
    x = train[FEATURES].to_numpy(float)
    y = train.revenue.to_numpy()
    x_test = test[FEATURES].to_numpy(float)
    samples = np.random.default_rng(1).integers(len(y), size=(num_trees, len(y)))
    return np.mean(
        [
            tree_predictions(x[indices], y[indices], x_test, 10, 5)
            for indices in samples
        ],
        axis=0,
    )


def boosted_predictions(
    train: pd.DataFrame, test: pd.DataFrame, num_trees: int, learning_rate: float
) -> np.ndarray:
    """Predict with gradient boosting from the training mean, fitting each depth-4 tree on an 80% subsample."""
    x = pd.concat([train, test])[FEATURES].to_numpy(float)
    y = train.revenue.to_numpy()
    rng = np.random.default_rng(1)
    predictions = np.full(len(x), y.mean())
    for _ in range(num_trees):
        indices = rng.permutation(len(y))[: int(0.8 * len(y))]
        predictions += learning_rate * tree_predictions(
            x[indices], y[indices] - predictions[indices], x, 4
        )
    return predictions[len(y) :]
