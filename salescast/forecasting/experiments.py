"""Ridge regression experiments: per-series grid search over alpha, and ablation studies."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, lit, log10, log1p, when

from salescast.forecasting.evaluation import METRICS, average_fold_scores, score_folds
from salescast.forecasting.ridge import Ridge
from salescast.forecasting.splits import TimeSplit
from salescast.operators.features import TARGET
from salescast.operators.joins import union_with_label

ALPHA_EXPONENTS = (-1, 0, 1, 2, 3, 4, 5)

# Errors within this relative tolerance of the minimum count as a tie.
TIE_TOLERANCE = 1e-9


def search_alpha(
    split: TimeSplit, exponents: Sequence[int] = ALPHA_EXPONENTS, ridge: Ridge = Ridge()
) -> DataFrame:
    """Compute mean errors per series and ``alpha = 10 ** exponent``; flag the smallest alpha with the lowest MAE."""
    backtest = ridge.backtest(split, alphas=[10.0**exponent for exponent in exponents])
    trial_keys = [*split.keys, "alpha"]
    series_window = Window.partitionBy(*split.keys)
    alpha = col("alpha")
    return (
        average_fold_scores(score_folds(backtest, trial_keys), trial_keys)
        .withColumn(
            "tied",
            col("mean_mae")
            <= F.min("mean_mae").over(series_window) * (1 + TIE_TOLERANCE),
        )
        .select(
            *split.keys,
            F.round(log10(alpha)).cast("int").alias("alpha_exponent"),
            "mean_mae",
            "mean_rmse",
            (alpha == F.min(when(col("tied"), alpha)).over(series_window)).alias(
                "is_best"
            ),
        )
    )


def compare_variants(split: TimeSplit, ridge: Ridge = Ridge()) -> DataFrame:
    """Compute per-fold errors for the full model and its no-holiday, no-history and log-target variants."""
    backtests = {
        "full": ridge.backtest(split),
        "no_holidays": _exclude_features(ridge, "holiday").backtest(split),
        "no_history": _exclude_features(ridge, "lag_", "rolling_").backtest(split),
        "log_target": _backtest_on_log_scale(split, ridge),
    }
    scores = union_with_label(
        "variant",
        {
            name: score_folds(backtest, split.keys)
            for name, backtest in backtests.items()
        },
    )
    return scores.select(*split.keys, "variant", "fold", *METRICS)


def _exclude_features(ridge: Ridge, *substrings: str) -> Ridge:
    return replace(
        ridge,
        features=tuple(
            name
            for name in ridge.features
            if not any(substring in name for substring in substrings)
        ),
    )


def _backtest_on_log_scale(split: TimeSplit, ridge: Ridge) -> DataFrame:
    log_split = replace(
        split,
        rows=split.rows.withColumn("log_target", log1p(greatest(TARGET, lit(0.0)))),
    )
    return (
        replace(ridge, target="log_target")
        .backtest(log_split)
        .withColumn("prediction", expm1("prediction"))
    )
