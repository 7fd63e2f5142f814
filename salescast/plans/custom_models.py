"""End-to-end forecasting pipeline with configurable features, model and hyperparameters."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from salescast.forecasting.base import Forecaster
from salescast.forecasting.boosting import GradientBoosting
from salescast.forecasting.evaluation import score
from salescast.forecasting.forest import RandomForest
from salescast.forecasting.recursive import forecast_ahead, forecast_stepwise
from salescast.forecasting.ridge import Ridge, RidgeModel
from salescast.forecasting.splits import (
    HOLDOUT_DAYS,
    TimeSplit,
    expanding_folds,
    holdout,
)
from salescast.functions.holidays import HOLIDAY_YEARS, holiday_calendar
from salescast.operators.features import (
    TARGET,
    date_features,
    feature_matrix,
    history_features,
)
from salescast.operators.joins import union_with_label
from salescast.operators.series import pack_series
from salescast.plans.inputs import read_daily_totals
from salescast.runtime import checkpoint, run_concurrently
from salescast.sources.outputs import OutputFolder

MODELS = {
    "ridge": Ridge(alpha=10.0),
    "forest": RandomForest(),
    "boosting": GradientBoosting(),
}
CALENDAR_FEATURES = ("dayofweek", "month", "is_holiday")


def configured_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lags: Sequence[int] = (1, 7, 28),
    windows: Sequence[int] = (3, 21),
    features: Sequence[str] = (),
    folds: int = 4,
    holdout_days: int = HOLDOUT_DAYS,
    horizon: int = 14,
    holiday_years: Sequence[int] = HOLIDAY_YEARS,
    model: str = "ridge",
    alpha: float | None = None,
    trees: int | None = None,
    max_depth: int | None = None,
    min_leaf_rows: int | None = None,
    learning_rate: float | None = None,
    subsample: float | None = None,
) -> DataFrame:
    """Return backtest, holdout and forecast predictions of daily revenue for the given features and model.

    ``model`` is ridge (with alpha 10), forest or boosting; omitted hyperparameters use that model's defaults.
    ``features`` defaults to all lag and rolling features, day of week, month and the holiday flag. The backtest and
    holdout use the actual revenue of earlier days, whereas the forecast recursively uses its own predictions.

    Writes ``feature_matrix``, ``predictions`` and ``scores``. Fails before training on invalid options or
    insufficient history.
    """
    if horizon < 1:
        raise ValueError("A forecast must reach at least one day ahead.")
    forecaster = _build_model(
        model,
        features=_resolve_features(features, lags, windows),
        alpha=alpha,
        trees=trees,
        max_depth=max_depth,
        min_leaf_rows=min_leaf_rows,
        learning_rate=learning_rate,
        subsample=subsample,
    )
    output = OutputFolder(spark, output_dir)
    holidays = holiday_calendar(holiday_years)
    series = checkpoint(pack_series(read_daily_totals(spark, data_dir)))
    matrix = output.write(
        "feature_matrix", feature_matrix(series, (), lags, windows, holidays)
    )
    holdout_split = holdout(matrix, holdout_days)
    cv_split = expanding_folds(matrix, folds)
    null_fold = lit(None).cast("int").alias("fold")

    def run_backtest(split: TimeSplit) -> DataFrame:
        return forecaster.backtest(split).select(
            "fold", "date", col(TARGET).alias("actual"), "prediction"
        )

    def run_forecast() -> DataFrame:
        fitted_model = forecaster.fit(matrix)
        if isinstance(fitted_model, RidgeModel):
            forecasts = forecast_ahead(series, fitted_model, horizon, holidays=holidays)
        else:
            forecasts = forecast_stepwise(
                series, fitted_model, forecaster.features, horizon, holidays=holidays
            )
        return forecasts.select(
            null_fold, "date", lit(None).cast("double").alias("actual"), "prediction"
        )

    backtest_df, holdout_df, forecast_df = run_concurrently(
        spark,
        [
            lambda: run_backtest(cv_split),
            lambda: run_backtest(holdout_split),
            run_forecast,
        ],
    )
    stages = {
        "backtest": backtest_df,
        "holdout": holdout_df.withColumn("fold", null_fold),
        "forecast": forecast_df,
    }
    predictions = output.write("predictions", union_with_label("stage", stages))
    labeled_predictions = predictions.filter(isnotnull("actual")).withColumnRenamed(
        "actual", TARGET
    )
    output.report(scores=score(labeled_predictions, ["stage", "fold"]))
    return predictions


def _resolve_features(
    requested: Sequence[str], lags: Sequence[int], windows: Sequence[int]
) -> tuple[str, ...]:
    history_names = list(history_features(lit, lags, windows))
    available = [*history_names, *date_features(col("date"))]
    if unknown := [name for name in requested if name not in available]:
        raise ValueError(
            f"Unknown features {unknown}; these lags and windows give {available}."
        )
    return tuple(dict.fromkeys(requested or (*history_names, *CALENDAR_FEATURES)))


def _build_model(kind: str, **settings: object) -> Forecaster:
    if kind not in MODELS:
        raise ValueError(f"Unknown model {kind!r}; choose among {list(MODELS)}.")
    overrides = {name: value for name, value in settings.items() if value is not None}
    if unsupported := [name for name in overrides if not hasattr(MODELS[kind], name)]:
        raise ValueError(f"The model {kind} has no settings {unsupported}.")
    return replace(MODELS[kind], **overrides)
