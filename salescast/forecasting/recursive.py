"""Recursive multi-step forecasting, where each prediction is fed back as that day's revenue.

The input, ``daily_df``, has one row per series and date, and may omit days with no sales.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    col,
    concat,
    count,
    date_add,
    datediff,
    element_at,
    get,
    lit,
    percentile,
    posexplode,
    sequence,
    size,
)

from salescast.forecasting.base import Model
from salescast.forecasting.ridge import Ridge, RidgeModel, linear_prediction
from salescast.forecasting.splits import FOLDS, expanding_folds
from salescast.functions.holidays import HOLIDAYS
from salescast.functions.statistics import forecast_errors
from salescast.operators.features import (
    TARGET,
    History,
    date_features,
    feature_matrix,
    history_features,
)
from salescast.operators.joins import join_group_summary
from salescast.operators.series import pack_series, repartition_by_series
from salescast.runtime import checkpoint


def forecast_ahead(
    daily_df: DataFrame,
    model: RidgeModel,
    horizon: int,
    keys: Sequence[str] = (),
    holidays: Collection[date] = HOLIDAYS,
) -> DataFrame:
    """Forecast ``horizon`` days ahead for each series that has a model. Predictions are not clipped.

    A model without keys applies to all series. Short histories are zero-padded before the first sale.
    """
    origins = model.with_coefficients(
        _get_forecast_origins(daily_df, model.features, keys)
    )
    return _forecast_recursively(origins, model.features, horizon, holidays).select(
        *keys, "date", "horizon", "prediction"
    )


def forecast_stepwise(
    daily_df: DataFrame,
    model: Model,
    features: Sequence[str],
    horizon: int,
    keys: Sequence[str] = (),
    holidays: Collection[date] = HOLIDAYS,
) -> DataFrame:
    """Like ``forecast_ahead``, but for any fitted model (e.g. trees). Runs one Spark job per day across all series."""
    if horizon < 1:
        raise ValueError("A forecast must reach at least one day ahead.")
    state_df = _get_forecast_origins(daily_df, features, keys)
    feature_exprs = _feature_values(col("known"), col("date"), features, holidays)
    next_state_cols = [
        date_add("date", 1).alias("date"),
        array_append("known", col("prediction")).alias("known"),
    ]
    for _ in range(horizon):
        state_df = checkpoint(
            model.transform(state_df.withColumns(feature_exprs)).select(
                *keys, *next_state_cols
            )
        )
    steps = state_df.select(
        "*", posexplode(F.slice("known", -horizon, horizon)).alias("step", "prediction")
    )
    forecast_date = date_add("date", col("step") - horizon)
    return steps.select(
        *keys,
        forecast_date.alias("date"),
        (col("step") + 1).alias("horizon"),
        "prediction",
    )


def fit_and_forecast(
    daily_df: DataFrame,
    horizon: int,
    keys: Sequence[str] = (),
    ridge: Ridge = Ridge(),
    holidays: Collection[date] = HOLIDAYS,
    pooled: bool = False,
) -> DataFrame:
    """Fit a ridge model per series on all days after the warm-up period, then forecast ``horizon`` days ahead.

    Set ``pooled`` to fit one shared model when series are too sparse to model individually.
    """
    series = checkpoint(pack_series(daily_df, keys))
    features_df = feature_matrix(
        series, keys, *History.behind(ridge.features), holidays
    )
    return forecast_ahead(
        series, ridge.fit(features_df, () if pooled else keys), horizon, keys, holidays
    )


def backtest_horizons(
    daily_df: DataFrame,
    horizon: int,
    keys: Sequence[str] = (),
    folds: int = FOLDS,
    ridge: Ridge = Ridge(),
    holidays: Collection[date] = HOLIDAYS,
) -> DataFrame:
    """Return rolling-origin forecasts by ``date`` and ``horizon``, with actuals and ``last_week`` as of the origin.

    A one-step backtest always has the previous day's actual revenue. Here each test day starts a multi-step
    forecast using only earlier revenue and its fold's model. Forecasts are truncated where the actuals end.
    """
    series = checkpoint(pack_series(daily_df, keys))
    history = History.behind(ridge.features)
    split = expanding_folds(
        feature_matrix(repartition_by_series(series, keys), keys, *history, holidays),
        folds,
        keys,
    )
    test_df = ridge.with_fold_models(
        split.test_rows().select(*keys, "fold", "date"), split
    )
    origin_index = datediff("date", "first_date") + 1
    origins = join_group_summary(test_df, series, keys).withColumns(
        {
            "known": F.slice(
                "revenues",
                origin_index - history.warm_up_days(),
                history.warm_up_days(),
            ),
            "coming": F.slice("revenues", origin_index, horizon),
        }
    )
    step = col("horizon") - 1
    return (
        _forecast_recursively(origins, ridge.features, horizon, holidays)
        .filter(step < size("coming"))
        .withColumns(
            {
                TARGET: get("coming", step),
                "last_week": element_at("known", step % 7 - 7),
            }
        )
        .select(*keys, "fold", "date", "horizon", TARGET, "prediction", "last_week")
    )


def errors_by_horizon(forecasts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute backtest MAE and RMSE per horizon, alongside the MAE of the weekly seasonal naive baseline."""
    errors = forecast_errors(TARGET, "prediction")
    return forecasts.groupBy(*keys, "horizon").agg(
        count("*").alias("forecasts"),
        errors["mae"].alias("mae"),
        errors["rmse"].alias("rmse"),
        forecast_errors(TARGET, "last_week")["mae"].alias("baseline_mae"),
    )


def add_prediction_intervals(
    forecasts: DataFrame, backtest: DataFrame, coverage: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``lower`` and ``upper`` bounds that span the central ``coverage`` fraction of the ``backtest`` residuals.

    Bounds are computed per horizon. Each has at most one residual per calendar day, so exact percentiles are cheap.
    """
    if not 0 < coverage < 1:
        raise ValueError("The coverage must lie between 0 and 1.")
    group_keys = [*keys, "horizon"]
    prediction = col("prediction")
    quantiles = percentile(
        col(TARGET) - prediction, [(1 - coverage) / 2, (1 + coverage) / 2]
    )
    return forecasts.join(
        backtest.groupBy(*group_keys).agg(quantiles.alias("tails")), group_keys, "left"
    ).select(
        *forecasts.columns,
        (prediction + get("tails", 0)).alias("lower"),
        (prediction + get("tails", 1)).alias("upper"),
    )


def _get_forecast_origins(
    daily_df: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return each series' first forecast ``date`` and the revenue history (``known``) that the features require."""
    warm_up_days = History.behind(features).warm_up_days()
    padded = concat(array_repeat(lit(0.0), warm_up_days), "revenues")
    return pack_series(daily_df, keys).select(
        *keys,
        date_add("first_date", "day_count").alias("date"),
        F.slice(padded, -warm_up_days, warm_up_days).alias("known"),
    )


def _feature_values(
    prior_revenues: Column,
    forecast_date: Column,
    features: Sequence[str],
    holidays: Collection[date],
) -> dict[str, Column]:
    """Build the feature expressions for ``forecast_date`` from the revenues immediately preceding it."""
    feature_exprs = history_features(
        lambda lag: element_at(prior_revenues, -lag), *History.behind(features)
    )
    feature_exprs |= date_features(forecast_date, holidays)
    return {name: feature_exprs[name] for name in features}


def _forecast_recursively(
    origins: DataFrame,
    features: Sequence[str],
    horizon: int,
    holidays: Collection[date],
) -> DataFrame:
    """Expand each origin (coefficients, first forecast ``date``, ``known`` revenues) into one row per forecast day.

    ``F.aggregate`` iterates over the steps and appends each prediction to the revenue history, so the forecast
    is a single expression regardless of the horizon.
    """
    if horizon < 1:
        raise ValueError("A forecast must reach at least one day ahead.")

    def append_prediction(revenues: Column, step: Column) -> Column:
        feature_exprs = _feature_values(
            revenues, date_add("date", step), features, holidays
        )
        return concat(
            revenues, array(linear_prediction(feature_exprs[name] for name in features))
        )

    extended_revenues = aggregate(
        sequence(lit(0), lit(horizon - 1)), "known", append_prediction
    )
    steps = origins.select(
        "*",
        posexplode(F.slice(extended_revenues, -horizon, horizon)).alias(
            "step", "prediction"
        ),
    )
    return steps.withColumns(
        {"date": date_add("date", "step"), "horizon": col("step") + 1}
    )
