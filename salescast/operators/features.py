"""Features for forecasting daily revenue. To avoid target leakage, none uses same-day or future revenue.

The input has one row per series and date; days without sales may be missing.
"""

import re
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    get,
    lit,
    row_number,
    sequence,
    sqrt,
)

from salescast.functions.columns import (
    sum_columns,
    as_double,
    alias_columns,
    as_non_nullable,
)
from salescast.functions.dates import calendar_features, cyclical_features
from salescast.functions.holidays import HOLIDAYS, holiday_features
from salescast.operators.series import pack_series

LAGS = (7, 14, 30)
WINDOWS = (7, 14, 30)
WARM_UP_DAYS = max(*LAGS, *WINDOWS)

# Model input columns, in the same order as the model weights.
MODEL_FEATURES = (
    "lag_7",
    "lag_14",
    "lag_30",
    "rolling_mean_7",
    "rolling_std_7",
    "rolling_mean_14",
    "rolling_mean_30",
    "rolling_std_30",
    "month_sin",
    "month_cos",
    "dayofweek_sin",
    "dayofweek_cos",
    "quarter",
    "is_weekend",
    "is_holiday",
    "is_pre_holiday",
    "is_post_holiday",
    "days_to_month_end",
    "week_of_year",
)
TARGET = "revenue"


class History(NamedTuple):
    """The lags and rolling windows of a feature matrix."""

    lags: Sequence[int] = LAGS
    windows: Sequence[int] = WINDOWS

    @classmethod
    def behind(cls, features: Iterable[str]) -> "History":
        """Return the default lags and windows plus those parsed from names like ``lag_1`` or ``rolling_std_60``."""
        names = " ".join(features)
        lags, windows = (
            map(int, re.findall(rf"\b{prefix}_(\d+)\b", names))
            for prefix in ("lag", "rolling_(?:mean|std)")
        )
        return cls(sorted({*LAGS, *lags}), sorted({*WINDOWS, *windows}))

    def warm_up_days(self) -> int:
        """Return the longest lookback in days."""
        return max([*self.lags, *self.windows], default=0)

    def model_features(self) -> tuple[str, ...]:
        """Return the model feature names, with these lags and windows replacing the defaults."""
        defaults = {
            prefix: [name for name in MODEL_FEATURES if name.startswith(prefix)]
            for prefix in ("lag_", "rolling_")
        }
        rolling_features = [
            f"rolling_{statistic}_{days}"
            for days in self.windows
            for statistic in ("mean", "std")
        ]
        return (
            *(f"lag_{days}" for days in self.lags),
            *(
                defaults["rolling_"]
                if tuple(self.windows) == WINDOWS
                else rolling_features
            ),
            *(name for name in MODEL_FEATURES if not name.startswith(tuple(defaults))),
        )


def history_features(
    get_lagged_revenue: Callable[[int], Column],
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
) -> dict[str, Column]:
    """Build ``lag_k``, ``rolling_mean_k`` and ``rolling_std_k`` expressions; each is null if any input day is null.

    ``get_lagged_revenue(k)`` returns the revenue k days ago, so stored series and forecasts share one definition.
    Sums are centered on the previous day's revenue, which keeps them numerically stable and gives a constant
    window a standard deviation of 0.
    """
    if any(days < 1 for days in lags) or any(days < 2 for days in windows):
        raise ValueError(
            "A lag must look back at least one day, and a rolling window at least two."
        )
    features = {f"lag_{days}": get_lagged_revenue(days) for days in lags}
    previous_revenue = get_lagged_revenue(1)
    summed_days, deviation_sum, sum_squares = 1, lit(0.0), lit(0.0)
    for days in sorted(windows):
        deviations = [
            get_lagged_revenue(lag) - previous_revenue
            for lag in range(summed_days + 1, days + 1)
        ]
        deviation_sum = sum_columns([deviation_sum, *deviations])
        sum_squares = sum_columns(
            [sum_squares, *(deviation * deviation for deviation in deviations)]
        )
        summed_days = days
        features[f"rolling_mean_{days}"] = previous_revenue + deviation_sum / days
        features[f"rolling_std_{days}"] = sqrt(
            (sum_squares - deviation_sum * deviation_sum / days) / (days - 1)
        )
    return features


def add_history_features(
    daily_series: DataFrame,
    keys: Sequence[str] = (),
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    keep_warm_up: bool = True,
) -> DataFrame:
    """Return one row per series and day with lagged revenue and trailing rolling means and standard deviations.

    A feature with a k-day lookback is null for the first k days of a series (the warm-up); partial windows are never
    averaged. Values are read from the packed series array in one code-generated loop. Sliding window frames give the
    same results but are many times slower, because Spark re-aggregates the frame for every row.
    """
    skipped_days = 0 if keep_warm_up else History(lags, windows).warm_up_days()
    revenues = col("revenues")
    position = col("position")

    def get_lagged_revenue(lag: int) -> Column:
        revenue = get(revenues, position - lag)
        return as_non_nullable(revenue, 0.0) if lag <= skipped_days else revenue

    return (
        pack_series(daily_series, keys)
        .filter(col("day_count") > skipped_days)
        .withColumn(
            "position", explode(sequence(lit(skipped_days), col("day_count") - 1))
        )
        .select(
            *keys,
            as_non_nullable(date_add("first_date", position), date.max).alias("date"),
            get_lagged_revenue(0).alias(TARGET),
            *alias_columns(history_features(get_lagged_revenue, lags, windows)),
        )
    )


def date_features(
    date_col: Column, holidays: Collection[date] = HOLIDAYS
) -> dict[str, Column]:
    """Build expressions for the features that depend only on the date and are therefore known in advance."""
    return (
        calendar_features(date_col)
        | cyclical_features(date_col)
        | holiday_features(date_col, holidays)
    )


def add_date_features(
    df: DataFrame, holidays: Collection[date] = HOLIDAYS
) -> DataFrame:
    """Add calendar, cyclical and holiday features derived from the ``date`` column."""
    return df.withColumns(date_features(col("date"), holidays))


def feature_matrix(
    daily_series: DataFrame,
    keys: Sequence[str] = (),
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    holidays: Collection[date] = HOLIDAYS,
) -> DataFrame:
    """Build all features for each series and day, excluding the warm-up days with incomplete history."""
    return add_date_features(
        add_history_features(daily_series, keys, lags, windows, keep_warm_up=False),
        holidays,
    )


def prepare_model_input(
    matrix: DataFrame,
    keys: Sequence[str] = (),
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Select the features cast to double and the target, with a zero-based row index per series in date order."""
    row_index = (
        row_number().over(Window.partitionBy(*keys).orderBy("date")).cast("bigint") - 1
    )
    return matrix.select(
        *keys, "date", row_index.alias("row_index"), *map(as_double, features), TARGET
    )


def summarize_matrix(matrix: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return a single row with the feature matrix's dimensions, date range and feature names."""
    feature_names = [
        name for name in matrix.columns if name not in (*keys, "date", TARGET)
    ]
    return matrix.agg(
        count("*").alias("row_count"),
        lit(len(matrix.columns)).alias("column_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        lit(", ".join(feature_names)).alias("feature_names"),
    )
