"""Autocorrelation of revenue series, and feature-to-feature and feature-to-target correlations.

Undefined correlations (too few rows or zero variance) are null and never raise an error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
    zip_with,
)

from salescast.functions.columns import as_double
from salescast.functions.statistics import pearson
from salescast.operators.facts import filter_not_null
from salescast.operators.features import (
    LAGS,
    MODEL_FEATURES,
    TARGET,
    add_history_features,
)
from salescast.operators.joins import literal_table
from salescast.operators.series import pack_series

MAX_LAG = 60

# Two-sided 95% and 99% critical values of the standard normal distribution.
CONFIDENCE_BANDS = {"band_95": 1.959963984540054, "band_99": 2.5758293035489004}


def autocorrelation(
    daily_series: DataFrame, keys: Sequence[str] = (), max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute each daily series' autocorrelation at lags 1 to ``max_lag``, with white-noise confidence bands.

    Unlike ``lag_correlation``, every lag uses the mean and sum of squared deviations of the full series.
    """
    if max_lag < 1:
        raise ValueError("The largest lag must be at least one day.")
    day_count = col("day_count")
    deviations = col("deviations")
    has_variance = array_min("revenues") < array_max("revenues")
    shifted = F.slice(deviations, col("lag_days") + 1, day_count)
    return (
        pack_series(daily_series, keys)
        .withColumn("mean", _array_sum(col("revenues")) / day_count)
        .withColumn(
            "deviations",
            zip_with(
                "revenues", array_repeat("mean", day_count), lambda x, mean: x - mean
            ),
        )
        .withColumn("squares", when(has_variance, _dot_product(deviations, deviations)))
        .withColumn(
            "lag_days", explode(sequence(lit(1), least(lit(max_lag), day_count)))
        )
        .select(
            *keys,
            "lag_days",
            day_count.cast("bigint"),
            (_dot_product(deviations, shifted) / col("squares")).alias(
                "autocorrelation"
            ),
            *(
                (z_score / sqrt(day_count)).alias(band)
                for band, z_score in CONFIDENCE_BANDS.items()
            ),
        )
    )


def lag_correlation(
    daily_series: DataFrame, keys: Sequence[str] = (), lags: Sequence[int] = LAGS
) -> DataFrame:
    """Compute Pearson's r between revenue and lagged revenue, using the days where both are present."""

    def build_lag_stats(lag: int) -> Column:
        lagged_revenue = col(f"lag_{lag}")
        return struct(
            lit(lag).alias("lag_days"),
            count(lagged_revenue).alias("pair_count"),
            pearson(
                when(lagged_revenue.isNotNull(), col(TARGET)), lagged_revenue
            ).alias("correlation"),
        )

    lagged = add_history_features(daily_series, keys, lags, windows=())
    return (
        lagged.groupBy(*keys)
        .agg(array(*map(build_lag_stats, lags)).alias("lags"))
        .select(*keys, inline("lags"))
    )


def correlation_matrix(
    matrix: DataFrame, variables: Sequence[str] = (*MODEL_FEATURES, TARGET)
) -> DataFrame:
    """Compute the strict lower triangle of the correlation matrix in a single pass, with one row per cell."""
    value_pairs = (
        matrix.select(_as_double_array(variables).alias("values"))
        # With a non-outer explode, Spark would infer a filter on the array that evaluates every feature twice.
        .select("values", posexplode_outer("values").alias("row", "x")).select(
            "row", "x", posexplode(F.slice("values", 1, "row")).alias("column", "y")
        )
    )
    cells = [
        (row, column, name, variables[column])
        for row, name in enumerate(variables)
        for column in range(row)
    ]
    labels = literal_table(
        matrix.sparkSession, cells, ["row", "column", "row_variable", "column_variable"]
    )
    return _compute_correlations(value_pairs, labels, ["row", "column"]).drop(
        "row_count"
    )


def target_correlations(
    matrix: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute each feature's correlation with revenue, pooled across all series in the feature matrix."""
    value_pairs = matrix.select(
        posexplode(_as_double_array(features)).alias("column", "x"),
        as_double(TARGET).alias("y"),
    )
    labels = literal_table(
        matrix.sparkSession, enumerate(features), ["column", "feature"]
    )
    return _compute_correlations(value_pairs, labels, ["column"])


def ranked_target_correlations(
    matrix: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Rank features by descending signed correlation, compared at nine decimals so float error does not break ties."""
    rank_window = Window.orderBy(F.round("correlation", 9).desc_nulls_last(), "feature")
    correlations = target_correlations(matrix, features).drop("row_count")
    return correlations.withColumn("correlation_rank", row_number().over(rank_window))


def _compute_correlations(
    value_pairs: DataFrame, labels: DataFrame, cell_keys: list[str]
) -> DataFrame:
    """Compute the count and correlation of the non-null ``(x, y)`` pairs for each row of ``labels``.

    Each task partially aggregates its pairs to one row per cell. A single wide row of aggregates would avoid the
    grouping, but exceeds Spark's code generation limits and runs several times slower.
    """
    complete_pairs = filter_not_null(value_pairs, "x", "y")
    correlations = complete_pairs.groupBy(*cell_keys).agg(
        count("*").alias("row_count"), pearson("x", "y").alias("correlation")
    )
    return (
        labels.join(correlations, cell_keys, "left")
        .drop(*cell_keys)
        .fillna(0, ["row_count"])
    )


def _as_double_array(columns: Sequence[str]) -> Column:
    return array(*map(as_double, columns))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + coalesce(x, lit(0.0)))


def _dot_product(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays, ignoring elements beyond the length of the shorter one."""
    return _array_sum(zip_with(left, right, lambda x, y: x * y))
