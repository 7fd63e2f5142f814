"""Feature standardisation fitted on training data only, to avoid test data leakage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from salescast.forecasting.splits import TimeSplit
from salescast.functions.columns import as_double
from salescast.functions.statistics import is_non_constant
from salescast.operators.features import MODEL_FEATURES
from salescast.operators.joins import join_group_summary


def standardize(
    split: TimeSplit, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return each fold's rows with the features centred and scaled using that fold's training statistics.

    The scale is the population standard deviation, or 1 for a feature that is constant in training.
    MLlib's ``StandardScaler`` uses the sample standard deviation and cannot fit multiple folds or series at once.
    """
    group_keys = [*split.keys, "fold"]
    folds_df = split.rows_by_fold()
    sorted_stats = sort_array(collect_list(struct("position", "mean", "scale")))
    scaling_params = (
        folds_df.filter(col("role") == "train")
        .select(
            *group_keys,
            posexplode(array(*map(as_double, features))).alias("position", "value")
        )
        .groupBy(*group_keys, "position")
        .agg(
            when(is_non_constant("value"), avg("value"))
            .otherwise(F.min("value"))
            .alias("mean"),
            when(is_non_constant("value"), stddev_pop("value"))
            .otherwise(1)
            .alias("scale"),
        )
        .groupBy(*group_keys)
        .agg(sorted_stats["mean"].alias("means"), sorted_stats["scale"].alias("scales"))
    )
    means, scales = col("means"), col("scales")
    scaled_cols = {
        name: (col(name) - means[i]) / scales[i] for i, name in enumerate(features)
    }
    return (
        join_group_summary(folds_df, scaling_params, group_keys)
        .withColumns(scaled_cols)
        .drop("means", "scales")
    )
