"""Incremental updates of stored lag and rolling features from order loads, including arbitrarily late data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, date_add, isnotnull, lit, when

from salescast.functions.money import sum_amount
from salescast.operators.features import WARM_UP_DAYS, add_history_features
from salescast.operators.series import daily_totals, fill_missing_days
from salescast.runtime import checkpoint
from salescast.sources.keyed_table import KeyedTable


def apply_load(
    features: KeyedTable, version: int, facts: DataFrame, full_refresh: bool = False
) -> None:
    """Apply a load's facts to the feature table, which is keyed by the series keys and ``date``.

    Load versions increase, and a load that was already applied is skipped. Earlier facts are not reread, because the
    table stores each day's ``exact_revenue``. Only new days (``inserted``) and days whose lookback window contains a
    new or changed day (``updated``) are written. With ``full_refresh``, the facts replace all earlier ones.
    """
    if version <= features.latest_version():
        return
    keys = [key for key in features.keys if key != "date"]
    daily_df = daily_totals(facts, keys).withColumns(
        {"added": col("revenue"), "stored": lit(0)}
    )
    removed = None
    if features.latest_version() >= 0 and full_refresh:
        daily_df, removed = _diff_with_stored_days(
            checkpoint(fill_missing_days(daily_df, keys)), features.read(), keys
        )
    elif features.latest_version() >= 0:
        daily_df = _merge_with_stored_days(checkpoint(daily_df), features.read(), keys)
    daily_df = checkpoint(daily_df)
    refreshed_df = add_history_features(daily_df, keys).join(
        _affected_days(daily_df, keys), features.keys
    )
    features.upsert(
        version, refreshed_df.withColumn("last_load", lit(version)), removed
    )


def read_features(features: KeyedTable) -> DataFrame:
    """Read the stored features with each row's outcome in the latest load: ``inserted``, ``updated`` or ``kept``."""
    outcome = when(
        col("last_load") == features.latest_version(), col("outcome")
    ).otherwise("kept")
    return (
        features.read()
        .withColumn("outcome", outcome)
        .drop("exact_revenue", "last_load")
    )


def _merge_with_stored_days(
    daily_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the load's daily totals to the stored history of the affected series."""
    history = stored_df.join(
        daily_df.select(*keys).distinct(), list(keys), "semi"
    ).select(
        *keys,
        "date",
        col("exact_revenue").alias("revenue"),
        lit(0).alias("added"),
        lit(1).alias("stored")
    )
    return (
        daily_df.unionByName(history)
        .groupBy(*keys, "date")
        .agg(
            sum_amount("revenue").alias("revenue"),
            sum_amount("added").alias("added"),
            F.max("stored").alias("stored"),
        )
    )


def _diff_with_stored_days(
    daily_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Diff full, gap-free series against stored ones; return days with changes flagged in ``added``, and removed days."""
    join_keys = [*keys, "date"]
    removed = checkpoint(stored_df.select(*join_keys).join(daily_df, join_keys, "anti"))
    days_after_removed = removed.select(
        *keys, date_add("date", 1).alias("date"), lit(True).alias("lost_history")
    )
    is_changed = isnotnull("lost_history") | ~col("revenue").eqNullSafe(
        col("exact_revenue")
    )
    joined_df = daily_df.join(
        stored_df.select(*join_keys, "exact_revenue"), join_keys, "left"
    ).join(days_after_removed, join_keys, "left")
    was_stored = isnotnull("exact_revenue").cast("int")
    return (
        joined_df.select(
            *join_keys,
            "revenue",
            is_changed.cast("int").alias("added"),
            was_stored.alias("stored")
        ),
        removed,
    )


def _affected_days(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the new or changed days, plus the days whose lookback window contains one."""
    is_new = col("stored") == 0
    lookback_window = (
        Window.partitionBy(*keys).orderBy("date").rowsBetween(-WARM_UP_DAYS, 0)
    )
    outcome = when(is_new, "inserted").otherwise("updated")
    return (
        fill_missing_days(daily_df, keys)
        .withColumn(
            "affected", bool_or(is_new | (col("added") != 0)).over(lookback_window)
        )
        .filter("affected")
        .select(
            *keys,
            "date",
            col("revenue").alias("exact_revenue"),
            outcome.alias("outcome")
        )
    )
