"""Point-in-time features, computed for each day from only the order versions exported before that day.

Features built from the final series leak future deliveries, cancellations and date changes, which biases a backtest.
Instead of replaying the feed for every day, each version is assigned a validity interval. All versions then go
through the joins in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from salescast.functions.columns import as_double, alias_columns
from salescast.operators.facts import revenue_by
from salescast.operators.features import (
    LAGS,
    TARGET,
    WINDOWS,
    History,
    history_features,
)
from salescast.operators.joins import join_group_summary, allow_skew_split
from salescast.operators.series import daily_series
from salescast.runtime import checkpoint
from salescast.sources.schemas import ORDER_VERSION_COLUMNS, require_columns

_FIELDS = [name for name in ORDER_VERSION_COLUMNS if name != "order_id"]


def build_order_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every order version that was current at the start of some day, with its validity interval.

    The interval runs from ``known_from`` (inclusive, the day after export) to ``known_until`` (exclusive, null for
    current versions). An update supersedes all rows of its order that were exported before it, and ``copies`` is the
    number of those rows. While the order has no known rows, ``copies`` is 1.
    """
    exported_at = col("exported_at")
    latest_update = max_by(struct(*_FIELDS), struct(exported_at, "update_id"))
    daily_updates = checkpoint(
        updates.groupBy("order_id", _day_after(exported_at).alias("day")).agg(
            latest_update.alias("update")
        )
    )
    # At most one update per order and day remains, so these arrays are bounded by the number of days.
    update_times = daily_updates.groupBy("order_id").agg(
        collect_list("update.exported_at").alias("times")
    )
    replaced_at = array_min(F.filter("times", lambda ts: ts > exported_at))
    validity_cols = {
        "known_from": _day_after(exported_at),
        "known_until": _day_after(replaced_at),
        "copies": lit(1),
    }
    base_orders = require_columns(orders, ORDER_VERSION_COLUMNS, "shop_orders").select(
        *ORDER_VERSION_COLUMNS
    )
    base_versions = base_orders.join(
        allow_skew_split(update_times, "order_id"), "order_id", "left"
    ).withColumns(validity_cols)
    versions = base_versions.drop("times").unionByName(
        _build_validity_intervals(
            daily_updates, base_versions.filter(isnotnull("times"))
        )
    )
    return versions.filter(~col("known_from").eqNullSafe(col("known_until")))


def point_in_time_features(
    facts: DataFrame, lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Return each day's final revenue, with lags and rolling statistics of revenue as of the start of that day.

    ``facts`` are order facts derived from ``build_order_history``. The final series' warm-up days are excluded.
    """
    lookback_days = History(lags, windows).warm_up_days()
    # A sale's age is the number of days since its purchase. Only ages within the lookback window are distinguished.
    first_age = least(
        greatest(datediff("known_from", "date"), lit(1)), lit(lookback_days + 1)
    )
    last_age = greatest(
        least(datediff("known_until", "date") - 1, lit(lookback_days)), lit(0)
    )
    sales = facts.withColumn("item_rows", col("item_rows") * col("copies"))
    intervals = checkpoint(
        revenue_by(
            sales,
            "date",
            first_age=first_age,
            last_age=last_age,
            final=isnull("known_until"),
        )
    )

    visible_sales = intervals.filter("first_age <= last_age").withColumn(
        "age", explode(sequence("first_age", "last_age"))
    )
    age_aggs = {
        f"age_{age}": F.sum(when(col("age") == age, col("revenue")))
        for age in range(1, lookback_days + 1)
    }
    as_of_revenue = visible_sales.groupBy(date_add("date", "age").alias("date")).agg(
        *alias_columns(age_aggs)
    )
    features = history_features(
        lambda lag: zeroifnull(as_double(f"age_{lag}")), lags, windows
    )

    final_sales = intervals.filter("final")
    series = join_group_summary(
        daily_series(final_sales), final_sales.agg(F.min("date").alias("first_date"))
    )
    after_warm_up = series.filter(datediff("date", "first_date") >= lookback_days)
    return after_warm_up.join(as_of_revenue, "date", "left").select(
        "date", as_double(TARGET).alias(TARGET), *alias_columns(features)
    )


def _day_after(timestamp: Column) -> Column:
    return date_add(timestamp.cast("date"), 1)


def _build_validity_intervals(
    daily_updates: DataFrame, base_versions: DataFrame
) -> DataFrame:
    """Build intervals for updated orders, split on each day an update arrives or a base version starts or ends."""
    start_event = struct(col("known_from").alias("day"), lit(False).alias("goes"))
    end_event = struct(col("known_until").alias("day"), lit(True).alias("goes"))
    boundaries = base_versions.select(
        "order_id", inline(array(start_event, end_event))
    ).filter(isnotnull("day"))
    events = boundaries.unionByName(daily_updates, allowMissingColumns=True).groupBy(
        "order_id", "day"
    )
    daily_events = events.agg(
        F.max("update").alias("update"),
        count("goes").alias("moves"),
        count_if("goes").alias("gone"),
    )
    order_window = Window.partitionBy("order_id").orderBy("day")
    intervals = daily_events.select(
        "order_id",
        last("update", ignorenulls=True).over(order_window).alias("current"),
        col("day").alias("known_from"),
        lead("day").over(order_window).alias("known_until"),
        when(F.sum("moves").over(order_window) > 0, F.sum("gone").over(order_window))
        .otherwise(1)
        .alias("copies"),
    )
    return intervals.filter("copies > 0").select("*", "current.*").drop("current")
