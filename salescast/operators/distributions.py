"""Descriptive statistics and histograms, computed from value counts, which are much smaller than the source data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    least,
    lit,
    log1p,
    sqrt,
    when,
)

from salescast.functions.columns import as_double
from salescast.functions.money import TOTAL_TYPE, ratio
from salescast.functions.statistics import is_non_constant
from salescast.operators.facts import with_revenue
from salescast.operators.joins import join_group_summary
from salescast.operators.ranking import quartile_edges, value_counts
from salescast.runtime import checkpoint

PAYMENT_BINS = 60

QUARTILES = {"q25": 1, "q50": 2, "q75": 3}


def describe(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per group from value counts.

    Values are centered on the median, which is always close enough to the mean to keep the variance numerically stable.
    """
    counts = checkpoint(counts)
    quartile_aggs = [
        F.max(when(col("edge") == edge, as_double("edge_value"))).alias(name)
        for name, edge in QUARTILES.items()
    ]
    quartiles = quartile_edges(counts, keys).groupBy(*keys).agg(*quartile_aggs)
    weight = col("weight")
    deviation = as_double("value") - col("q50")
    row_count = F.sum(weight)
    deviation_sum = F.sum(weight * deviation)
    sum_squares = when(
        is_non_constant("value"),
        F.sum(weight * deviation * deviation)
        - deviation_sum * deviation_sum / row_count,
    ).otherwise(0)
    return (
        join_group_summary(counts, quartiles, keys)
        .groupBy(*keys)
        .agg(
            coalesce(row_count, lit(0)).alias("row_count"),
            ratio(F.sum(weight * col("value")), row_count).alias("mean_value"),
            sqrt(ratio(sum_squares, row_count - 1)).alias("std_value"),
            F.min("value").alias("min_value"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.max("value").alias("max_value"),
        )
    )


def histogram(counts: DataFrame, bins: int) -> DataFrame:
    """Aggregate value counts into equal-width bins, numbered from 1, spanning the minimum to the maximum value.

    Each bin includes its lower edge, and the last also includes the maximum. Decimals are binned with exact
    arithmetic. Empty bins have a count of 0. A single distinct value gets a range of width 1 centered on it.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    counts = checkpoint(counts)
    low, high = counts.agg(F.min("value"), F.max("value")).first()
    if low == high:
        start = float(low or 0) - 0.5
        width = 1.0
        bin_index = lit(bins // 2)
    else:
        start, width = float(low), float(high - low)
        scaled = (col("value") - low) * bins
        bin_index = (
            floor(scaled / width)
            if isinstance(low, float)
            else call_function("div", scaled, lit(high - low))
        )
    all_bins = counts.sparkSession.range(
        0, 0 if low is None else bins, numPartitions=1
    ).withColumn("weight", lit(0))
    bin_number = col("id") + 1
    return (
        all_bins.unionByName(
            counts.select(least(bin_index, lit(bins - 1)).alias("id"), "weight")
        )
        .groupBy("id")
        .agg(F.sum("weight").alias("row_count"))
        .select(
            bin_number.cast("int").alias("bin"),
            (start + (bin_number - 1) * width / bins).alias("lower_edge"),
            (start + bin_number * width / bins).alias("upper_edge"),
            "row_count",
        )
    )


def payment_counts(facts: DataFrame) -> DataFrame:
    """Return value counts of the payment totals, counting each order once per item."""
    return value_counts(
        with_revenue(facts), col("payment_value").cast(TOTAL_TYPE), weight="item_rows"
    )


def to_log_scale(counts: DataFrame) -> DataFrame:
    """Return value counts of ``ln(1 + value)``, dropping values of -1 or less, for which it is undefined."""
    return counts.filter(col("value") > -1).withColumn("value", log1p("value"))


def describe_delivery_days(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute delivery time statistics, deduplicating so that multi-item and duplicate orders count once per group."""
    deliveries = facts.select("order_id", *keys, "delivery_days").distinct()
    stats = describe(value_counts(deliveries, "delivery_days", keys), keys)
    column_renames = {
        f"{statistic}_value": f"{statistic}_days"
        for statistic in ("mean", "std", "min", "max")
    }
    return stats.withColumnsRenamed({"row_count": "deliveries", **column_renames})
