"""Daily revenue series.

Facts are first aggregated per series and day. After that a series has at most one row per calendar day,
regardless of key skew, so a whole series fits in one task at any input size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    flatten,
    get,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from salescast.functions.columns import as_double
from salescast.functions.money import mean_amount, sum_amount
from salescast.operators.facts import revenue_by, filter_not_null, with_revenue
from salescast.operators.joins import join_group_summary
from salescast.runtime import checkpoint, get_shuffle_partitions


def daily_totals(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return exact revenue for every day on which a series has sales."""
    return revenue_by(facts, *keys, "date").drop("item_rows")


def all_daily_totals(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return checkpointed daily totals, including rows for sales with a null date or key."""
    return checkpoint(
        with_revenue(facts)
        .groupBy(*keys, "date")
        .agg(sum_amount("revenue").alias("revenue"))
    )


def aligned_daily_totals(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return daily totals with every series extended to the latest date overall, so forecasts share an origin.

    A series with only undated sales gets a single row on that date, with zero revenue.
    """
    totals = all_daily_totals(facts, keys)
    end_dates = join_group_summary(
        totals.select(*keys).distinct(), totals.agg(F.max("date").alias("date"))
    )
    padded = filter_not_null(
        totals.unionByName(end_dates.withColumn("revenue", lit(0))), *keys, "date"
    )
    return padded.groupBy(*keys, "date").agg(sum_amount("revenue").alias("revenue"))


def repartition_by_series(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by series key.

    Sparse series expand considerably downstream, so an explicit count stops AQE from coalescing small partitions.
    """
    return (
        daily_df.repartition(get_shuffle_partitions(daily_df.sparkSession), *keys)
        if keys
        else daily_df
    )


def fill_missing_days(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the days missing between each series' first and last date, with 0 in every measure column.

    Each row is exploded to cover the gap that follows it, which avoids joining a calendar table.
    """
    next_date = lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    exploded = (
        repartition_by_series(totals, keys)
        .withColumn("_gap", coalesce(datediff(next_date, "date") - 1, lit(0)))
        .withColumn("_offset", explode(sequence(lit(0), "_gap")))
    )
    is_original_row = col("_offset") == 0
    measures = [name for name in totals.columns if name not in (*keys, "date")]
    return exploded.select(
        *keys,
        date_add("date", "_offset").alias("date"),
        *(
            when(is_original_row, col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )


def daily_series(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return exact revenue for every day from each series' first sale to its last."""
    return fill_missing_days(daily_totals(facts, keys), keys)


def pack_series(
    daily_df: DataFrame, keys: Sequence[str] = (), min_days: int = 1
) -> DataFrame:
    """Pack each series into one row: ``first_date``, ``day_count`` and ``revenues``, an array of one double per day.

    ``daily_df`` must have at most one row per series and date; missing days are filled with 0. Lags and leads
    then become array lookups, and one year of a series takes 3 KB. Series shorter than ``min_days`` are dropped.
    Input that is already packed is only filtered by length, so callers can pass either form.
    """
    has_min_days = col("day_count") >= min_days
    if "revenues" in daily_df.columns:
        return daily_df.filter(has_min_days)
    sales = sort_array(
        collect_list(struct("date", as_double("revenue").alias("revenue")))
    )
    day_count = datediff(F.max("date"), F.min("date")) + 1

    def pad_to_next_sale(sale: Column, index: Column) -> Column:
        gap = datediff(get("sales", index + 1)["date"], sale["date"]) - 1
        return concat(
            array(sale["revenue"]), array_repeat(lit(0.0), coalesce(gap, lit(0)))
        )

    return (
        repartition_by_series(daily_df, keys)
        .groupBy(*keys)
        .agg(
            F.min("date").alias("first_date"),
            day_count.alias("day_count"),
            sales.alias("sales"),
        )
        .filter(has_min_days)
        .withColumn("revenues", flatten(transform("sales", pad_to_next_sale)))
        .drop("sales")
    )


def summarize_series(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each gap-free series' length, mean and maximum revenue, and number of zero-revenue days."""
    return series.groupBy(*keys).agg(
        count("*").alias("day_count"),
        mean_amount("revenue").alias("mean_revenue"),
        as_double(F.max("revenue")).alias("max_revenue"),
        count_if(col("revenue") == 0).alias("zero_days"),
    )
