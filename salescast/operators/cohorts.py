"""Monthly cohort retention and churn, with cohorts defined by each customer's first purchase.

``customer_months`` aggregates to one row per customer and calendar month, regardless of order volume; the other
operators build on it. Unpartitioned windows only process counts per month or per pair of months.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    lag,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from salescast.functions.dates import month_start, calendar_months_between
from salescast.functions.money import percent
from salescast.operators.facts import filter_not_null


def customer_months(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each customer's active months, with first purchase date, cohort and months since first purchase."""
    customer_keys = [*keys, "customer_id"]
    return (
        filter_not_null(facts, *customer_keys, "date")
        .groupBy(*customer_keys, month_start("date").alias("order_month"))
        .agg(
            F.min("date").alias("earliest"),
            count_distinct("order_id").alias("order_count"),
        )
        .withColumn(
            "first_date", F.min("earliest").over(Window.partitionBy(*customer_keys))
        )
        .select(
            *customer_keys,
            "order_month",
            "first_date",
            month_start("first_date").alias("cohort_month"),
            calendar_months_between("first_date", "order_month").alias("cohort_index"),
            "order_count",
        )
    )


def cohort_retention(
    monthly_activity: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute active customers per cohort and cohort index, as a count and as a percentage of cohort size."""
    cohort_window = Window.partitionBy(*keys, "cohort_month").orderBy("cohort_index")
    return (
        monthly_activity.groupBy(*keys, "cohort_month", "cohort_index")
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .withColumn("retention_pct", percent("active_customers", "cohort_size"))
    )


def retention_matrix(monthly_activity: DataFrame) -> DataFrame:
    """Return retention for every cohort at every observed cohort index; cells without activity are null, not 0."""
    active_by_index = map_from_entries(
        collect_list(struct("cohort_index", "active_customers"))
    )
    active = try_element_at("by_index", "cohort_index")
    return (
        cohort_retention(monthly_activity)
        .withColumn("indexes", collect_set("cohort_index").over(Window.partitionBy()))
        .groupBy("cohort_month", "cohort_size", "indexes")
        .agg(active_by_index.alias("by_index"))
        .withColumn("cohort_index", explode("indexes"))
        .select(
            "cohort_month",
            "cohort_index",
            active.alias("active_customers"),
            "cohort_size",
        )
        .withColumn("retention_pct", percent("active_customers", "cohort_size"))
    )


def pivot_cohorts(matrix: DataFrame, measure: str) -> DataFrame:
    """Pivot ``measure`` to one row per cohort and one column per observed cohort index, named after the index."""
    return (
        matrix.groupBy("cohort_month")
        .pivot("cohort_index")
        .max(measure)
        .orderBy("cohort_month")
    )


def monthly_churn(monthly_activity: DataFrame) -> DataFrame:
    """Count active, new, retained, returned and churned customers for every month in the observed range."""
    cohort_index = col("cohort_index")
    counts = (
        monthly_activity.withColumn(
            "pause",
            cohort_index
            - lag(cohort_index).over(
                Window.partitionBy("customer_id").orderBy("order_month")
            ),
        )
        .groupBy("order_month")
        .agg(
            count("*").alias("active_customers"),
            count_if(cohort_index == 0).alias("new_customers"),
            count_if(col("pause") == 1).alias("retained_customers"),
        )
    )
    active = col("active_customers")
    retained = col("retained_customers")
    previous_active = lag(active, default=0).over(Window.orderBy("month_start"))
    return _fill_missing_months(counts).select(
        "*",
        (active - col("new_customers") - retained).alias("returned_customers"),
        (previous_active - retained).alias("churned_customers"),
        percent(previous_active - retained, previous_active).alias("churn_pct"),
    )


def _fill_missing_months(counts: DataFrame) -> DataFrame:
    month_offset = col("step")
    gap_months = coalesce(
        calendar_months_between("order_month", "next_month") - 1, lit(0)
    )
    return (
        counts.withColumn(
            "next_month", lead("order_month").over(Window.orderBy("order_month"))
        )
        .withColumn("step", explode(sequence(lit(0), gap_months)))
        .select(
            add_months("order_month", month_offset).alias("month_start"),
            *(
                when(month_offset == 0, col(name)).otherwise(0).alias(name)
                for name in counts.columns[1:]
            ),
        )
    )
