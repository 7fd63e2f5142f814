"""Customer value, retention and migration reports by RFM segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from salescast.functions.dates import month_start, calendar_months_between
from salescast.functions.money import percent, ratio
from salescast.operators.facts import with_revenue
from salescast.operators.joins import join_group_summary
from salescast.operators.ranking import rank_rows
from salescast.operators.rfm import (
    add_recency,
    aggregate_customer_totals,
    rfm_table,
    score_customers,
)
from salescast.runtime import checkpoint

MIGRATION_DAYS = 90


def segment_summary(customers: DataFrame) -> DataFrame:
    """Return customer count and revenue per segment, ranked by size descending and by revenue ascending."""
    return (
        customers.groupBy("segment")
        .agg(count("*").alias("customers"), F.sum("monetary").alias("revenue"))
        .withColumn(
            "size_rank", row_number().over(Window.orderBy(desc("customers"), "segment"))
        )
        .withColumn(
            "revenue_rank", row_number().over(Window.orderBy("revenue", "segment"))
        )
    )


def segment_points(customers: DataFrame) -> DataFrame:
    """Select each customer's segment, recency and monetary value."""
    return customers.select("customer_id", "segment", "recency", "monetary")


def rank_within_segments(customers: DataFrame) -> DataFrame:
    """Rank customers within each segment by monetary value, descending; ties are broken by customer id."""
    ranked = rank_rows(
        segment_points(customers),
        [desc("monetary"), "customer_id"],
        ["segment"],
        few_groups=True,
    )
    return ranked.drop("group_size").withColumnRenamed("rank", "value_rank")


def monetary_quartile_revenue(customers: DataFrame) -> DataFrame:
    """Return revenue per monetary score, with its share of the total and its ratio to the bottom quartile."""
    quartile_totals = customers.groupBy("m_score").agg(
        count("*").alias("customers"),
        count_if(col("frequency") > 1).alias("repeat_customers"),
        F.sum("monetary").alias("revenue"),
    )
    global_window = Window.partitionBy()
    bottom_revenue = F.max(when(col("m_score") == 1, col("revenue"))).over(
        global_window
    )
    return quartile_totals.select(
        "*",
        percent("revenue", F.sum("revenue").over(global_window)).alias("revenue_pct"),
        ratio("revenue", bottom_revenue).alias("times_bottom"),
    )


def segment_retention(facts: DataFrame) -> DataFrame:
    """Compute the share of customers who made a purchase, by segment and months since their first purchase.

    Only customers whose cohort is old enough to have reached the month are counted as eligible. Each customer's
    row keeps their active calendar months through scoring, which avoids joining purchases to scores.
    """
    totals = aggregate_customer_totals(
        facts, further=[collect_set(month_start("date")).alias("active_months")]
    )
    latest_date = date_add("last_date", col("recency") - 1)
    activity_counts = (
        score_customers(add_recency(checkpoint(totals)))
        .withColumn("active_month", explode("active_months"))
        .groupBy(
            "segment",
            calendar_months_between("first_date", latest_date).alias("cohort_age"),
            calendar_months_between("first_date", "active_month").alias("active_at"),
        )
        .agg(count("*").alias("customers"))
    )
    # Every customer is active at index 0, so that row also gives the eligible count up to the cohort's age.
    active_at = col("active_at")
    customers = col("customers")
    cohort_indexes = sequence(
        active_at, when(active_at == 0, col("cohort_age")).otherwise(active_at)
    )
    return (
        activity_counts.withColumn("cohort_index", explode(cohort_indexes))
        .groupBy("segment", "cohort_index")
        .agg(
            F.sum(when(active_at == 0, customers)).alias("eligible_customers"),
            F.sum(when(active_at == col("cohort_index"), customers).otherwise(0)).alias(
                "active_customers"
            ),
        )
        .withColumn("retention_pct", percent("active_customers", "eligible_customers"))
    )


def segment_migration(
    facts: DataFrame, lookback_days: int = MIGRATION_DAYS
) -> DataFrame:
    """Return the customer count and spend for each segment transition over the last ``lookback_days``.

    Both snapshots are scored in one pass, as two groups. Customers absent from the earlier one migrate from ``New``.
    """
    purchases = materialize_purchases(facts)
    in_prior_snapshot = col("date") <= date_sub("latest_date", lookback_days)
    snapshot_flags = when(in_prior_snapshot, lit([False, True])).otherwise(lit([True]))
    snapshots = join_group_summary(
        purchases, purchases.agg(F.max("date").alias("latest_date"))
    ).withColumn("now", explode(snapshot_flags))
    is_current = col("now")
    segment = col("segment")
    monetary = col("monetary")
    # Both snapshots use the same reference date. This shifts all earlier recencies equally, so scores are unaffected.
    return (
        rfm_table(snapshots, keys=["now"])
        .groupBy("customer_id")
        .agg(
            coalesce(F.max(when(~is_current, segment)), lit("New")).alias(
                "from_segment"
            ),
            F.max(when(is_current, segment)).alias("to_segment"),
            F.sum(when(is_current, monetary).otherwise(-monetary)).alias("change"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customers"), F.sum("change").alias("monetary_change"))
    )


def materialize_purchases(facts: DataFrame) -> DataFrame:
    """Checkpoint the columns needed by customer analyses to avoid recomputing them."""
    return checkpoint(
        with_revenue(facts).select(
            "customer_id", "order_id", "date", "item_rows", "revenue"
        )
    )
