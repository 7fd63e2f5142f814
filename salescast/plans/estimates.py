"""Approximate aggregation jobs for dashboards on very large datasets, trading bounded error for less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from salescast.functions.money import cast_totals_to_double
from salescast.operators import cohorts, rfm, sketches
from salescast.plans.inputs import read_item_facts, read_order_facts
from salescast.sources.outputs import OutputFolder


def approx_monthly_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct orders, customers and products per month and overall.

    Use ``merge_sketches`` on the sketch table to query any other range of months without rescanning the facts.
    """
    monthly_sketches = sketches.monthly_sketches(read_item_facts(spark, data_dir))
    return sketches.estimate_monthly_distinct_counts(
        OutputFolder(spark, output_dir).write("monthly_sketches", monthly_sketches)
    )


def approx_payment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment value quartiles per category, with a rank error of at most 0.1%."""
    return sketches.estimate_quartiles(
        read_item_facts(spark, data_dir), "payment_value", ["category_en"]
    )


def approx_rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment customers using approximate quartiles; the RFM measures remain exact."""
    measures = rfm.compute_rfm_measures(read_order_facts(spark, data_dir))
    return cast_totals_to_double(sketches.score_customers_approximately(measures))


def approx_state_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention per customer state.

    Cohort assignment already produces one row per customer and month. Counting those rows is cheaper than
    building sketches, so ``active_estimate`` is exact.
    """
    keys = ["customer_state"]
    retention = cohorts.cohort_retention(
        cohorts.customer_months(read_order_facts(spark, data_dir), keys), keys
    )
    return retention.drop("cohort_size").withColumnRenamed(
        "active_customers", "active_estimate"
    )
