"""Jobs for customer RFM scoring, segmentation and cohort analysis.

Jobs that use shop-wide scores raise ``ValueError`` on duplicate quartile edges; run ``rfm_quartile_edges``
to find the duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from salescast.functions.money import cast_totals_to_double
from salescast.operators import cohorts, rfm, segments
from salescast.operators.segments import MIGRATION_DAYS
from salescast.plans.inputs import read_order_facts
from salescast.runtime import checkpoint
from salescast.sources.outputs import OutputFolder


def rfm_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's recency, frequency and monetary scores and segment, and report segment sizes."""
    output = OutputFolder(spark, output_dir)
    customers = output.write(
        "rfm_table", rfm.rfm_table(read_order_facts(spark, data_dir))
    )
    output.report(
        segment_sizes=segments.segment_summary(customers).select("segment", "customers")
    )
    return customers


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's unscored RFM measures, which do not require distinct quartile edges."""
    return cast_totals_to_double(
        rfm.compute_rfm_measures(read_order_facts(spark, data_dir))
    )


def rfm_quartile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartile edges for the recency and monetary scores, flagging duplicates."""
    return cast_totals_to_double(
        rfm.compute_score_edges(
            rfm.compute_rfm_measures(read_order_facts(spark, data_dir))
        )
    )


def frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's unique rank by order count and the resulting frequency score."""
    customers = rfm.aggregate_customer_totals(read_order_facts(spark, data_dir)).filter(
        "last_date IS NOT NULL"
    )
    return rfm.rank_by_frequency(customers.select("customer_id", "frequency"))


def rfm_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores within each customer state. Small states may have duplicate quartile edges."""
    scored = rfm.rfm_table(
        read_order_facts(spark, data_dir), ["customer_state"], allow_equal_edges=True
    )
    return cast_totals_to_double(scored)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and revenue per segment."""
    return cast_totals_to_double(
        segments.segment_summary(rfm.rfm_table(read_order_facts(spark, data_dir)))
    )


def segment_customer_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customers partitioned by segment and sorted by descending monetary value."""
    ranked = segments.rank_within_segments(
        rfm.rfm_table(read_order_facts(spark, data_dir))
    )
    sorted_customers = ranked.sortWithinPartitions("segment", "value_rank")
    return OutputFolder(spark, output_dir).write(
        "segment_customers", sorted_customers, partition_by=["segment"]
    )


def monetary_quartile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue across customer monetary quartiles."""
    return cast_totals_to_double(
        segments.monetary_quartile_revenue(
            rfm.rfm_table(read_order_facts(spark, data_dir))
        )
    )


def segment_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention curve for each segment."""
    return segments.segment_retention(read_order_facts(spark, data_dir))


def segment_migration(
    spark: SparkSession, data_dir: str, days: int = MIGRATION_DAYS
) -> DataFrame:
    """Summarize customer transitions between segments over the last ``days`` days."""
    return cast_totals_to_double(
        segments.segment_migration(read_order_facts(spark, data_dir), days)
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active months with the first purchase date, cohort and months since first purchase."""
    return cohorts.customer_months(read_order_facts(spark, data_dir))


def cohort_retention_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write active customers and retention by cohort and months since first purchase, in long and wide formats."""
    output = OutputFolder(spark, output_dir)
    matrix = output.write(
        "cohort_retention", cohorts.retention_matrix(customer_cohorts(spark, data_dir))
    )
    output.report(
        cohort_count_matrix=cohorts.pivot_cohorts(matrix, "active_customers"),
        cohort_retention_matrix=cohorts.pivot_cohorts(matrix, "retention_pct"),
    )
    return matrix


def cohort_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot retention percentages to one row per cohort and one column per month since first purchase."""
    return cohorts.pivot_cohorts(
        checkpoint(cohorts.cohort_retention(customer_cohorts(spark, data_dir))),
        "retention_pct",
    )


def monthly_customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers per month."""
    return cohorts.monthly_churn(customer_cohorts(spark, data_dir))
