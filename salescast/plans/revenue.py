"""Jobs that report revenue by time period and category, and the distribution of payment values."""

from pyspark.sql import DataFrame, SparkSession

from salescast.functions.money import cast_totals_to_double
from salescast.operators import distributions, order_grain, revenue
from salescast.operators.distributions import PAYMENT_BINS, payment_counts
from salescast.operators.revenue import TOP_CATEGORIES
from salescast.plans.inputs import read_item_facts, read_order_facts
from salescast.sources.outputs import OutputFolder


def payment_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the fact table's payment values."""
    return cast_totals_to_double(
        distributions.describe(payment_counts(read_order_facts(spark, data_dir)))
    )


def payment_histogram(
    spark: SparkSession, data_dir: str, bins: int = PAYMENT_BINS
) -> DataFrame:
    """Compute an equal-width histogram of the fact table's payment values."""
    return distributions.histogram(
        payment_counts(read_order_facts(spark, data_dir)), bins
    )


def payment_log_histogram(
    spark: SparkSession, data_dir: str, bins: int = PAYMENT_BINS
) -> DataFrame:
    """Compute an equal-width histogram of payments on a ``ln(1 + value)`` scale to account for their long tail."""
    return distributions.histogram(
        distributions.to_log_scale(payment_counts(read_order_facts(spark, data_dir))),
        bins,
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by calendar month and flag the peak month."""
    return cast_totals_to_double(
        revenue.monthly_revenue(read_order_facts(spark, data_dir))
    )


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day of the week, including day names and totals in millions."""
    return cast_totals_to_double(
        revenue.weekday_revenue(read_order_facts(spark, data_dir))
    )


def weekday_hour_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue into one row per weekday and one column per purchase hour."""
    return revenue.weekday_hour_matrix(read_order_facts(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by category."""
    return cast_totals_to_double(
        revenue.category_revenue(read_item_facts(spark, data_dir))
    )


def top_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = TOP_CATEGORIES,
) -> DataFrame:
    """Write revenue totals for all categories and return the ``top`` categories by revenue."""
    totals = OutputFolder(spark, output_dir).write(
        "category_revenue", category_revenue(spark, data_dir)
    )
    return revenue.top_categories(totals, top)


def state_month_top_categories(
    spark: SparkSession, data_dir: str, top: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top categories by revenue for each customer state and month, with their revenue share."""
    return cast_totals_to_double(
        revenue.monthly_top_categories(
            read_item_facts(spark, data_dir), ["customer_state"], top
        )
    )


def product_peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's highest-revenue month for inventory planning."""
    return cast_totals_to_double(
        revenue.peak_months(read_item_facts(spark, data_dir), ["product_id"])
    )


def delivery_days_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery time statistics per customer state, including exact quartiles."""
    return distributions.describe_delivery_days(
        read_order_facts(spark, data_dir), ["customer_state"]
    )


def daily_series_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue at order grain, counting each payment once, alongside the item-grain total."""
    return cast_totals_to_double(
        order_grain.daily_order_revenue(read_order_facts(spark, data_dir))
    )


def category_revenue_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category revenue by allocating each payment across its order's items, alongside the item-grain total."""
    return cast_totals_to_double(
        order_grain.allocate_category_revenue(read_item_facts(spark, data_dir))
    )
