"""Order-grain revenue, which counts each payment once, reported alongside the overstated item-grain revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from salescast.functions.columns import as_double
from salescast.functions.money import TOTAL_TYPE
from salescast.operators.facts import filter_not_null, with_revenue
from salescast.operators.series import fill_missing_days


def daily_order_revenue(facts: DataFrame) -> DataFrame:
    """Return a gap-filled daily revenue series that counts each order once, on its earliest date."""
    totals = (
        _aggregate_order_parts(filter_not_null(facts, "date"), "date")
        .withColumn(
            "is_first",
            col("date") == F.min("date").over(Window.partitionBy("order_id")),
        )
        .groupBy("date")
        .agg(
            count_if("is_first").alias("order_count"),
            F.sum(when(col("is_first"), col("payment_value")).otherwise(0)).alias(
                "revenue"
            ),
            F.sum("item_revenue").alias("item_revenue"),
        )
    )
    return fill_missing_days(totals)


def allocate_category_revenue(facts: DataFrame) -> DataFrame:
    """Compute revenue per category, allocating each order's payment equally across its items.

    Items without a category receive an allocation but are excluded from the output.
    """
    allocation = (
        as_double("payment_value")
        * col("item_rows")
        / F.sum("item_rows").over(Window.partitionBy("order_id"))
    )
    return (
        filter_not_null(
            _aggregate_order_parts(facts, "category_en").withColumn(
                "share", allocation
            ),
            "category_en",
        )
        .groupBy("category_en")
        .agg(
            count("*").alias("order_count"),
            F.sum("share").alias("revenue"),
            F.sum("item_revenue").alias("item_revenue"),
        )
    )


def _aggregate_order_parts(facts: DataFrame, group_key: str) -> DataFrame:
    """Aggregate to one row per order and ``group_key``, keeping per-order windows small regardless of item count."""
    return (
        with_revenue(facts)
        .groupBy("order_id", group_key)
        .agg(
            F.max("payment_value").cast(TOTAL_TYPE).alias("payment_value"),
            F.sum("item_rows").alias("item_rows"),
            F.sum("revenue").alias("item_revenue"),
        )
    )
