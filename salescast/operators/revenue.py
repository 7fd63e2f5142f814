"""Revenue by month, weekday, hour and category. Rankings run on aggregates, never on raw fact rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayname, desc, max_by, row_number, weekday

from salescast.functions.columns import as_double
from salescast.functions.dates import month_start
from salescast.functions.money import in_millions, percent
from salescast.operators.facts import revenue_by
from salescast.operators.joins import join_group_summary
from salescast.runtime import checkpoint

TOP_CATEGORIES = 15
HOURS = range(24)


def monthly_revenue(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum revenue per calendar month with sales. ``is_peak`` flags the highest, with ties going to the earliest."""
    rank_window = Window.partitionBy(*keys).orderBy(desc("revenue"), "month_start")
    monthly_totals = revenue_by(facts, *keys, month_start=month_start("date")).drop(
        "item_rows"
    )
    return monthly_totals.withColumn("is_peak", row_number().over(rank_window) == 1)


def peak_months(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each group's highest-revenue month (the earliest on a tie), active month count and total revenue."""
    return (
        monthly_revenue(facts, keys)
        .groupBy(*keys)
        .agg(
            max_by("month_start", "is_peak").alias("peak_month"),
            F.max("revenue").alias("peak_revenue"),
            count("*").cast("int").alias("active_months"),
            F.sum("revenue").alias("total_revenue"),
        )
    )


def weekday_revenue(facts: DataFrame) -> DataFrame:
    """Sum revenue per day of the week; Monday is 0."""
    return (
        revenue_by(facts, **_weekday_columns())
        .drop("item_rows")
        .withColumn("revenue_millions", in_millions("revenue"))
    )


def weekday_hour_totals(facts: DataFrame) -> DataFrame:
    """Sum revenue for each weekday and hour of day with sales."""
    return revenue_by(facts, "hour", **_weekday_columns()).select(
        "dayofweek", "day_name", "hour", "revenue"
    )


def weekday_hour_matrix(facts: DataFrame) -> DataFrame:
    """Pivot revenue to one row per weekday with columns ``hour_0`` to ``hour_23``; hours without sales are null."""
    return (
        weekday_hour_totals(facts)
        .groupBy("dayofweek", "day_name")
        .pivot("hour", list(HOURS))
        .agg(F.max(as_double("revenue")))
        .withColumnsRenamed({str(hour): f"hour_{hour}" for hour in HOURS})
    )


def category_revenue(facts: DataFrame) -> DataFrame:
    """Sum revenue per non-null category, including undated sales."""
    return revenue_by(facts, "category_en").drop("item_rows")


def top_categories(totals: DataFrame, top: int = TOP_CATEGORIES) -> DataFrame:
    """Return the ``top`` categories by revenue, ranked from 1; ties are broken by name, ascending."""
    top_n = totals.orderBy(desc("revenue"), "category_en").limit(top)
    return top_n.select(
        "category_en",
        _revenue_rank(),
        "revenue",
        in_millions("revenue").alias("revenue_millions"),
    )


def monthly_top_categories(
    facts: DataFrame, keys: Sequence[str] = (), top: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the ``top`` categories per group and month, with their share of revenue across all categories."""
    group_keys = [*keys, "month_start"]
    totals = checkpoint(
        revenue_by(facts, *keys, "category_en", month_start=month_start("date"))
    )
    # With the rank as the only window function, Spark applies the top-N limit in each task before the shuffle.
    top_n = totals.select("*", _revenue_rank(*group_keys)).filter(
        col("revenue_rank") <= top
    )
    return join_group_summary(
        top_n,
        totals.groupBy(*group_keys).agg(F.sum("revenue").alias("whole")),
        group_keys,
    ).select(
        *group_keys,
        "category_en",
        "revenue_rank",
        "revenue",
        percent("revenue", "whole").alias("revenue_pct"),
    )


def _weekday_columns() -> dict[str, Column]:
    return {"dayofweek": weekday("date"), "day_name": dayname("date")}


def _revenue_rank(*keys: str) -> Column:
    rank_window = Window.partitionBy(*keys).orderBy(desc("revenue"), "category_en")
    return row_number().over(rank_window).alias("revenue_rank")
