"""Data profiling: table size, coverage and completeness."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from salescast.functions.columns import as_column
from salescast.operators.joins import literal_table, union_with_label


def summarize_facts(item_facts: DataFrame) -> DataFrame:
    """Summarize item facts in one row: size, date range and distinct order, customer and category counts."""
    return item_facts.agg(
        count("*").alias("row_count"),
        lit(len(item_facts.columns)).alias("column_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count_distinct("order_id").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        count_distinct("category_en").alias("category_count"),
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's null count and null percentage, rounded half to even to two decimal places."""
    non_null_counts = map_from_arrays(
        lit(df.columns), array(*(count(as_column(name)) for name in df.columns))
    )
    null_count = col("row_count") - col("filled")
    null_ratio = try_divide(
        null_count.cast("decimal(19,0)"), col("row_count").cast("decimal(19,0)")
    )
    return (
        df.agg(count("*").alias("row_count"), non_null_counts.alias("per_column"))
        .select("row_count", explode("per_column").alias("column_name", "filled"))
        .select(
            "column_name",
            null_count.alias("null_count"),
            (bround(null_ratio, 4) * 100).cast("double").alias("missing_pct"),
            (null_count > 0).alias("has_missing"),
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts for every column of every table, including empty tables."""

    def unpivot_as_strings(df: DataFrame) -> DataFrame:
        string_df = df.select(*(as_column(name).cast("string") for name in df.columns))
        return string_df.unpivot([], None, "column_name", "value")

    keys = ["table_name", "column_name"]
    profile = (
        union_with_label(
            "table_name", {name: unpivot_as_strings(df) for name, df in tables.items()}
        )
        .groupBy(*keys, "value")
        .agg(count("*").alias("weight"))
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("row_count"),
            F.sum(when(isnull("value"), col("weight"))).alias("null_count"),
            count("value").alias("distinct_count"),
        )
    )
    table_columns = [
        (table, name) for table, df in tables.items() for name in df.columns
    ]
    return (
        literal_table(profile.sparkSession, table_columns, keys)
        .join(profile, keys, "left")
        .fillna(0)
    )
