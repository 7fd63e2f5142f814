"""Jobs that build the fact table and daily series and audit their source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from salescast.functions.money import cast_totals_to_double
from salescast.operators import audits, facts, profiling, series
from salescast.plans.inputs import (
    load_shop_tables,
    read_item_facts,
    read_order_facts,
    read_series,
)
from salescast.sources.outputs import OutputFolder
from salescast.sources.schemas import SHOP_COLUMNS
from salescast.sources.tables import ShopTables, read_table


def master_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table, one row per delivered order item, and report its size and missing values."""
    return write_master(
        OutputFolder(spark, output_dir), load_shop_tables(spark, data_dir)
    )


def master_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's size, date range and exact distinct counts of orders, customers and categories."""
    return profiling.summarize_facts(read_item_facts(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each fact table column."""
    return profiling.count_missing_values(read_item_facts(spark, data_dir))


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders with their purchase date parts and delivery time in days."""
    orders = read_table(spark, data_dir, "shop_orders", SHOP_COLUMNS["shop_orders"])
    return facts.add_purchase_times(facts.delivered_orders(orders))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its reporting category."""
    products, translation = (
        read_table(spark, data_dir, name, SHOP_COLUMNS[name])
        for name in ("products", "category_translation")
    )
    return facts.translate_categories(products, translation).select(
        *SHOP_COLUMNS["products"], "category_en"
    )


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total payments per order, net of refunds and regardless of order status."""
    payments = read_table(
        spark, data_dir, "order_payments", SHOP_COLUMNS["order_payments"]
    )
    return cast_totals_to_double(facts.aggregate_order_payments(payments))


def daily_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily revenue from the first sale to the last, zero-filling days without sales."""
    return write_daily_series(
        OutputFolder(spark, output_dir), read_order_facts(spark, data_dir)
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily series' length, mean, maximum and number of zero-revenue days."""
    return series.summarize_series(read_series(spark, data_dir))


def product_daily_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily revenue and item counts for each product, from its first sale to its last."""
    totals = facts.revenue_by(read_item_facts(spark, data_dir), "product_id", "date")
    filled = series.fill_missing_days(totals, ["product_id"])
    return OutputFolder(spark, output_dir).write("product_daily_series", filled)


def dropped_orders_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order rows excluded from the fact table with their drop reason, and report counts per reason."""
    output = OutputFolder(spark, output_dir)
    dropped = output.write(
        "dropped_orders", audits.find_dropped_orders(load_shop_tables(spark, data_dir))
    )
    output.report(
        drop_reasons=dropped.groupBy("reason").agg(count("*").alias("order_rows"))
    )
    return dropped


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each fact table join for unmatched keys that drop rows and duplicate keys that cause fan-out."""
    return audits.audit_join_keys(load_shop_tables(spark, data_dir))


def write_master(output: OutputFolder, tables: ShopTables) -> DataFrame:
    """Write the item fact table, then report an overview and the missing values of the written data."""
    master = output.write("master_table", facts.item_facts(tables))
    output.report(
        master_overview=profiling.summarize_facts(master),
        missing_values=profiling.count_missing_values(master),
    )
    return master


def write_daily_series(output: OutputFolder, sales: DataFrame) -> DataFrame:
    """Write the shop-wide daily series and its summary."""
    daily = output.write("daily_series", series.daily_series(sales))
    output.report(daily_summary=series.summarize_series(daily))
    return daily
