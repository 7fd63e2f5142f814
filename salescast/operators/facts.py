"""Sales fact tables: delivered orders joined with their items, products, payments and customers.

Inputs are not deduplicated, so duplicate rows and keys fan out in the joins, and null keys never match. Each item
row holds its order's full payment total: a two-item order with a payment of 100 adds 200 to revenue. The operators
in ``order_grain`` count each payment once.

Facts are available at two grains with the same revenue. ``item_facts`` has one row per item. ``order_facts``
aggregates an order's items into the weight ``item_rows``, which is cheaper when product columns are not needed.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
)

from salescast.functions.columns import as_column
from salescast.functions.dates import elapsed_days, time_parts
from salescast.functions.money import AMOUNT_TYPE, TOTAL_TYPE, sum_amount
from salescast.operators.joins import (
    fits_broadcast,
    apply_bloom_filter,
    allow_skew_split,
)
from salescast.sources.tables import ShopTables

DELIVERED = "delivered"

ITEM_COLUMNS = (
    "product_id",
    "price",
    "freight_value",
    "product_category_name",
    "category_en",
)
CUSTOMER_COLUMNS = ("customer_state", "customer_city")

# Skip the Bloom filter when a batch exceeds this fraction of its table, since nearly all related rows would pass.
MAX_KEY_COVERAGE = 0.9


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Return the orders whose status is exactly ``delivered``."""
    return orders.filter(col("order_status") == DELIVERED)


def sum_payments() -> Column:
    """Return an aggregate expression for the exact sum of ``payment_value``, or 0 if all amounts are null."""
    return coalesce(F.sum(col("payment_value").cast(AMOUNT_TYPE)), lit(0)).alias(
        "payment_value"
    )


def aggregate_order_payments(payments: DataFrame) -> DataFrame:
    """Return the payment count and total for each order."""
    return payments.groupBy("order_id").agg(
        count("*").alias("payment_rows"), sum_payments()
    )


def translate_categories(df: DataFrame, translation: DataFrame) -> DataFrame:
    """Add ``category_en``: the English category name, falling back to the untranslated name."""
    lookup = translation.select(
        "product_category_name",
        col("product_category_name_english").alias("category_en"),
    )
    joined = df.join(lookup, "product_category_name", "left")
    return joined.withColumn(
        "category_en", coalesce("category_en", "product_category_name")
    )


def add_purchase_times(orders: DataFrame) -> DataFrame:
    """Add the calendar parts of the purchase timestamp and the delivery time in whole days."""
    purchased_at = col("order_purchase_timestamp")
    delivery_days = elapsed_days(purchased_at, "order_delivered_customer_date")
    return orders.withColumns(
        {**time_parts(purchased_at), "delivery_days": delivery_days}
    )


def item_facts(tables: ShopTables) -> DataFrame:
    """Build one fact row per item of a delivered order with a matching payment, product and customer.

    Orders and items are enriched separately, then joined to each other and to payments in one shuffle on ``order_id``.
    The wide joined rows are reshuffled only if Spark splits a skewed order key, which ``JOIN_CONFIG`` allows.
    """
    totals = allow_skew_split(
        aggregate_order_payments(tables.order_payments), "order_id"
    )
    orders = _join_customers(delivered_orders(tables.shop_orders), tables)
    joined = (
        _join_items_with_products(tables)
        .join(orders, "order_id")
        .join(totals, "order_id")
    )
    order_columns = map(as_column, tables.shop_orders.columns)
    return add_purchase_times(
        joined.select(*order_columns, *ITEM_COLUMNS, "payment_value", *CUSTOMER_COLUMNS)
    )


def order_facts(tables: ShopTables) -> DataFrame:
    """Build order-grain facts without item columns; ``item_rows`` is the number of item facts each row represents.

    A single aggregation reduces items and payments to one row per order before the join with orders.
    """
    items = _join_items_with_products(tables)
    payments = tables.order_payments.select(
        "order_id", lit(False).alias("is_item"), "payment_value"
    )
    totals = (
        items.select("order_id", lit(True).alias("is_item"))
        .unionByName(payments, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            count_if("is_item").alias("item_rows"),
            bool_and("is_item").alias("unpaid"),
            sum_payments(),
        )
        .filter("item_rows > 0 AND NOT unpaid")
        .drop("unpaid")
    )
    orders = _join_customers(delivered_orders(tables.shop_orders), tables)
    return add_purchase_times(
        orders.join(allow_skew_split(totals, "order_id"), "order_id")
    )


def with_revenue(facts: DataFrame) -> DataFrame:
    """Ensure that facts of either grain, including stored facts, have ``item_rows`` and exact ``revenue`` columns.

    Aggregates that already have both are returned unchanged, so reports can roll up a finer-grained summary.
    """
    if "revenue" in facts.columns:
        return facts
    payment = col("payment_value").cast(TOTAL_TYPE)
    if "item_rows" in facts.columns:
        return facts.withColumn("revenue", payment * col("item_rows"))
    return facts.withColumns({"revenue": payment, "item_rows": lit(1).cast("bigint")})


def revenue_by(facts: DataFrame, *keys: str, **derived_keys: Column) -> DataFrame:
    """Sum exact ``revenue`` and ``item_rows`` per group. Keyword arguments add grouping keys from expressions."""
    group_keys = [*keys, *derived_keys]
    return (
        filter_not_null(with_revenue(facts).withColumns(derived_keys), *group_keys)
        .groupBy(*group_keys)
        .agg(
            sum_amount("revenue").alias("revenue"),
            F.sum("item_rows").alias("item_rows"),
        )
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike with ``dropna``, each predicate can be pushed down to its scan."""
    for name in columns:
        df = df.filter(isnotnull(name))
    return df


def filter_tables_by_orders(tables: ShopTables, orders: DataFrame) -> ShopTables:
    """Return the source tables filtered for building only the facts of ``orders``."""
    join_keys = {
        "order_items": "order_id",
        "order_payments": "order_id",
        "shop_customers": "customer_id",
    }
    return _filter_tables_to_batch(tables, "shop_orders", orders, join_keys)


def filter_tables_by_items(tables: ShopTables, items: DataFrame) -> ShopTables:
    """Return the source tables filtered for building only the facts of ``items``."""
    join_keys = {
        "shop_orders": "order_id",
        "order_payments": "order_id",
        "products": "product_id",
    }
    return _filter_tables_to_batch(tables, "order_items", items, join_keys)


def _filter_tables_to_batch(
    tables: ShopTables, batch_table: str, batch: DataFrame, join_keys: Mapping[str, str]
) -> ShopTables:
    """Replace the table named ``batch_table`` with ``batch``, and filter related tables to its keys during the scan.

    Each batch then shuffles only its own subset of the related tables instead of reshuffling them in full.
    """
    batch_keys = batch.select(*dict.fromkeys(join_keys.values()))
    filtered = {}
    if fits_broadcast(batch_keys):
        for name, key in join_keys.items():
            filtered[name] = getattr(tables, name).join(
                broadcast(batch_keys.select(key)), key, "semi"
            )
    elif (key_count := batch_keys.count()) <= MAX_KEY_COVERAGE * getattr(
        tables, batch_table
    ).count():
        for name, key in join_keys.items():
            filtered[name] = apply_bloom_filter(
                getattr(tables, name), batch_keys, key, key_count
            )
    return replace(tables, **filtered, **{batch_table: batch})


def _join_items_with_products(tables: ShopTables) -> DataFrame:
    items = tables.order_items.select(
        "order_id", "product_id", "price", "freight_value"
    )
    products = tables.products.select("product_id", "product_category_name")
    return items.join(
        translate_categories(products, tables.category_translation), "product_id"
    )


def _join_customers(orders: DataFrame, tables: ShopTables) -> DataFrame:
    return orders.join(
        tables.shop_customers.select("customer_id", *CUSTOMER_COLUMNS), "customer_id"
    )
