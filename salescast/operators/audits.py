"""Data quality audits of the raw tables that find dropped rows and join fan-out in the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, isnull, lit, when

from salescast.operators.facts import DELIVERED
from salescast.operators.joins import literal_table, allow_skew_split, union_with_label
from salescast.sources.tables import ShopTables

# The joins that build the fact table, as (left table, right table, join key).
JOIN_RELATIONSHIPS = {
    "orders_items": ("shop_orders", "order_items", "order_id"),
    "orders_payments": ("shop_orders", "order_payments", "order_id"),
    "orders_customers": ("shop_orders", "shop_customers", "customer_id"),
    "items_products": ("order_items", "products", "product_id"),
    "products_translation": (
        "products",
        "category_translation",
        "product_category_name",
    ),
}


def find_dropped_orders(tables: ShopTables) -> DataFrame:
    """Return the order rows that produce no fact rows, each with the first applicable reason."""
    items = tables.order_items.join(
        _distinct_keys_with_flag(tables.products, "product_id", "has_product"),
        "product_id",
        "left",
    )
    payments = tables.order_payments.select("order_id", lit(True).alias("has_payment"))
    order_flags = (
        items.select("order_id", lit(True).alias("has_item"), "has_product")
        .unionByName(payments, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            *(
                bool_or(flag).alias(flag)
                for flag in ("has_item", "has_product", "has_payment")
            )
        )
    )
    reason = (
        when(~col("order_status").eqNullSafe(DELIVERED), "not_delivered")
        .when(isnull("has_item"), "no_items")
        .when(isnull("has_product"), "unknown_product")
        .when(isnull("has_payment"), "no_payment")
        .when(isnull("has_customer"), "unknown_customer")
    )
    return (
        tables.shop_orders.join(
            allow_skew_split(order_flags, "order_id"), "order_id", "left"
        )
        .join(
            _distinct_keys_with_flag(
                tables.shop_customers, "customer_id", "has_customer"
            ),
            "customer_id",
            "left",
        )
        .select("order_id", "customer_id", "order_status", reason.alias("reason"))
        .filter(isnotnull("reason"))
    )


def audit_join_keys(tables: ShopTables) -> DataFrame:
    """Count rows, unmatched rows and duplicate keys on both sides of each join, plus the matched row pairs.

    Multiplies per-key counts instead of running the join, so it is safe on tables whose join would explode.
    """

    def select_join_key(table_name: str, key: str, is_left: bool) -> DataFrame:
        return getattr(tables, table_name).select(
            col(key).cast("string").alias("key"), lit(is_left).alias("is_left")
        )

    keys_by_join = {
        join_name: select_join_key(left, key, True).unionByName(
            select_join_key(right, key, False)
        )
        for join_name, (left, right, key) in JOIN_RELATIONSHIPS.items()
    }
    left_count = col("lefts")
    right_count = col("rights")
    has_key = isnotnull("key")
    is_matched = has_key & (left_count > 0) & (right_count > 0)
    audit = (
        union_with_label("link", keys_by_join)
        .groupBy("link", "key")
        .agg(
            count_if("is_left").alias("lefts"),
            count_if(~col("is_left")).alias("rights"),
        )
        .groupBy("link")
        .agg(
            F.sum(left_count).alias("left_rows"),
            F.sum(right_count).alias("right_rows"),
            F.sum(when(~is_matched, left_count)).alias("left_unmatched"),
            F.sum(when(~is_matched, right_count)).alias("right_unmatched"),
            count_if(has_key & (left_count > 1)).alias("left_repeated_keys"),
            count_if(has_key & (right_count > 1)).alias("right_repeated_keys"),
            F.sum(when(is_matched, left_count * right_count)).alias("matched_pairs"),
        )
    )
    join_names = literal_table(
        audit.sparkSession, [[join_name] for join_name in JOIN_RELATIONSHIPS], ["link"]
    )
    return join_names.join(audit, "link", "left").fillna(0)


def _distinct_keys_with_flag(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    return allow_skew_split(df.select(key).distinct(), key).withColumn(
        flag_col, lit(True)
    )
