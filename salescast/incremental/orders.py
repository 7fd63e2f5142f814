"""Merge loads and update feeds into the stored orders table, and maintain the daily series derived from it."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from salescast.incremental.loads import IncrementalLoad
from salescast.operators.facts import filter_tables_by_orders, order_facts, revenue_by
from salescast.operators.series import fill_missing_days
from salescast.operators.versions import get_changed_orders
from salescast.runtime import checkpoint
from salescast.sources.keyed_table import KeyedTable
from salescast.sources.schemas import ORDER_VERSION_COLUMNS, require_columns
from salescast.sources.tables import ShopTables


def upsert_orders(target: KeyedTable, load: IncrementalLoad) -> None:
    """Upsert a load of exported orders into the table, which is keyed by ``order_id``.

    The rows are appended to each order's previously exported rows, or replace them on a full refresh. Updates merged
    before the load arrived also apply to its rows.
    """
    exported_df = require_columns(load.rows, ORDER_VERSION_COLUMNS, "shop_orders")
    upsert_df = exported_df.select(*ORDER_VERSION_COLUMNS, lit("kept").alias("outcome"))
    if target.latest_version() >= 0:
        existing_df = checkpoint(target.read(keys_of=upsert_df))
        upsert_df = (
            upsert_df
            if load.whole
            else upsert_df.unionByName(existing_df.filter("outcome != 'inserted'"))
        )
        changed_df = get_changed_orders(
            upsert_df,
            existing_df.filter("outcome != 'kept'").withColumn("update_id", lit(0)),
        )
        upsert_df = upsert_df.join(changed_df, "order_id", "anti").unionByName(
            changed_df
        )
    target.upsert(load.version, upsert_df)


def merge_updates(target: KeyedTable, updates: DataFrame) -> None:
    """Merge a feed of order versions, writing only the changed orders. Replaying a feed changes no orders."""
    target.upsert(
        target.latest_version() + 1,
        get_changed_orders(target.read(keys_of=updates), updates),
    )


def initialize_series(
    series: KeyedTable, orders: KeyedTable, tables: ShopTables
) -> None:
    """Initialize the daily series, which is keyed by ``date``, from the first version of the orders table."""
    facts = order_facts(replace(tables, shop_orders=orders.read(version=0)))
    series.upsert(0, fill_missing_days(revenue_by(facts, "date")))


def restate_series(series: KeyedTable, orders: KeyedTable, tables: ShopTables) -> None:
    """Sync the series with the orders table by retracting the old values of changed orders and adding the new ones.

    Series version n corresponds to orders version n, so each change is applied exactly once.
    The other five tables must be those from which the series was built.
    """
    for version in range(series.latest_version() + 1, orders.latest_version() + 1):
        additions = orders.written_by(version)
        retractions = orders.read(version - 1, keys_of=additions)
        changes = checkpoint(
            additions.withColumn("sign", lit(1)).unionByName(
                retractions.withColumn("sign", lit(-1))
            )
        )
        facts = order_facts(filter_tables_by_orders(tables, changes))
        signed_facts = facts.withColumn("item_rows", col("sign") * col("item_rows"))
        before_df = series.read()
        totals = revenue_by(
            before_df.unionByName(revenue_by(signed_facts, "date")), "date"
        )
        after_df = checkpoint(fill_missing_days(totals.filter("item_rows > 0")))
        series.upsert(
            version,
            after_df.join(before_df, after_df.columns, "anti"),
            removed=before_df.join(after_df, "date", "anti"),
        )


def compare_series(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return both revenues and the change for each date in either series; the change treats a missing date as 0."""
    revenue_before = before_df.select("date", col("revenue").alias("revenue_before"))
    revenue_after = after_df.select("date", col("revenue").alias("revenue_after"))
    change = zeroifnull("revenue_after") - zeroifnull("revenue_before")
    return revenue_before.join(revenue_after, "date", "full").withColumn(
        "revenue_change", change
    )
