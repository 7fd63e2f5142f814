"""Jobs that incrementally update stored tables with late-arriving or changed data.

Each job is idempotent: rerunning it with the same ``output_dir`` resumes an interrupted run and skips completed work.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from salescast.functions.money import cast_totals_to_double
from salescast.incremental import features, orders
from salescast.incremental.backfill import (
    MONTHS_PER_STEP,
    MonthlyMaster,
    summarize_months,
)
from salescast.incremental.loads import get_next_load
from salescast.operators.facts import filter_tables_by_orders, item_facts
from salescast.plans.inputs import load_shop_tables
from salescast.sources.keyed_table import KeyedTable
from salescast.sources.outputs import OutputFolder
from salescast.sources.schemas import ORDER_UPDATE_COLUMNS, TIMESTAMP, require_columns
from salescast.sources.tables import read_table


def upsert_order_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a feed with late, duplicate and out-of-order updates into the orders table, and return the table."""
    return _merge_order_updates(OutputFolder(spark, output_dir), data_dir).read()


def restate_daily_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the stored daily series for orders later delivered, canceled or redated, and return the changes."""
    output = OutputFolder(spark, output_dir)
    tables = load_shop_tables(spark, data_dir)
    series_table = output.keyed_table("daily_series", "date", buckets=1)
    orders_table = _merge_order_updates(output, data_dir)
    orders.initialize_series(series_table, orders_table, tables)
    orders.restate_series(series_table, orders_table, tables)
    return cast_totals_to_double(
        orders.compare_series(series_table.read(version=0), series_table.read())
    )


def refresh_category_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load_from: str = "2018-10-01",
) -> DataFrame:
    """Refresh the stored per-category lag and rolling features with new and late-arriving orders.

    The first run builds features from orders exported before ``second_load_from``, then applies the remaining orders.
    Subsequent runs process newly arrived files, regardless of their order dates.
    """
    tables = load_shop_tables(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    features_table = output.keyed_table("category_features", "category_en", "date")
    load = get_next_load(features_table, data_dir, "shop_orders", first_version=1)
    if load and features_table.latest_version() < 0:
        require_columns(load.rows, ["exported_at"], "shop_orders")
        is_before_cutoff = coalesce(
            col("exported_at") < lit(second_load_from).cast(TIMESTAMP), lit(False)
        )
        for version, condition in enumerate([is_before_cutoff, ~is_before_cutoff]):
            features.apply_load(
                features_table,
                version,
                item_facts(
                    filter_tables_by_orders(tables, load.rows.filter(condition))
                ),
            )
    elif load:
        features.apply_load(
            features_table,
            load.version,
            item_facts(filter_tables_by_orders(tables, load.rows)),
            load.whole,
        )
    return features.read_features(features_table)


def master_monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: Sequence[str] = (),
    months_per_step: int = MONTHS_PER_STEP,
) -> DataFrame:
    """Backfill the fact table's missing and open months, or those in ``redo``, and summarise every stored month."""
    master = MonthlyMaster(
        load_shop_tables(spark, data_dir),
        OutputFolder(spark, output_dir).path_of("master_by_month"),
    )
    master.backfill(redo, months_per_step)
    return cast_totals_to_double(summarize_months(master.read()))


def _merge_order_updates(output: OutputFolder, data_dir: str) -> KeyedTable:
    orders_table = output.keyed_table("orders", "order_id")
    if load := get_next_load(orders_table, data_dir, "shop_orders"):
        orders.upsert_orders(orders_table, load)
    orders.merge_updates(
        orders_table,
        read_table(output.spark, data_dir, "order_updates", ORDER_UPDATE_COLUMNS),
    )
    return orders_table
