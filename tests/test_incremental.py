"""Tests that incremental table updates recover from interruptions and are idempotent."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salescast.incremental.backfill import MonthlyMaster
from salescast.operators.facts import item_facts
from salescast.plans import facts_sql, maintenance, maintenance_sql
from salescast.sources.keyed_table import KeyedTable
from salescast.sources.tables import read_shop_tables
from tests import shops
from tests.comparison import assert_same_table, to_sorted_rows, run_sql
from tests.faults import stopped_at


def list_data_files(directory):
    return set(directory.rglob("part-*"))


def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2, buckets=1)
    table.upsert(0, shops.make_df(spark, key=list("aabc"), value=[1, 2, 3, 4]))
    table.upsert(
        1,
        shops.make_df(spark, key=list("ad"), value=[5, 6]),
        removed=shops.make_df(spark, key=["b"]),
    )
    table.upsert(1, shops.make_df(spark, key=["a"], value=[99]))
    table.upsert(2, shops.make_df(spark, key=list("dd"), value=[7, 7]))
    table.upsert(3, shops.make_df(spark, key=list("bc"), value=[8, 9]))
    assert to_sorted_rows(table.read()) == [
        ("a", 5),
        ("b", 8),
        ("c", 9),
        ("d", 7),
        ("d", 7),
    ]
    assert to_sorted_rows(table.read(version=1)) == [("a", 5), ("c", 4), ("d", 6)]
    assert to_sorted_rows(
        table.read(2, keys_of=shops.make_df(spark, key=list("bddx")))
    ) == [("d", 7), ("d", 7)]
    assert not [
        path for path in table.read().inputFiles() if "changes/0000000000" in path
    ]


def test_small_batch_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], snapshot_every=2, buckets=8)
    table.upsert(0, spark.range(1000).selectExpr("id", "0 AS value"))
    for version in (1, 2):
        table.upsert(version, spark.range(7, 8).selectExpr("id", f"{version} AS value"))
    reopened_table = KeyedTable(spark, str(tmp_path), ["id"], buckets=5)
    matched_df = reopened_table.read(
        keys_of=spark.range(7, 8).selectExpr("int(id) AS id")
    )
    assert to_sorted_rows(matched_df) == [(7, 2)]
    assert (
        len(matched_df.inputFiles())
        == len(list_data_files(tmp_path / "snapshots"))
        == 1
    )
    assert to_sorted_rows(reopened_table.read()) == [
        (key, 2 * (key == 7)) for key in range(1000)
    ]


def test_retention_expires_old_versions_and_deletes_only_current_run_directories(
    spark, tmp_path
):
    for versions in ([0], range(1, 7)):
        table = KeyedTable(
            spark, str(tmp_path), ["key"], snapshot_every=2, buckets=1, keep_versions=1
        )
        for version in versions:
            table.upsert(
                version,
                shops.make_df(spark, key=["a", f"k{version}"], value=[version] * 2),
            )
    assert [Path(directory).parent.name for directory in table.expired_folders()] == [
        "0000000000"
    ]
    assert len(list_data_files(tmp_path / "changes")) == 3
    assert to_sorted_rows(table.read(version=5)) == [
        ("a", 5),
        *((f"k{version}", version) for version in range(6)),
    ]
    with pytest.raises(ValueError, match="has expired"):
        table.read(version=4)


def test_merge_includes_orders_exported_since_previous_run(spark, messy_shop, tmp_path):
    dataset = shops.make_messy_dataset()
    data_dir = shops.write_shop(
        tmp_path / "shop", dataset | {"shop_orders": dataset["shop_orders"][::2]}
    )
    maintenance.upsert_order_updates(spark, data_dir, tmp_path)
    shops.add_parquet_file(data_dir, "shop_orders", dataset["shop_orders"][1::2])
    merged_df = maintenance.upsert_order_updates(spark, data_dir, tmp_path)
    assert_same_table(merged_df, run_sql(messy_shop, maintenance_sql.MERGED_ORDERS))


def test_interrupted_merge_preserves_table_and_completes_on_rerun(
    spark, messy_shop, tmp_path, as_if_large
):
    with stopped_at("salescast.sources.keyed_table.mark", call=2):
        maintenance.upsert_order_updates(spark, messy_shop, tmp_path)
    orders_table = KeyedTable(spark, f"{tmp_path}/orders", ["order_id"])
    assert_same_table(
        orders_table.read().drop("outcome"), run_sql(messy_shop, "FROM shop_orders")
    )
    for _ in range(2):
        merged_df = maintenance.upsert_order_updates(spark, messy_shop, tmp_path)
        assert_same_table(merged_df, run_sql(messy_shop, maintenance_sql.MERGED_ORDERS))
    assert orders_table.written_by(orders_table.latest_version()).isEmpty()


def test_restatement_adds_moves_and_removes_days_exactly_once(spark, tmp_path):
    updates = [
        (
            1,
            *shops.make_order(
                "o1", "c1", "2017-11-23 23:00", status="canceled", exported="2018-02-01"
            ),
        ),
        (2, *shops.make_order("o3", "c3", "2017-11-28 09:00", exported="2018-02-01")),
        (
            3,
            *shops.make_order(
                "o2", "c2", "2017-11-24 10:00", status="shipped", exported="2017-12-01"
            ),
        ),
    ]
    data_dir = shops.write_shop(
        tmp_path / "shop", {**shops.make_small_dataset(), "order_updates": updates}
    )
    maintenance.restate_daily_series(spark, data_dir, tmp_path)
    shops.add_parquet_file(
        data_dir,
        "order_updates",
        [(4, *shops.make_order("o4", "c1", "2017-11-25 12:00", exported="2018-03-01"))],
    )
    assert to_sorted_rows(
        maintenance.restate_daily_series(spark, data_dir, tmp_path)
    ) == [
        (date(2017, 11, 23), 200, None, -200),
        (date(2017, 11, 24), 50, 50, 0),
        (date(2017, 11, 25), 0, 10, 10),
        (date(2017, 11, 26), 0, 0, 0),
        (date(2017, 11, 27), 30, 0, -30),
        (date(2017, 11, 28), None, 30, 30),
    ]


def test_interrupted_or_repeated_load_is_idempotent(spark, messy_shop, tmp_path):
    with stopped_at("salescast.sources.keyed_table.mark", call=2):
        maintenance.refresh_category_features(spark, messy_shop, tmp_path)
    maintenance.refresh_category_features(spark, messy_shop, tmp_path)
    files_before_rerun = list_data_files(tmp_path)
    refreshed_df = maintenance.refresh_category_features(spark, messy_shop, tmp_path)
    assert_same_table(
        refreshed_df, run_sql(messy_shop, maintenance_sql.REFRESHED_CATEGORY_FEATURES)
    )
    assert list_data_files(tmp_path) == files_before_rerun


def test_incremental_refresh_includes_newly_exported_orders(
    spark, messy_shop, tmp_path
):
    dataset = shops.make_messy_dataset()
    initial_orders = [
        order for order in dataset["shop_orders"] if order[-1] < datetime(2018, 10, 1)
    ]
    data_dir = shops.write_shop(
        tmp_path / "shop", dataset | {"shop_orders": initial_orders}
    )
    maintenance.refresh_category_features(
        spark, data_dir, tmp_path, second_load_from="2018-03-01"
    )
    shops.add_parquet_file(
        data_dir,
        "shop_orders",
        [order for order in dataset["shop_orders"] if order not in initial_orders],
    )
    refreshed_df = maintenance.refresh_category_features(spark, data_dir, tmp_path)
    assert_same_table(
        refreshed_df, run_sql(messy_shop, maintenance_sql.REFRESHED_CATEGORY_FEATURES)
    )


def test_refresh_matches_full_rebuild_after_late_and_rewritten_files(spark, tmp_path):
    dataset = shops.make_small_dataset()
    data_dir = shops.write_shop(
        tmp_path / "shop", dataset | {"shop_orders": dataset["shop_orders"][2:]}
    )

    def assert_refresh_matches_rebuild():
        refreshed_df = maintenance.refresh_category_features(
            spark, data_dir, tmp_path
        ).drop("outcome")
        assert_same_table(
            refreshed_df,
            run_sql(data_dir, maintenance_sql.REFRESHED_CATEGORY_FEATURES).drop_columns(
                "outcome"
            ),
        )

    assert_refresh_matches_rebuild()
    shops.add_parquet_file(data_dir, "shop_orders", dataset["shop_orders"][:1])
    shops.add_parquet_file(
        data_dir,
        "shop_orders",
        [shops.make_order("o4", "c1", "2017-11-25 12:00", exported="2017-11-26")],
    )
    assert_refresh_matches_rebuild()
    pq.write_table(
        shops.to_arrow_table([], shops.TABLES["shop_orders"]),
        f"{data_dir}/shop_orders.parquet/part-1.parquet",
    )
    assert_refresh_matches_rebuild()


def test_latest_month_stays_incomplete_until_later_month_has_orders(
    spark, tmp_path, capsys
):
    data_dir = shops.write_shop(tmp_path / "shop", shops.make_small_dataset())
    maintenance.master_monthly_backfill(spark, data_dir, tmp_path)
    new_orders = [
        shops.make_order("o4", "c1", "2017-11-30 23:59:59"),
        shops.make_order("o3", "c3", "2017-12-01 00:00"),
    ]
    shops.add_parquet_file(data_dir, "shop_orders", new_orders)
    months_df = maintenance.master_monthly_backfill(spark, data_dir, tmp_path)
    assert to_sorted_rows(months_df) == [("2017-11", 5, 4, 290), ("2017-12", 1, 1, 30)]

    master = MonthlyMaster(
        read_shop_tables(spark, data_dir), f"{tmp_path}/master_by_month.parquet"
    )
    assert master.complete_months() == ["2017-11"]
    master.orders_of(["2017-11", "undated"]).explain("formatted")
    pushed_filters = (
        capsys.readouterr().out.partition("PushedFilters")[2].splitlines()[0]
    )
    assert all(
        f"{predicate}(order_purchase_timestamp" in pushed_filters
        for predicate in ("GreaterThanOrEqual", "LessThan", "IsNull")
    )


def test_backfill_resumes_and_reprocesses_individual_months(
    spark, messy_shop, tmp_path
):
    master = MonthlyMaster(read_shop_tables(spark, messy_shop), str(tmp_path))
    with stopped_at("salescast.incremental.backfill.mark", call=5):
        master.backfill(months_per_step=4)
    assert to_sorted_rows(master.read().select("month_label").distinct()) == [
        ("2017-07",),
        ("2017-08",),
    ]
    july_files = list_data_files(tmp_path / "month_label=2017-07")

    master.backfill(months_per_step=20)
    files_after_resume = list_data_files(tmp_path)
    assert july_files <= files_after_resume

    master.backfill(redo=["2018-02"])
    assert {
        path.parent.name for path in files_after_resume ^ list_data_files(tmp_path)
    } == {"month_label=2018-02"}
    assert_same_table(
        master.read().drop("month_label"), run_sql(messy_shop, facts_sql.MASTER_TABLE)
    )


def test_backfill_prefilters_join_inputs_when_batch_is_too_large_to_broadcast(
    spark, messy_shop, tmp_path, as_if_large, monkeypatch
):
    tables = read_shop_tables(spark, messy_shop)
    batches = []

    def spy_item_facts(batch):
        batches.append(batch)
        return item_facts(batch)

    monkeypatch.setattr("salescast.incremental.backfill.item_facts", spy_item_facts)
    master = MonthlyMaster(tables, str(tmp_path))
    master.backfill(months_per_step=6)
    assert len(batches) == 3
    assert (
        sum(batch.order_items.count() for batch in batches)
        <= tables.order_items.count()
    )
    assert (
        sum(batch.order_payments.count() for batch in batches)
        <= tables.order_payments.count()
    )
    assert (
        max(batch.shop_customers.count() for batch in batches)
        < 0.6 * tables.shop_customers.count()
    )
    assert_same_table(
        master.read().drop("month_label"), run_sql(messy_shop, facts_sql.MASTER_TABLE)
    )


def test_reprocessing_month_without_source_rows_clears_partition(
    spark, small_shop, empty_shop, tmp_path
):
    assert to_sorted_rows(
        maintenance.master_monthly_backfill(spark, small_shop, tmp_path)
    ) == [("2017-11", 4, 3, 280)]
    assert maintenance.master_monthly_backfill(
        spark, empty_shop, tmp_path, redo=["2017-11"]
    ).isEmpty()
