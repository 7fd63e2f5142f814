"""Point-in-time correctness tests with hand-computed results: features use only data exported before their date."""

from datetime import date

from salescast.operators.point_in_time import build_order_history
from salescast.plans.features import point_in_time_training_set
from salescast.sources.tables import read_table
from tests import shops
from tests.comparison import to_sorted_rows


def version(order_id, status, exported, purchased="01"):
    return shops.make_order(
        order_id, "c1", f"2018-03-{purchased}", status, exported=f"2018-03-{exported}"
    )


def test_order_version_is_valid_from_day_after_export_until_superseded(
    spark, tmp_path, as_if_large
):
    orders = [
        *[version("twice", "shipped", "02 09:00")] * 2,
        version("late", "shipped", "06 00:00"),
        version("tied", "shipped", "02 09:00"),
        version("brief", "shipped", "02 09:00"),
    ]
    updates = [
        version("twice", "approved", "04 10:00"),
        version("twice", "delivered", "04 10:00"),
        version("late", "created", "02 23:59"),
        version("tied", "canceled", "02 09:00"),
        version("brief", "delivered", "02 10:00"),
    ]
    change_feed = [(i, *row) for i, row in enumerate(updates)] * 2
    data_dir = shops.write_shop(
        tmp_path, {"shop_orders": orders, "order_updates": change_feed}
    )
    history_df = build_order_history(
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "order_updates"),
    )
    assert to_sorted_rows(
        history_df.selectExpr(
            "order_id", "day(known_from)", "day(known_until)", "order_status", "copies"
        )
    ) == [
        ("brief", 3, None, "delivered", 1),
        ("late", 3, 7, "created", 1),
        ("late", 7, None, "shipped", 1),
        ("tied", 3, None, "shipped", 1),
        ("twice", 3, 5, "shipped", 1),
        ("twice", 3, 5, "shipped", 1),
        ("twice", 5, None, "delivered", 2),
    ]


def test_cancellation_updates_target_without_leaking_into_earlier_features(
    spark, tmp_path
):
    orders = [
        version("o1", "delivered", "01 12:00"),
        version("o2", "delivered", "04 12:00", purchased="03"),
        version("o3", "delivered", "09 12:00", purchased="07"),
    ]
    change_feed = [(1, *version("o2", "canceled", "05 12:00", purchased="03"))]
    data_dir = shops.write_shop(
        tmp_path / "shop",
        shops.make_small_dataset()
        | {"shop_orders": orders, "order_updates": change_feed},
    )
    training_df = point_in_time_training_set(
        spark, data_dir, tmp_path, lags=(1, 2, 3), windows=()
    )
    assert to_sorted_rows(training_df) == [
        (date(2018, 3, 4), 0, 0, 0, 200),
        (date(2018, 3, 5), 0, 0, 50, 0),
        (date(2018, 3, 6), 0, 0, 0, 0),
        (date(2018, 3, 7), 30, 0, 0, 0),
    ]
    assert {"is_holiday", "month_sin"} < set(
        read_table(spark, tmp_path, "training_set").columns
    )
