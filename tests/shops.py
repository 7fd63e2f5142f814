"""Test data builders for small shop datasets. All orders, customers and products are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from salescast.functions.money import AMOUNT_TYPE
from salescast.sources.schemas import (
    ORDER_UPDATE_COLUMNS,
    ORDER_VERSION_COLUMNS,
    SHOP_COLUMNS,
    TEXT,
    TIMESTAMP,
)

TABLES = {
    **SHOP_COLUMNS,
    "shop_orders": ORDER_VERSION_COLUMNS,
    "order_updates": ORDER_UPDATE_COLUMNS,
}
ARROW_TYPES = {
    TEXT: pa.string(),
    TIMESTAMP: pa.timestamp("us"),
    AMOUNT_TYPE: pa.decimal128(18, 2),
    "bigint": pa.int64(),
}

Rows = Mapping[str, Sequence[tuple]]


def to_arrow_table(rows: Sequence[tuple], columns: Mapping[str, str]) -> pa.Table:
    """Convert rows to an Arrow table with the declared column types."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def add_parquet_file(
    data_dir: Path, table_name: str, rows: Sequence[tuple], partition: str = ""
) -> None:
    """Append a Parquet file to a table in ``data_dir``, or to one of the table's partitions."""
    target_dir = Path(data_dir, f"{table_name}.parquet", partition)
    target_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, TABLES[table_name]),
        target_dir / f"part-{len(list(target_dir.iterdir()))}.parquet",
    )


def write_shop(data_dir: Path, rows_by_table: Rows) -> str:
    """Write all shop tables to ``data_dir``. Tables missing from ``rows_by_table`` are written empty."""
    for table_name in TABLES:
        add_parquet_file(data_dir, table_name, rows_by_table.get(table_name, []))
    return str(data_dir)


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame with one column per keyword argument."""
    return spark.createDataFrame(
        pa.table({name: pa.array(values) for name, values in columns.items()})
    )


def make_series(
    spark: SparkSession, revenues: Sequence[float], start_date: date = date(2017, 11, 1)
) -> DataFrame:
    """Create a daily revenue series beginning on ``start_date``."""
    dates = [start_date + timedelta(days=offset) for offset in range(len(revenues))]
    return make_df(spark, date=dates, revenue=[float(revenue) for revenue in revenues])


def make_order(
    order_id,
    customer_id,
    purchased,
    status="delivered",
    delivered=None,
    exported="2018-01-01",
) -> tuple:
    """Build a ``shop_orders`` row, parsing the timestamps from ISO strings."""
    timestamps = (purchased, None, delivered, None, exported)
    return (
        order_id,
        customer_id,
        status,
        *(ts and datetime.fromisoformat(ts) for ts in timestamps),
    )


def make_small_dataset() -> dict[str, list[tuple]]:
    """Build a dataset with three orders that produce fact rows, plus one order per exclusion reason."""
    items = {
        "o1": "p1 p2",
        "o2": "p3",
        "o3": "p1",
        "o4": "p1",
        "o5": "p1",
        "o7": "p1",
        "o8": "p9",
    }
    payments = [
        ("o1", 60),
        ("o1", 40),
        ("o2", 50),
        ("o3", 30),
        ("o4", 10),
        ("o6", 20),
        ("o7", 5),
        ("o8", 7),
    ]
    return {
        "shop_orders": [
            make_order("o1", "c1", "2017-11-23 23:00", delivered="2017-11-25 01:00"),
            make_order("o2", "c2", "2017-11-24 10:00"),
            make_order("o3", "c3", "2017-11-27 09:00", delivered="2017-11-27 08:00"),
            make_order("o4", "c1", "2017-11-25 12:00", status="canceled"),
            make_order("o5", "c2", "2017-11-25 12:00"),
            make_order("o6", "c3", "2017-11-25 12:00"),
            make_order("o7", "c9", "2017-11-25 12:00"),
            make_order("o8", "c1", "2017-11-25 12:00"),
        ],
        "order_items": [
            (order_id, product, 1, 0)
            for order_id, products in items.items()
            for product in products.split()
        ],
        "order_payments": payments,
        "products": [("p1", "beleza"), ("p2", "jogos"), ("p3", None)],
        "shop_customers": [
            ("c1", 'p "q", r', "AA"),
            ("c2", "vila", "AA"),
            ("c3", None, "BB"),
        ],
        "category_translation": [("beleza", "beauty")],
    }


def make_messy_dataset(order_count: int = 900) -> dict[str, list[tuple]]:
    """Generate 16 months of sales with nulls, duplicate rows and keys, orphaned keys, near-identical strings and refunds.

    The data is skewed: a third of the orders belong to one customer, and a third of the items to one product.
    """
    rng = random.Random(7)

    def maybe_replace(value, replacement=None):
        return replacement if rng.random() < 0.05 else value

    def random_skewed_id(prefix, count):
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(count)}"

    def random_amount():
        return (
            Decimal(
                rng.choice(
                    [4990, rng.randrange(100, 90_000), rng.randrange(-300, 3000)]
                )
            )
            / 100
        )

    def random_order_version(order_id):
        purchased = datetime(2017, 7, 1) + timedelta(
            minutes=rng.randrange(487 * 24 * 60)
        )
        status = rng.choice(
            ["delivered"] * 16 + ["canceled", "Delivered", "delivered ", None]
        )
        event_times = [
            maybe_replace(purchased + timedelta(hours=rng.randrange(-30, 400)))
            for _ in range(3)
        ]
        exported = (purchased + timedelta(days=maybe_replace(3, 120))).replace(
            hour=0, minute=0
        )
        return (
            order_id,
            maybe_replace(random_skewed_id("c", 310)),
            status,
            maybe_replace(purchased),
            *event_times,
            exported,
        )

    def add_duplicates(rows):
        all_rows = rows + rng.sample(rows, max(1, len(rows) // 20))
        return rng.sample(all_rows, len(all_rows))

    categories = [
        "café",
        "cafe\u0301",
        "CAFÉ",
        "café ",
        "jogos",
        "livros",
        "\U0001f600",
        "\uff5e",
        None,
    ]
    states = ["AA", "AA", "AA", "BB", "CC", "aa", None]
    # In UTF-16 the first of these ids would sort before the second; by code point it comes after.
    edge_case_ids = ["c\U0001f600", "c\uff5e", "", "C1"]
    orders = [random_order_version(f"o{i}") for i in (*range(order_count), *range(20))]
    orders += [
        make_order(f"o{i}", customer_id, "2017-10-15 00:30")
        for i, customer_id in enumerate(edge_case_ids, 30)
    ]
    updates = [
        random_order_version(random_skewed_id("o", order_count + 40))
        for _ in range(200)
    ]
    updates += [
        (*row[:2], "shipped", *row[3:]) for row in (*updates[:10], *orders[:10])
    ]
    order_ids = [f"o{i}" for i in range(order_count + 40)]
    rows_by_table = {
        "shop_orders": orders,
        "order_items": [
            (
                order_id,
                maybe_replace(random_skewed_id("p", 32)),
                maybe_replace(random_amount()),
                maybe_replace(random_amount()),
            )
            for order_id in order_ids
            for _ in range(maybe_replace(rng.randrange(1, 4), 0))
        ],
        "order_payments": [
            (order_id, maybe_replace(random_amount()))
            for order_id in order_ids
            for _ in range(maybe_replace(rng.randrange(1, 3), 0))
        ],
        "products": [(f"p{i}", rng.choice(categories)) for i in (*range(30), 1, 2)],
        "shop_customers": [
            *(
                (f"c{i}", maybe_replace("vila"), rng.choice(states))
                for i in (*range(300), *range(1, 12))
            ),
            *(
                (customer_id, 'a "b",\nc\\', f"Z{i}")
                for i, customer_id in enumerate(edge_case_ids)
            ),
        ],
        "category_translation": [
            ("café", "coffee"),
            ("jogos", "games"),
            ("jogos", "toys"),
            ("livros", None),
        ],
        "order_updates": [(i, *row) for i, row in enumerate(updates)],
    }
    return {
        table_name: add_duplicates(rows) for table_name, rows in rows_by_table.items()
    }
