"""Tests for CSV export ingestion. The malformed records are synthetic."""

import csv
import gzip
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from salescast.plans import facts_sql, ingest
from salescast.sources.schemas import SHOP_COLUMNS
from salescast.sources.tables import read_table
from tests import shops
from tests.comparison import assert_same_table, to_sorted_rows, run_sql
from tests.csv_exports import parse_csv, to_csv

EDGE_CASE_CITIES = [
    "plain",
    'say "hi"',
    "a,b",
    "one\ntwo\r\n\nthree",
    '"\n"\n' * 9,
    "\n" * 20 + "x",
    "back\\",
    " é ",
]


@pytest.fixture(scope="module")
def exports(busy_shop):
    """Return the file id, table name, parsed records and rejected record count of each sample file."""
    files = pq.read_table(f"{busy_shop}/csv_files.parquet").to_pylist()
    return [
        (
            file["file_id"],
            file["table_name"],
            *parse_csv(file["table_name"], file["csv_text"]),
        )
        for file in files
    ]


@pytest.fixture(scope="module")
def exported_tables(exports):
    tables = defaultdict(list)
    for _, table, records, _ in exports:
        tables[table] += records
    return tables


def test_matches_file_or_directory_name_ignoring_case_and_reports_skipped_files(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    (input_dir / "Customers").mkdir(parents=True)
    file_names = [
        "Customers/monday.csv",
        "CUSTOMERS_2.CSV",
        "Customers/order_items.csv",
        "reviews.csv",
        "customers.txt",
    ]
    for i, file_name in enumerate(file_names):
        (input_dir / file_name).write_text(f"customer_id\nc{i}\n")
    (input_dir / "new customers.CSV.GZ").write_bytes(gzip.compress(b"customer_id\nz\n"))
    ingest.load_csv_tables(spark, str(input_dir), output_dir)
    assert to_sorted_rows(
        read_table(spark, output_dir, "shop_customers"), "customer_id"
    ) == [("c0",), ("c1",), ("z",)]
    skipped = to_sorted_rows(
        read_table(spark, output_dir, "skipped_files"), "file_name", "reason"
    )
    assert [(path.rpartition("/")[2], reason) for path, reason in skipped] == [
        ("customers.txt", "not a CSV file"),
        ("reviews.csv", "unknown kind"),
    ]


def test_load_report_matches_python_csv_reader(
    spark, busy_shop, exports, exported_tables, tmp_path
):
    expected = []
    for table, records in exported_tables.items():
        rejected_count = sum(
            count for _, file_table, _, count in exports if file_table == table
        )
        for column, values in zip(SHOP_COLUMNS[table], zip(*records)):
            expected.append(
                (
                    table,
                    column,
                    len(records),
                    rejected_count,
                    values.count(None),
                    len(set(values) - {None}),
                )
            )
    assert to_sorted_rows(ingest.load_csv_tables(spark, busy_shop, tmp_path)) == sorted(
        expected
    )
    rejected_by_file = Counter(
        row.file_id for row in read_table(spark, tmp_path, "rejected_records").collect()
    )
    assert rejected_by_file == {
        file_id: count for file_id, _, _, count in exports if count
    }


def test_orders_match_python_csv_reader(spark, busy_shop, exports):
    rows = [
        (file_id, *record)
        for file_id, table, records, _ in exports
        if table == "shop_orders"
        for record in records
    ]
    expected = shops.to_arrow_table(
        rows, {"file_id": "bigint", **SHOP_COLUMNS["shop_orders"]}
    )
    assert_same_table(ingest.load_csv_orders(spark, busy_shop), expected)


def test_facts_from_exports_match_python_csv_reader(
    spark, busy_shop, exported_tables, tmp_path
):
    for table, records in exported_tables.items():
        pq.write_table(
            shops.to_arrow_table(records, SHOP_COLUMNS[table]),
            tmp_path / f"{table}.parquet",
        )
    output_dir = tmp_path / "output"
    assert_same_table(
        ingest.csv_to_master_table(spark, busy_shop, output_dir),
        run_sql(tmp_path, facts_sql.MASTER_TABLE),
    )
    assert_same_table(
        read_table(spark, output_dir, "daily_series"),
        run_sql(tmp_path, facts_sql.DAILY_SERIES),
    )


def test_facts_from_messy_exports_match_sql_after_rerun(spark, messy_shop, tmp_path):
    input_dir = tmp_path / "exports"
    input_dir.mkdir()
    dataset = shops.make_messy_dataset()
    for table, columns in SHOP_COLUMNS.items():
        records = [row[: len(columns)] for row in dataset[table]]
        (input_dir / f"{table}_1.csv").write_text(
            to_csv(columns, records[::2]), newline=""
        )
        reordered_csv = to_csv(
            ["note", *reversed(columns)],
            [("x", *reversed(record)) for record in records[1::2]],
        )
        (input_dir / f"{table}_2.csv").write_text(reordered_csv, newline="")
    ingest.load_csv_tables(spark, str(input_dir), tmp_path / "output")
    master_df = ingest.csv_to_master_table(spark, str(input_dir), tmp_path / "output")
    # CSV exports cannot distinguish an empty id from null, so that customer's order has no match in the join.
    expected = run_sql(messy_shop, f"{facts_sql.MASTER_TABLE} WHERE customer_id <> ''")
    assert_same_table(master_df, expected.drop_columns("exported_at"))
