"""Jobs that ingest raw CSV exports into typed tables.

``data_dir`` contains either CSV files with headers or a ``csv_files`` table with one row per file.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from salescast.operators.profiling import profile_columns
from salescast.plans.facts import write_daily_series, write_master
from salescast.session import JOIN_CONFIG, default_settings
from salescast.sources.csv_files import Exports, parsed_tables, read_exports
from salescast.sources.csv_records import loaded_records, parse_records
from salescast.sources.outputs import OutputFolder
from salescast.sources.schemas import SHOP_COLUMNS
from salescast.sources.tables import ShopTables

log = logging.getLogger(__name__)


def load_csv_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports into six typed tables, quarantine invalid records and profile each column.

    The output directory has the layout of a data directory, so other jobs can use it as their ``data_dir``.
    """
    output = OutputFolder(spark, output_dir)
    tables, rejected = store_exports(output, read_exports(spark, data_dir))
    rejected_counts = rejected.groupBy("table_name").agg(
        count("*").alias("rejected_rows")
    )
    report = (
        profile_columns(tables)
        .withColumnRenamed("row_count", "loaded_rows")
        .join(rejected_counts, "table_name", "left")
        .select(
            "table_name",
            "column_name",
            "loaded_rows",
            "rejected_rows",
            "null_count",
            "distinct_count",
        )
    )
    return output.write("load_report", report.fillna(0))


def load_csv_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order exports into typed rows with timezone-naive timestamps and the source file ID."""
    files = read_exports(spark, data_dir).of_kind("shop_orders")
    return loaded_records(parse_records(files, "shop_orders"), "shop_orders", "file_id")


def csv_to_master_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw exports, write the fact table with its profile and daily series, and return the fact table."""
    output = OutputFolder(spark, output_dir)
    tables, _ = store_exports(output, read_exports(spark, data_dir))
    with default_settings(spark, JOIN_CONFIG):
        master = write_master(output, ShopTables(**tables))
    write_daily_series(output, master)
    return master


def store_exports(
    output: OutputFolder, exports: Exports
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write and return the six tables and the rejected records; also write the lists of read and skipped files."""
    with parsed_tables(output.spark, exports) as tables:
        stored_tables = output.write_all(**tables)
    if skipped_count := stored_tables["skipped_files"].count():
        log.warning(
            "skipped %d files, which are listed in %s",
            skipped_count,
            output.path_of("skipped_files"),
        )
    return {name: stored_tables[name] for name in SHOP_COLUMNS}, stored_tables[
        "rejected_records"
    ]
