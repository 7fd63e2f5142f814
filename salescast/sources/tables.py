"""Readers for the shop's Parquet tables. Each is a file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from salescast.runtime import run_concurrently
from salescast.sources.appended import AppendOnlyTables, filter_published_batches
from salescast.sources.files import exists, literal_path, glob_paths
from salescast.sources.schemas import SHOP_COLUMNS, to_ddl, require_columns

# Cap the files per micro-batch so an interruption while processing a backlog loses little progress.
FILES_PER_BATCH = 10_000

INGESTED_TABLES = (*SHOP_COLUMNS, "rejected_records", "ingested_files", "skipped_files")


@dataclass(frozen=True)
class ShopTables:
    """The six raw tables, from any source. Construction fails if a required column is missing."""

    shop_orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    products: DataFrame
    shop_customers: DataFrame
    category_translation: DataFrame

    def __post_init__(self) -> None:
        for name, columns in SHOP_COLUMNS.items():
            require_columns(getattr(self, name), columns, name)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether table ``name`` exists in ``data_dir``."""
    return exists(spark, f"{data_dir}/{name}.parquet")


def get_ingested_tables(spark: SparkSession, data_dir: str) -> AppendOnlyTables:
    """Return the append-only tables in ``data_dir`` written by the CSV ingestion stream."""
    return AppendOnlyTables(spark, str(data_dir), "csv_ingest")


def read_table(
    spark: SparkSession, data_dir: str, name: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read all columns of a table and validate that ``required_columns`` are present."""
    batch_ids = _get_published_batches(spark, data_dir, name)
    return require_columns(
        filter_published_batches(
            spark.read.parquet(f"{data_dir}/{name}.parquet"), batch_ids
        ),
        required_columns,
        name,
    )


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of a table's files without opening them."""
    files_df = spark.read.format("binaryFile").load(
        _build_table_glob(spark, data_dir, name), recursiveFileLookup=True
    )
    return files_df.drop("content")


def read_shop_tables(
    spark: SparkSession, data_dir: str, after_batch: int = -1
) -> ShopTables:
    """Read the six shop tables, listing files concurrently and skipping ingested batches through ``after_batch``."""
    batch_ids = get_ingested_tables(spark, data_dir).published()
    tables = run_concurrently(
        spark,
        [
            partial(spark.read.parquet, f"{data_dir}/{name}.parquet")
            for name in SHOP_COLUMNS
        ],
    )
    return ShopTables(
        **{
            name: filter_published_batches(df, batch_ids, after_batch)
            for name, df in zip(SHOP_COLUMNS, tables)
        }
    )


def create_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Create a file stream reader that includes old files, which Spark skips after a week by default."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Mapping[str, str],
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream with the declared ``columns``, regardless of its directory layout."""
    reader = create_stream_reader(spark, files_per_batch).schema(to_ddl(columns))
    path = f"{data_dir}/{name}.parquet"
    if columns.keys() & _discover_partition_columns(spark, path):
        return reader.parquet(path).select(*columns)
    return reader.parquet(
        _build_table_glob(spark, data_dir, name), recursiveFileLookup=True
    )


def _get_published_batches(
    spark: SparkSession, data_dir: str, name: str
) -> list[int] | None:
    return (
        get_ingested_tables(spark, data_dir).published()
        if name in INGESTED_TABLES
        else None
    )


def _build_table_glob(spark: SparkSession, data_dir: str, name: str) -> str:
    """Build a glob for a table's published files. File streams accept a directory or glob, but not a single file."""
    batch_ids = _get_published_batches(spark, data_dir, name)
    batch_glob = (
        "" if batch_ids is None else f"/batch={{{','.join(map(str, batch_ids))}}}"
    )
    return f"{data_dir}/{{{name}.parquet}}{batch_glob}"


def _discover_partition_columns(spark: SparkSession, path: str) -> set[str]:
    """Infer partition columns from the Hive-style directory names under ``path``."""
    dirs = glob_paths(spark, f"{literal_path(path)}/*=*")
    return (
        {
            dirs[0].rpartition("/")[2].partition("=")[0],
            *_discover_partition_columns(spark, dirs[0]),
        }
        if dirs
        else set()
    )
