"""The output directory for a job's tables and reports."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salescast.functions.money import cast_totals_to_double
from salescast.runtime import run_concurrently, new_scratch_path
from salescast.sources.keyed_table import KeyedTable

MAX_LOGGED_ROWS = 25

log = logging.getLogger(__name__)


class OutputFolder:
    """A directory of named Parquet tables. A rerun overwrites only the tables it writes.

    If ``path`` is omitted, a new directory under ``spark.checkpoint.dir`` is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark)

    def path_of(self, name: str) -> str:
        """Return the path of table ``name``, following the layout that ``read_table`` expects."""
        return f"{self.path}/{name}.parquet"

    def keyed_table(self, name: str, *keys: str, **options: int) -> KeyedTable:
        """Return a table in this directory that is maintained by upserts instead of being overwritten."""
        return KeyedTable(self.spark, f"{self.path}/{name}", keys, **options)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table with decimal totals cast to double, and read it back for downstream steps."""
        df = cast_totals_to_double(df)
        # Static overwrite mode also removes stale partitions that this run does not write.
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(self.path_of(name), partitionBy=list(partition_by))
        log.info("wrote %s", self.path_of(name))
        written_df = self.spark.read.schema(df.schema).parquet(self.path_of(name))
        return written_df.select(*df.columns) if partition_by else written_df

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        written_dfs = run_concurrently(
            self.spark, [partial(self.write, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, written_dfs))

    def report(self, **summaries: DataFrame) -> dict[str, DataFrame]:
        """Write small summary tables and log their first rows."""
        written_tables = self.write_all(**summaries)
        if log.isEnabledFor(logging.INFO):
            for name, summary_df in written_tables.items():
                log.info(
                    "%s\n%s",
                    name,
                    summary_df.limit(MAX_LOGGED_ROWS).toPandas().to_string(index=False),
                )
        return written_tables
