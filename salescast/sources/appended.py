"""Append-only tables that are committed together in numbered batches."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salescast.runtime import run_concurrently
from salescast.sources.files import exists, mark, list_dirs_with_marker, move_dir

WRITTEN_MARKER = "_WRITTEN"
PUBLISHED_MARKER = "_PUBLISHED"


class AppendOnlyTables:
    """Tables at ``<path>/<name>.parquet`` with a single writer and one ``batch=<batch_id>`` partition per batch.

    Each batch is first written to a staging directory. Once all its tables are complete, they are moved into place and
    the batch is marked as published. This library's readers check that marker, so batches are atomic across tables.
    """

    def __init__(self, spark: SparkSession, path: str, writer_name: str):
        self.spark = spark
        self.path = path
        self.journal = f"{path}/_batches/{writer_name}"

    def published(self) -> list[int] | None:
        """Return the published batch IDs, or ``None`` if the writer has never written to this directory."""
        if not exists(self.spark, self.journal):
            return None
        return sorted(
            map(int, list_dirs_with_marker(self.spark, self.journal, PUBLISHED_MARKER))
        )

    def append(self, batch_id: int, tables: Mapping[str, DataFrame]) -> None:
        """Append a batch idempotently. A retry completes an interrupted append without changing visible files."""
        staging_dir = f"{self.journal}/{batch_id}"
        if not exists(self.spark, f"{staging_dir}/{WRITTEN_MARKER}"):
            writes = [
                partial(df.write.parquet, f"{staging_dir}/{name}", "overwrite")
                for name, df in tables.items()
            ]
            run_concurrently(self.spark, writes)
            mark(self.spark, staging_dir, WRITTEN_MARKER)
        for name in tables:
            if exists(self.spark, f"{staging_dir}/{name}"):
                move_dir(
                    self.spark,
                    f"{staging_dir}/{name}",
                    f"{self.path}/{name}.parquet/batch={batch_id}",
                )
        mark(self.spark, staging_dir, PUBLISHED_MARKER)

    def read(self, name: str) -> DataFrame:
        """Read all published rows of a table."""
        return filter_published_batches(
            self.spark.read.parquet(f"{self.path}/{name}.parquet"), self.published()
        )


def filter_published_batches(
    df: DataFrame, published_ids: list[int] | None, after_batch: int = -1
) -> DataFrame:
    """Filter to published batches with IDs above ``after_batch``. Unbatched tables are returned unchanged."""
    if published_ids is None or "batch" not in df.columns:
        return df
    return df.filter(
        df["batch"].between(after_batch + 1, max(published_ids, default=-1))
    ).drop("batch")
