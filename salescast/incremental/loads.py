"""Detect the input files that a target table has not ingested yet, regardless of event time."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, substring_index

from salescast.sources.files import literal_path, list_dirs_with_marker
from salescast.sources.keyed_table import KeyedTable
from salescast.sources.tables import read_table, list_table_files


class IncrementalLoad(NamedTuple):
    """The ``rows`` for the next ``version``. ``whole`` marks a full refresh that supersedes all earlier loads."""

    version: int
    rows: DataFrame
    whole: bool


def get_next_load(
    target: KeyedTable, data_dir: str, table_name: str, first_version: int = 0
) -> IncrementalLoad | None:
    """Return a load of the input table's new files, or ``None`` if there are none. Upsert it under the load's version.

    A manifest of the input files is written under that version first and takes effect when the version is committed.
    If an ingested file has been modified or deleted, for example by compaction, the load is a full refresh.
    """
    spark = target.spark
    latest_version = target.latest_version()
    manifest_dir = f"{target.path}/inputs"
    source_df = read_table(spark, data_dir, table_name)
    version = max(latest_version + 1, first_version)
    relative_path = substring_index("path", f"/{table_name}.parquet", -1)
    fingerprint = struct(relative_path.alias("name"), "length", "modificationTime")
    files = list_table_files(spark, data_dir, table_name).select(
        "path", fingerprint.alias("file")
    )
    committed_versions = [
        name
        for name in list_dirs_with_marker(spark, manifest_dir, "_SUCCESS")
        if int(name) <= latest_version
    ]
    ingested_files = spark.read.schema(files.schema).parquet(
        *(f"{manifest_dir}/{name}" for name in committed_versions[-1:])
    )
    full_refresh = (
        not committed_versions
        or not ingested_files.join(files, "file", "anti").isEmpty()
    )
    paths = [
        row.path
        for row in (
            files if full_refresh else files.join(ingested_files, "file", "anti")
        )
        .select("path")
        .collect()
    ]
    if not (full_refresh or paths):
        return None
    files.write.mode("overwrite").parquet(f"{manifest_dir}/{version:010d}")
    reader = spark.read.schema(source_df.schema)
    if any(f"/{table_name}.parquet/" in path for path in paths):
        reader = reader.option("basePath", f"{data_dir}/{table_name}.parquet")
    return IncrementalLoad(
        version,
        reader.parquet(*map(literal_path, paths)).select(*source_df.columns),
        full_refresh,
    )
