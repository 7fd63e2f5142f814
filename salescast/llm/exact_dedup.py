"""Exact deduplication against a persistent index of previously seen texts.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest. New documents are deduplicated by
digest and anti-joined against the index, which shuffles only the new side. The remaining digests are appended.

Texts match only if identical, with null treated as empty. Within one call, the largest ``doc_id`` for each text is
kept, and null ids rank last. A text indexed by an earlier call keeps its original document.
"""

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    struct,
    when,
)

from salescast.llm.corpus import filter_kept_rows, store, text_digest
from salescast.operators.joins import allow_skew_split
from salescast.runtime import new_scratch_path, get_shuffle_partitions
from salescast.sources.files import exists


class DigestIndex:
    """Persistent digest index at ``path``, created if missing. The path defaults to a new shared scratch directory.

    ``buckets`` is fixed at creation and defaults to the session's shuffle partition count. Choose it for the
    eventual size of the index. Only one job may append at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark)
        self.table = (
            "digest_index_" + hashlib.sha256(self.path.encode()).hexdigest()[:24]
        )
        layout_path = f"{self.path}/layout"
        if not exists(spark, f"{layout_path}/_SUCCESS"):
            layout = spark.range(1, numPartitions=1).select(
                lit(buckets or get_shuffle_partitions(spark)).alias("buckets")
            )
            layout.write.mode("append").json(layout_path)
        self.buckets = (
            spark.read.schema("buckets int").json(layout_path).first().buckets
        )
        location = f"{self.path}/digests".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"PARTITIONED BY (batch) CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        if exists(spark, f"{self.path}/digests"):
            spark.catalog.recoverPartitions(self.table)

    def entries(self) -> DataFrame:
        """Return every indexed ``digest`` with its document's ``keep_id`` and the ``batch`` that added it."""
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the unindexed digests in ``digests(doc_id, digest)``, each with its largest id as ``keep_id``."""
        deduplicated = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        return self.merge(deduplicated, "left_anti")

    def merge(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df`` with the index on ``digest``, shuffling only ``df`` to match the index's buckets.

        Spark would shuffle the index instead if it knew that ``df`` already had more partitions.
        """
        return allow_skew_split(df, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def append(self, digests: DataFrame, batch: str) -> None:
        """Append unseen digests as one sorted file per bucket. A rerun after a failure adds only the missing ones."""
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError(
                "A batch's name consists of letters, digits, dots, dashes and underscores."
            )
        self.unseen(digests).withColumn("batch", lit(batch)).write.insertInto(
            self.table
        )


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex, batch: str = "initial", loads: int = 1
) -> DataFrame:
    """Add ``docs`` to ``index`` and return ``doc_id, keep_id, group_size, kept, digest`` for each document.

    ``group_size`` is the number of rows in ``docs`` with that text. Among rows with the same id and text, one is kept.
    The call is idempotent. A large backfill can be split into several ``loads``, each committed separately. Loads
    cover id ranges in descending order, so the result is the same as for a single load.
    """
    digests = store(
        docs.select(
            docs["doc_id"].cast("long"),
            text_digest(docs).alias("digest"),
            monotonically_increasing_id().alias("row"),
        )
    )
    for load in _split_by_descending_id(digests, loads):
        index.append(load, batch)
    max_row = F.max(struct("doc_id", "row"))
    groups = digests.groupBy("digest").agg(
        count("*").alias("group_size"), max_row.alias("top")
    )
    indexed_groups = index.merge(groups, "inner")
    kept = (
        (col("batch") == batch)
        & col("doc_id").eqNullSafe(col("keep_id"))
        & (col("row") == col("top.row"))
    )
    return digests.join(allow_skew_split(indexed_groups, "digest"), "digest").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, batch: str = "initial"
) -> DataFrame:
    """Add ``docs`` to ``index`` and return one row for each new text."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, index, batch))


def _split_by_descending_id(digests: DataFrame, loads: int) -> list[DataFrame]:
    if loads < 1:
        raise ValueError("There must be at least one load.")
    if loads == 1:
        return [digests]
    (bounds,) = digests.agg(
        percentile_approx("doc_id", [step / loads for step in range(1, loads)])
    ).first()
    bounds = bounds or []
    range_index = sum(
        (when(col("doc_id") > bound, 1).otherwise(0) for bound in bounds), lit(0)
    )
    return [digests.filter(range_index == i) for i in range(len(bounds), -1, -1)]
