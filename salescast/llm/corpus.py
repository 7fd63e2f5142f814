"""Shared Spark helpers for the corpus operators: document columns and materialized intermediate tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    lit,
    sha2,
    some,
    struct,
    unhex,
    when,
)

from salescast.operators.joins import broadcast_if_small
from salescast.runtime import checkpoint, new_scratch_path
from salescast.session import JOIN_CONFIG, default_settings
from salescast.sources.files import delete_dir
from salescast.sources.tables import read_table

# Rows may hold whole documents. Small row groups bound writer and reader memory and keep files splittable.
ROW_GROUP_BYTES = 16 * 1024 * 1024

# Shuffle files are never reused once a table is materialized, so clean them up without waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Spark's default batch sizes assume short rows. A batch of whole documents takes tens of megabytes, and each task
# holds several copies of it, mostly off-heap.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return read_table(spark, data_dir, "documents", ["doc_id", "text"])


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(docs["text"].cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).alias("text")
    )


def text_digest(docs: DataFrame) -> Column:
    """Return the text's SHA-256 digest, the key for joining per-text results back to rows regardless of their ids."""
    return unhex(sha2(text_or_empty(docs), 256))


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table, by default in the shared scratch directory, and read it back.

    Like a checkpoint, the table survives executor loss. Unlike one, it is compressed and supports column pruning.
    """
    path = path or new_scratch_path(rows.sparkSession)
    write_options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    with default_settings(
        rows.sparkSession, JOIN_CONFIG | SHUFFLE_CLEANUP_CONF | SMALL_BATCH_CONF
    ):
        rows.write.options(**write_options).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a temporary directory that is deleted on exit. Actions in the block use small batches."""
    path = new_scratch_path(rows.sparkSession)
    try:
        with default_settings(rows.sparkSession, SMALL_BATCH_CONF):
            yield store(rows, path)
    finally:
        delete_dir(rows.sparkSession, path)


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``keep_flags(doc_id, digest, kept)``, which has a row for each.

    Only keys with at least one dropped row are joined against the texts. Rows with the same id and text are
    indistinguishable, so if one of them is marked as kept, an arbitrary one is retained.
    """
    flags_by_key = keep_flags.groupBy("doc_id", "digest").agg(
        every("kept").alias("all"), some("kept").alias("one")
    )
    with default_settings(docs.sparkSession, JOIN_CONFIG):
        drop_keys = checkpoint(
            flags_by_key.filter(~col("all")).select(
                struct("doc_id", "digest").alias("identity"), "one"
            )
        )
    join_key = struct(
        docs["doc_id"].cast("long").alias("doc_id"), text_digest(docs).alias("digest")
    )
    keyed_docs = docs.select(join_key.alias("identity"), struct("*").alias("row"))
    kept = keyed_docs.join(broadcast_if_small(drop_keys), "identity", "left_anti")
    if not drop_keys.filter("one").isEmpty():
        duplicates = keyed_docs.join(
            broadcast_if_small(drop_keys.filter("one")), "identity", "left_semi"
        )
        kept = kept.unionByName(duplicates.dropDuplicates(["identity"]))
    return kept.select("row.*")


def apply_text_edits(
    docs: DataFrame, edits: DataFrame, edit_fn: Callable[[Column], Column]
) -> DataFrame:
    """Replace ``text`` with ``edit_fn(text)`` in every row of ``docs``, updating ``n_chars`` if that column exists.

    ``edit_fn`` may reference the columns of ``edits``, which must have at most one row per text ``digest``.
    """
    keyed_docs = docs.select(
        text_digest(docs).alias("digest"), struct("*").alias("row")
    )
    edited = keyed_docs.join(broadcast_if_small(edits), "digest", "left").withColumn(
        "text", edit_fn(col("row.text"))
    )
    row = col("row").withField("text", col("text"))
    text = col("text")
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(text != col("row.text"), length).otherwise(col("row.n_chars")),
        )
    return edited.select(row.alias("row")).select("row.*")
