"""Deduplication and upsert logic for an order feed with duplicate and out-of-order messages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, max_by, struct, when

from salescast.operators.joins import allow_skew_split
from salescast.runtime import checkpoint
from salescast.sources.schemas import ORDER_VERSION_COLUMNS

_NON_KEY_COLUMNS = [name for name in ORDER_VERSION_COLUMNS if name != "order_id"]


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``update_id``, no matter how late a duplicate arrives.

    On a stream, ``dropDuplicates`` shuffles every copy of a message to the same task. Each Arrow batch is therefore
    deduplicated before the shuffle, so that a message stuck in a retry loop does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indexes = np.unique(batch["update_id"], return_index=True)
            yield batch.take(first_indexes)

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["update_id"]
    )


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return each order's latest message by ``exported_at``, breaking ties by the greatest ``update_id``.

    ``versions`` counts the order's messages. This is an aggregation, so it also works on a stream, and a
    frequently updated order is partially aggregated within each task before the shuffle.
    """
    latest_version = max_by(
        struct(*_NON_KEY_COLUMNS, "update_id"), struct("exported_at", "update_id")
    )
    latest_updates = updates.groupBy("order_id").agg(
        latest_version.alias("winner"), count("*").alias("versions")
    )
    return latest_updates.select("order_id", "winner.*", "versions")


def get_changed_orders(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all post-upsert rows of the orders that ``updates`` change or add.

    A stored row is ``updated`` if its order's latest version was exported strictly later. An order's stored rows
    are compared independently, and unchanged rows keep their ``outcome``. A new order is ``inserted``.
    """
    update = struct(*_NON_KEY_COLUMNS, lit("updated").alias("outcome"))
    latest_updates = checkpoint(
        get_latest_versions(updates).select("order_id", update.alias("update"))
    )
    matched = checkpoint(stored.join(latest_updates, "order_id"))
    is_newer = col("update.exported_at") > col("exported_at")
    matched_keys = allow_skew_split(
        matched.groupBy("order_id").agg(bool_or(is_newer).alias("changes")), "order_id"
    )
    version = when(is_newer, col("update")).otherwise(
        struct(*_NON_KEY_COLUMNS, "outcome")
    )
    updated = matched.join(
        matched_keys.filter("changes"), "order_id", "semi"
    ).withColumn("version", version)
    inserted = latest_updates.join(matched_keys, "order_id", "anti").select(
        "order_id", "update.*"
    )
    return updated.select("order_id", "version.*").unionByName(
        inserted.withColumn("outcome", lit("inserted"))
    )
