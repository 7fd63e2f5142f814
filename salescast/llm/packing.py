"""Pack documents into training sequences with hierarchical best-fit bin packing, splitting only oversized documents.

Pieces are hash-partitioned into groups of bounded size, and each group is packed using best-fit decreasing. Nearly
full bins are final. Underfull bins are promoted to the next level of a tree, where bins from several groups are packed
again as items, until one group remains. Packing uses only item ids and lengths; tokens are joined once, at the end.

A null or empty text becomes a piece containing only the EOS id. Rows with null or duplicate ids are packed like any
other. Pieces of equal length are processed in input order.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
    zeroifnull,
)

from salescast.llm.corpus import store
from salescast.operators.joins import broadcast_if_small
from salescast.runtime import checkpoint

ID_BYTES = 4
ITEMS_PER_GROUP = 32_768
FAN_IN = 8


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split ``tokenized(doc_id, ids)`` into rows of ``doc_id, piece, start, length, ids``.

    Every piece except a document's last has exactly ``capacity`` tokens.
    """
    piece_bytes = capacity * ID_BYTES
    starts = sequence(lit(1), greatest(F.length("ids"), lit(1)), lit(piece_bytes))
    parts = transform(starts, lambda start: substring("ids", start, piece_bytes))
    return tokenized.select("doc_id", posexplode(parts).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    nearly_full: float = 0.999,
    items_per_group: int = ITEMS_PER_GROUP,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``pieces``. No ``length`` may exceed ``capacity``.

    A bin is final once its fill ratio reaches ``nearly_full``. Each task packs about ``items_per_group`` items, and
    the underfull bins of ``fan_in`` groups are merged into one group at the next level.
    """
    if fan_in < 2 or items_per_group < fan_in:
        raise ValueError(
            "fan_in must be at least 2, and items_per_group at least fan_in."
        )
    pieces = pieces.drop("sequence_id", "offset")
    indexed_pieces = store(
        pieces.select(
            monotonically_increasing_id().alias("item"), struct("*").alias("row")
        )
    )
    n_groups = -(-indexed_pieces.count() // items_per_group) or 1
    lengths = indexed_pieces.select(
        "item", col("row.length").cast("long").alias("length")
    )
    items = lengths.withColumn("group", pmod(xxhash64("item"), lit(n_groups)))

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity, nearly_full, items_per_group // fan_in)

    schema = "group long, item long, bin long, offset long, residual long"
    levels = [checkpoint(items.groupBy("group").applyInArrow(pack_group, schema))]
    while n_groups > 1:
        n_groups = -(-n_groups // fan_in)
        underfull = levels[-1].filter(isnotnull("residual"))
        items = underfull.select(
            (col("group") % n_groups).alias("group"),
            "item",
            col("residual").alias("length"),
        )
        levels.append(
            checkpoint(items.groupBy("group").applyInArrow(pack_group, schema))
        )

    placements = levels.pop()
    while levels:
        placements = _resolve_placements(levels.pop(), placements)
    return indexed_pieces.join(placements, "item").select(
        "row.*", col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, ids, pieces``; ``pieces`` records each document's position."""
    parts = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return each item's best-fit bin and its offset in that bin. A bin's id is the index of its first item."""
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    bins, offsets = [], []
    for item, length in enumerate(lengths):
        if length is None or not 0 <= length <= capacity:
            raise ValueError(
                f"A piece of length {length} does not fit a sequence of {capacity}."
            )
        index = bisect_left(free_sizes, length)
        bin_id, free_size = item, capacity
        if index < len(free_sizes):
            free_size = free_sizes[index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[index]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bins, offsets


def _pack_group(
    group: pa.Table, capacity: int, nearly_full: float, handed_up: int
) -> pa.Table:
    """Pack one group's items. The first item of each promoted bin stores the bin's total length as its ``residual``.

    Only the ``handed_up`` emptiest bins are promoted, which bounds the group size at every level; the rest are final.
    Best fit leaves at most one bin half empty, and two fuller bins never fit together, so few benefit from repacking.
    """
    group = group.sort_by([("length", "descending"), ("item", "ascending")])
    lengths = group["length"].to_pylist()
    bins, offsets = pack_best_fit(lengths, capacity)
    bin_lengths = np.bincount(bins, lengths, len(bins)).astype(np.int64)
    underfull = np.flatnonzero(
        (bin_lengths > 0) & (bin_lengths < nearly_full * capacity)
    )
    is_final = np.ones(len(bins), bool)
    is_final[
        underfull[np.argsort(bin_lengths[underfull], kind="stable")[:handed_up]]
    ] = False
    columns = [
        group["group"],
        group["item"],
        group["item"].take(bins),
        offsets,
        pa.array(bin_lengths, mask=is_final),
    ]
    return pa.table(columns, ["group", "item", "bin", "offset", "residual"])


def _resolve_placements(lower: DataFrame, upper: DataFrame) -> DataFrame:
    """Resolve the final bin and offset of each item in ``lower`` from its bin's final placement in ``upper``."""
    moved_bins = upper.filter(col("item") != col("bin"))
    bin_mapping = moved_bins.select(
        col("item").alias("bin"),
        col("bin").alias("target"),
        col("offset").alias("shift"),
    )
    return lower.join(broadcast_if_small(bin_mapping), "bin", "left").select(
        "item",
        coalesce("target", "bin").alias("bin"),
        (col("offset") + zeroifnull("shift")).alias("offset"),
    )
