"""Exact ranks and quartiles of groups too large for one task.

A window over a whole group would sort it in a single task, so the rows are range-partitioned instead. A row's
position is its position within its partition plus an offset: the group's row count in all earlier partitions.
Only those counts, one row per group and partition, go through a window over the group.

The offsets table has about as many rows as there are groups plus shuffle partitions. It is therefore broadcast
if there are no keys, or if the caller sets ``few_groups`` to indicate that the keys have a fixed, low
cardinality. Otherwise its size is checked first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
    struct,
)

from salescast.functions.columns import ColumnOrName, as_column
from salescast.operators.joins import broadcast_if_small
from salescast.runtime import checkpoint


def rank_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group sorted by ``order_by``, and ``group_size``."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    partitioned = _checkpoint_range_partitions(
        sorted_df.withColumn("_serial", monotonically_increasing_id())
    )
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    rank = col("_before") + col("_serial") - col("_first") + 1
    with_offsets = _join_partition_offsets(
        partitioned, _add_partition_offsets(partition_stats, keys), keys, few_groups
    )
    return with_offsets.select(*df.columns, rank.alias("rank"), "group_size")


def value_counts(
    df: DataFrame,
    value_col: ColumnOrName,
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return each group's distinct non-null values as ``value`` and their frequencies as ``weight``."""
    non_null = df.withColumn("value", as_column(value_col)).dropna(
        subset=[*keys, "value"]
    )
    return non_null.groupBy(*keys, "value").agg(
        (F.sum(weight) if weight else count("*")).alias("weight")
    )


def quartile_edges(
    counts: DataFrame,
    keys: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Compute quartile edges from value counts: five rows per group, for ``edge`` 0 (minimum) to 4 (maximum).

    ``edge_value`` is linearly interpolated at position ``(n - 1) * edge / 4``, without rounding for integers and
    decimals. ``cut`` holds ``value`` and the ``tiebreak`` columns of the last row at or before that position.
    Only the few partitions with rows at or next to an edge are sorted.
    """
    order_by = ["value", *tiebreak]
    partitioned = _checkpoint_range_partitions(
        counts.repartitionByRange(*keys, *order_by)
    )
    offsets = _add_partition_offsets(
        partitioned.groupBy(*keys, "_slice").agg(F.sum("weight").alias("_size")), keys
    )
    offset, edge = col("_before"), col("edge")
    nearby_edges = F.filter(
        sequence(lit(0), lit(4)),
        lambda x: _is_near_quartile(x, offset, offset + col("_size")),
    )
    edge_partitions = offsets.withColumn("_edges", nearby_edges).filter(
        size("_edges") > 0
    )

    cumulative_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    neighbours = (
        _join_partition_offsets(partitioned, edge_partitions, keys, few_groups)
        .withColumn("_end", offset + F.sum("weight").over(cumulative_window))
        .withColumn("edge", explode("_edges"))
        .filter(_is_near_quartile(edge, col("_end") - col("weight"), col("_end")))
    )
    lower, upper = F.min("value"), F.max("value")
    fraction = (F.max(_scaled_quartile_position(edge) % 4) / 4).cast("decimal(3,2)")
    return neighbours.groupBy(*keys, "edge").agg(
        (lower + (upper - lower) * fraction).alias("edge_value"),
        F.min(struct(*order_by)).alias("cut"),
    )


def _scaled_quartile_position(edge: Column) -> Column:
    """Return the edge's 0-based position in the sorted group, multiplied by 4."""
    return (col("group_size") - 1) * edge


def _is_near_quartile(edge: Column, start: Column, end: Column) -> Column:
    """Check whether any position in ``[start, end)`` is less than 1 away from the edge's position."""
    return ((start - 1) * 4 < _scaled_quartile_position(edge)) & (
        _scaled_quartile_position(edge) < end * 4
    )


def _checkpoint_range_partitions(df: DataFrame) -> DataFrame:
    """Add the partition id and checkpoint, so the sampled range boundaries stay fixed across reads and retries."""
    return checkpoint(df.withColumn("_slice", spark_partition_id()))


def _add_partition_offsets(
    partition_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    offset = F.sum("_size").over(group_window.orderBy("_slice")) - col("_size")
    return partition_stats.withColumns(
        {"_before": offset, "group_size": F.sum("_size").over(group_window)}
    )


def _join_partition_offsets(
    partitioned: DataFrame, offsets: DataFrame, keys: Sequence[str], few_groups: bool
) -> DataFrame:
    hinted = (
        broadcast(offsets) if few_groups or not keys else broadcast_if_small(offsets)
    )
    return partitioned.join(hinted, [*keys, "_slice"])
