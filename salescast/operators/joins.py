"""Join and union helpers that handle skewed keys and summaries too large to broadcast."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from salescast.runtime import checkpoint

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
HASH_ENTRY_BYTES = 24

# Each key sets one bit per 64-bit word of its bucket. With about half the bits set, false positives stay under 1%.
BLOOM_FILTER_WORDS = 8
KEYS_PER_BLOOM_BUCKET = 48
MAX_SIEVE_BUCKETS = BROADCAST_LIMIT_BYTES // (
    8 * (1 + BLOOM_FILTER_WORDS) + HASH_ENTRY_BYTES
)

# Within each of these types, equal values have equal hashes. This is not guaranteed across types or with collations.
BLOOM_KEY_TYPES = (StringType(), BinaryType(), IntegerType(), LongType())


def allow_skew_split(df: DataFrame, *keys: str) -> DataFrame:
    """Hide the existing partitioning on ``keys`` from the planner, leaving the data unchanged.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from a shuffle. An input
    just aggregated by the join key would skip its shuffle, leaving the other side's hot key in a single task.
    This has no cost if ``df`` ends up being broadcast.
    """
    return df.withColumns({key: when(isnotnull(key), col(key)) for key in keys})


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to estimate its size, and return whether it is within the broadcast limit."""
    row_bytes = _estimate_value_bytes(struct("*"), df.schema) + HASH_ENTRY_BYTES
    (total_bytes,) = df.agg(F.sum(row_bytes)).first()
    return (total_bytes or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it is within the broadcast limit; otherwise joins shuffle."""
    df = checkpoint(df)
    return broadcast(df) if fits_broadcast(df) else df


def apply_bloom_filter(
    df: DataFrame, filter_keys: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Keep the rows whose ``key`` is in ``filter_keys``, plus false positives that the downstream join must drop.

    Intended for key sets too large to broadcast: only the Bloom filter is sent, at two bytes per key, and ``df`` is
    not shuffled. The filter reaches the broadcast limit at about 17 million keys; beyond that, the false positive
    rate grows.
    """
    key_type = df.schema[key].dataType
    if key_type != filter_keys.schema[key].dataType or key_type not in BLOOM_KEY_TYPES:
        return df
    bucket = pmod(
        F.hash(key), lit(min(key_count // KEYS_PER_BLOOM_BUCKET + 1, MAX_SIEVE_BUCKETS))
    )
    masks = {
        f"_word_{word_index}": _hash_bit(key, word_index)
        for word_index in range(BLOOM_FILTER_WORDS)
    }
    bloom_filter = filter_keys.groupBy(bucket.alias("_bucket")).agg(
        *(bit_or(mask).alias(name) for name, mask in masks.items())
    )
    bit_conditions = [col(name).bitwiseAND(mask) != 0 for name, mask in masks.items()]
    return df.join(
        broadcast(bloom_filter), [bucket == col("_bucket"), *bit_conditions], "semi"
    )


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join ``summary``, which has one row per group, onto every row of the matching group in ``df``.

    Equivalent to a window over the whole group, but avoids shuffling the group into a single task.
    """
    if keys:
        return df.join(broadcast_if_small(summary), list(keys))
    with_summary = df.withColumn("_summary", summary.select(struct("*")).scalar())
    return with_summary.select("*", "_summary.*").drop("_summary")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, recording each row's source name in ``label_col``."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: Sequence[str]
) -> DataFrame:
    """Create a DataFrame from a short, non-empty list of rows. Uses Arrow to avoid starting Python workers."""
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=list(columns)))


def _hash_bit(key: str, word_index: int) -> Column:
    """Return a long with one bit set, positioned by a different six bits of the key's hash for each ``word_index``."""
    position = shiftright(xxhash64(key), 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the bytes a value occupies in a row. Fixed-width values are sized without being read."""
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    if isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    payload_bytes = lit(0).cast("long")
    if isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            payload_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value).cast("long")
    return coalesce(payload_bytes, lit(0)) + 8
