"""Common job inputs, built lazily from the six raw tables in a data directory.

A directory without raw orders may contain a precomputed ``master_table``, so multiple reports can reuse one join.
A directory with neither may contain a ``feature_matrix``; models can train on its columns regardless of their source.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from salescast.operators.facts import ITEM_COLUMNS, item_facts, order_facts
from salescast.operators.features import MODEL_FEATURES, TARGET, History, feature_matrix
from salescast.operators.series import (
    daily_totals,
    fill_missing_days,
    pack_series,
    repartition_by_series,
)
from salescast.runtime import checkpoint
from salescast.session import JOIN_CONFIG, set_defaults
from salescast.sources.tables import ShopTables, has_table, read_shop_tables, read_table


def load_shop_tables(spark: SparkSession, data_dir: str) -> ShopTables:
    """Load the six raw tables and configure the session for joins on skewed product and customer keys."""
    set_defaults(spark, JOIN_CONFIG)
    return read_shop_tables(spark, data_dir)


def has_stored_facts(spark: SparkSession, data_dir: str) -> bool:
    """Return whether to use the stored fact table. Raw orders take precedence, since they may be newer."""
    return has_table(spark, data_dir, "master_table") and not has_table(
        spark, data_dir, "shop_orders"
    )


def read_item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales facts with one row per item."""
    return _read_facts(spark, data_dir, item_facts)


def read_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales facts for jobs that need no item columns. Raw tables yield one weighted row per order."""
    return _read_facts(spark, data_dir, order_facts)


def read_daily_totals(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Return daily revenue per ``keys`` for days with sales, using item-level facts only if the keys require them."""
    read_facts = read_item_facts if set(keys) & set(ITEM_COLUMNS) else read_order_facts
    return daily_totals(read_facts(spark, data_dir), keys)


def read_series(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Return daily revenue per ``keys`` with missing days filled in."""
    return fill_missing_days(read_daily_totals(spark, data_dir, *keys), keys)


def read_features(
    spark: SparkSession,
    data_dir: str,
    *keys: str,
    features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return the daily feature matrix per ``keys``, with the default features and any additional ``features``."""
    has_facts = any(
        has_table(spark, data_dir, name) for name in ("shop_orders", "master_table")
    )
    if not keys and not has_facts and has_table(spark, data_dir, "feature_matrix"):
        return read_table(
            spark, data_dir, "feature_matrix", ["date", TARGET, *features]
        )
    return feature_matrix(
        read_daily_totals(spark, data_dir, *keys), keys, *History.behind(features)
    )


def read_reusable_features(
    spark: SparkSession,
    data_dir: str,
    *keys: str,
    features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return a checkpoint-backed feature matrix that can be reused without joining the raw tables again.

    The matrix for many sparse series can be larger than the raw tables, so with ``keys`` the packed series are
    checkpointed instead. Each read recomputes the features from the checkpoint without a shuffle.
    """
    if not keys:
        return checkpoint(read_features(spark, data_dir, features=features))
    series = checkpoint(pack_series(read_daily_totals(spark, data_dir, *keys), keys))
    return feature_matrix(series, keys, *History.behind(features))


def read_features_by_series(
    spark: SparkSession,
    data_dir: str,
    *keys: str,
    min_days: int,
    features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return reusable features for series with at least ``min_days`` after warm-up, partitioned for per-series splits."""
    history = History.behind(features)
    series = pack_series(
        read_daily_totals(spark, data_dir, *keys),
        keys,
        history.warm_up_days() + min_days,
    )
    return feature_matrix(
        repartition_by_series(checkpoint(series), keys), keys, *history
    )


def _read_facts(
    spark: SparkSession, data_dir: str, build_facts: Callable[[ShopTables], DataFrame]
) -> DataFrame:
    if has_stored_facts(spark, data_dir):
        return read_table(spark, data_dir, "master_table")
    return build_facts(load_shop_tables(spark, data_dir))
