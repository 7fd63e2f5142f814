"""Tests that materialized steps limit Arrow batches to a few megabytes and restore the session config."""

import pyarrow as pa
import pytest

from salescast.llm.corpus import SMALL_BATCH_CONF, store, stored_meanwhile
from salescast.llm.tokens import TEXT_BATCH_BYTES

N_TEXTS = 300


@pytest.fixture
def long_texts(spark):
    return spark.range(N_TEXTS, numPartitions=1).selectExpr(
        "concat(id, repeat('word ', 10000)) AS text"
    )


def measure_batch_sizes(df):
    def measure(batches):
        return (
            pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})
            for batch in batches
        )

    return df.mapInArrow(measure, "n_rows long, n_bytes long")


def assert_batches_bounded_and_complete(sizes):
    assert max(size.n_bytes for size in sizes) <= TEXT_BATCH_BYTES
    assert sum(size.n_rows for size in sizes) == N_TEXTS


def test_store_limits_batch_size_and_restores_config(spark, long_texts):
    assert_batches_bounded_and_complete(
        store(measure_batch_sizes(long_texts)).collect()
    )
    assert {spark.conf.get(name, None) for name in SMALL_BATCH_CONF} == {None}


def test_temporary_table_limits_batch_size_and_restores_config(spark, long_texts):
    with stored_meanwhile(long_texts) as stored:
        assert_batches_bounded_and_complete(measure_batch_sizes(stored).collect())
    assert {spark.conf.get(name, None) for name in SMALL_BATCH_CONF} == {None}


def test_store_respects_user_configured_batch_size(long_texts, configure):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "32m"})
    assert [
        size.n_rows for size in store(measure_batch_sizes(long_texts)).collect()
    ] == [N_TEXTS]
