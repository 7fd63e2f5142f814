"""Fault injection helpers for simulating job failures and executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pkgutil import resolve_name

import pytest
from pyspark.sql import SparkSession


@contextmanager
def stopped_at(target: str, call: int, afterwards: bool = False) -> Iterator[None]:
    """Inject a failure before or after the given call (1-based) to ``target`` and assert that the block raises it."""
    original = resolve_name(target)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(target, failing_wrapper)
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached partitions, as Spark does when their executors are lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
