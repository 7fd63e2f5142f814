"""Time series splits that train a model only on dates before its test period."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    raise_error,
    row_number,
    sequence,
    unix_date,
    when,
)

from salescast.functions.columns import sum_columns

FOLDS = 5
HOLDOUT_DAYS = 120


@dataclass(frozen=True)
class TimeSplit:
    """Rows split into consecutive date blocks, numbered from 0 in the ``block`` column.

    Fold i tests on block i and trains on all earlier blocks, so no row is stored twice. With ``keys``, each
    series has its own blocks and models. Without them, all series share the same blocks and models, which
    prevents future data from leaking across series.

    A backtest reads the rows several times, so they should come from a checkpoint or a stored table.
    """

    rows: DataFrame
    folds: int
    keys: tuple[str, ...] = ()

    def training_rows(self, fold: int) -> DataFrame:
        """Return the training rows for ``fold``."""
        return self.rows.filter(col("block") < fold)

    def test_rows(self) -> DataFrame:
        """Return each test row once, labeled with its ``fold``."""
        return self.rows.filter(col("block") > 0).withColumns(
            {"fold": col("block"), "role": lit("test")}
        )

    def rows_by_fold(self) -> DataFrame:
        """Return each row once per ``fold`` that uses it, with ``role`` set to ``train`` or ``test``."""
        folds = sequence(greatest("block", lit(1)), lit(self.folds))
        role = when(col("fold") == col("block"), "test").otherwise("train")
        return self.rows.withColumn("fold", explode(folds)).withColumn("role", role)


def expanding_folds(
    df: DataFrame, folds: int = FOLDS, keys: Sequence[str] = ()
) -> TimeSplit:
    """Build expanding-window folds with ``days // (folds + 1)`` test days each, ending on the last date."""
    if folds < 2:
        raise ValueError("A backtest needs at least two folds; use a hold-out for one.")
    error_message = (
        f"{folds} folds need at least {folds + 1} days with complete features"
    )
    return _split(
        df, keys, folds, lambda day_count: floor(day_count / (folds + 1)), error_message
    )


def holdout(
    df: DataFrame, days: int = HOLDOUT_DAYS, keys: Sequence[str] = ()
) -> TimeSplit:
    """Build a single fold that tests on the last ``days`` dates and trains on all earlier ones."""
    if days < 1:
        raise ValueError("A hold-out needs at least one day.")
    error_message = f"To leave training rows, a hold-out of {days} days needs at least {days + 1} days with complete features"
    return _split(df, keys, 1, lambda day_count: lit(days), error_message)


def _split(
    df: DataFrame,
    keys: Sequence[str],
    folds: int,
    test_size_fn: Callable[[Column], Column],
    error_message: str,
) -> TimeSplit:
    """Assign ``folds`` test blocks backwards from the last date; ``test_size_fn`` maps total days to block size."""
    series_window = Window.partitionBy(*keys)
    day_count = count("*").over(series_window)
    days_remaining = day_count - row_number().over(series_window.orderBy("date"))
    test_size = test_size_fn(day_count)
    has_enough_days = (test_size > 0) & (test_size * folds < day_count)
    block = when(
        has_enough_days,
        greatest(lit(0), folds - (days_remaining / test_size).cast("int")),
    )
    if keys:
        validated_block = block.otherwise(raise_error(f"{error_message} per series."))
        return TimeSplit(df.withColumn("block", validated_block), folds, tuple(keys))

    # Compute shared blocks from the distinct dates and collect only their start dates, for use as literals.
    blocks = (
        df.select("date")
        .distinct()
        .withColumn("block", block)
        .groupBy("block")
        .agg(unix_date(F.min("date")).alias("first_day"), count("*").alias("days"))
        .collect()
    )
    if len(blocks) <= folds:
        raise ValueError(
            f"{error_message}; there are {sum(row.days for row in blocks)}."
        )
    block_started_flags = [
        (unix_date("date") >= row.first_day).cast("int")
        for row in blocks
        if row.block > 0
    ]
    return TimeSplit(df.withColumn("block", sum_columns(block_started_flags)), folds)
