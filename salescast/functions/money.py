"""Money is summed and compared as decimals, so that totals and ties never depend on partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide
from pyspark.sql.types import DecimalType

from salescast.functions.columns import ColumnOrName, as_column, as_double

AMOUNT_PRECISION = 18
AMOUNT_TYPE = f"decimal({AMOUNT_PRECISION},2)"
TOTAL_TYPE = "decimal(28,2)"


def sum_amount(amount: ColumnOrName) -> Column:
    """Aggregate to an exact sum, cast to a fixed precision so that repeated aggregation does not widen the type."""
    return F.sum(amount).cast(TOTAL_TYPE)


def mean_amount(amount: ColumnOrName) -> Column:
    """Aggregate to the mean as a double, which is exactly 0 if the amounts cancel out."""
    return ratio(F.sum(amount), count(amount))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(as_double(numerator), as_double(denominator))


def percent(value: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``value`` as a percentage of ``total``, or null if ``total`` is 0."""
    return ratio(as_column(value) * 100, total)


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is 0."""
    return (ratio(value, base) - 1) * 100


def in_millions(amount: ColumnOrName) -> Column:
    """Convert the amount to millions without rounding."""
    return as_double(amount) / 1e6


def cast_totals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal totals to double for publishing; individual amounts, such as prices, remain decimals."""
    total_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
        and field.dataType.precision > AMOUNT_PRECISION
    ]
    return df.withColumns({name: as_double(name) for name in total_columns})
