"""Aggregate expressions for correlation and forecast error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    greatest,
    least,
    lit,
    sqrt,
    stddev_pop,
    when,
)

from salescast.functions.columns import ColumnOrName, as_double

# Added to the MAPE denominator to avoid division by zero on days without revenue.
MAPE_EPSILON = 1e-8


def is_non_constant(column: ColumnOrName) -> Column:
    """Return whether a column has at least two distinct values, without the rounding error of a variance check."""
    return F.min(column) < F.max(column)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return Pearson's r, or null if either column is constant (``corr`` would fail). Nulls must be on the same rows."""
    coefficient = covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y))
    return when(
        is_non_constant(x) & is_non_constant(y),
        greatest(lit(-1.0), least(lit(1.0), coefficient)),
    )


def forecast_errors(
    actual: ColumnOrName, prediction: ColumnOrName, eps: float = MAPE_EPSILON
) -> dict[str, Column]:
    """Compute MAE, RMSE and MAPE over the rows where both values are non-null."""
    actual = as_double(actual)
    error = actual - as_double(prediction)
    return {
        "mae": avg(F.abs(error)),
        "rmse": sqrt(avg(error * error)),
        "mape": avg(F.abs(error / (actual + eps))) * 100,
    }
