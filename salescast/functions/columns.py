"""Small helpers for building lists of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return ``value`` as a Column, quoting names so that dots are treated literally."""
    return (
        value
        if isinstance(value, Column)
        else col("`" + value.replace("`", "``") + "`")
    )


def as_double(value: ColumnOrName) -> Column:
    """Cast the column to double."""
    return as_column(value).cast("double")


def as_non_nullable(value: Column, placeholder: object) -> Column:
    """Mark a column that has no nulls as non-nullable, so that downstream codegen omits null checks."""
    return coalesce(value, lit(placeholder))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(columns: Sequence[Column]) -> Column:
    """Sum ``columns`` as a balanced tree, which keeps the expression shallow even with hundreds of terms."""
    middle = len(columns) // 2
    return (
        sum_columns(columns[:middle]) + sum_columns(columns[middle:])
        if middle
        else columns[0]
    )
