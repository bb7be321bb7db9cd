"""General-purpose column helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing existing columns through unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from the source."""
    return col("`" + name.replace("`", "``") + "`")


def isin_integers(name: str, numbers: Iterable[int]) -> Column:
    """Like ``isin`` for integers, but send the whole list to Spark as a single SQL expression."""
    literals = ", ".join(f"{number:d}L" for number in numbers)
    return expr(f"{name} IN ({literals})") if literals else lit(False)


def strict_cast(value: Column, data_type: str, name: str) -> Column:
    """Cast to ``data_type`` and alias as ``name``, failing on overflow regardless of ANSI mode."""
    cast_value = value.try_cast(data_type)
    error_message = concat(
        lit(f"{name} does not fit {data_type}: "), value.cast("string")
    )
    overflows = value.isNotNull() & cast_value.isNull()
    return when(overflows, raise_error(error_message)).otherwise(cast_value).alias(name)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum a column over the rows that match the condition, returning 0 if none match."""
    return sum_or_zero(when(condition, as_column(value)))
