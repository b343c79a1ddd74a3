"""Column expressions for text, money, dates and masking. All of them stay inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """The column itself, or the column of that name."""
    return col(value) if isinstance(value, str) else value


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """The whole part of a division as a bigint, cut off toward zero."""
    return call_function("div", dividend, lit(divisor))
