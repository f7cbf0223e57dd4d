"""Numeric column helpers. Division by zero returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double; null if ``denominator`` is 0 or either input is null."""
    return try_divide(numerator, denominator)


def percent(numerator: Column, denominator: Column, decimals: int = 2) -> Column:
    """Return a percentage rounded half up. Multiplying before dividing keeps ties exact."""
    return F.round(ratio(numerator * 100.0, denominator), decimals)


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true, and 0.0 where it is false or null."""
    return when(condition, 1.0).otherwise(0.0)
