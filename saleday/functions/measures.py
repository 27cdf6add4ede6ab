"""Aggregate and ratio expressions shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

MONEY = "decimal(18,4)"
PRICE = "decimal(19,4)"
MONEY_SUM = "decimal(28,4)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, preserving the data type."""
    return coalesce(value, lit(0))


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike `greatest`, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)


def null_unless(value: Column | str, condition: Column | None) -> Column | str:
    """Return the value where the condition is true, otherwise null so that aggregates skip it."""
    if condition is None:
        return value
    return when(condition, col(value) if isinstance(value, str) else value)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum the values, treating nulls as 0 and returning 0 for empty input."""
    return zero_if_null(F.sum(null_unless(value, where)))


def sum_money(value: Column | str, where: Column | None = None) -> Column:
    """Sum money with `total`, casting to a fixed decimal type so rollups do not widen it."""
    return total(value, where).cast(MONEY_SUM)


def line_count_and_gmv_aggs() -> list[Column]:
    """Return the `lines` and `gmv_usd` aggregate expressions for order lines."""
    return [count("*").alias("lines"), sum_money("gmv_usd").alias("gmv_usd")]


def line_count_and_gmv_rollup_aggs() -> list[Column]:
    """Return aggregate expressions that roll up the subtotals from `line_count_and_gmv_aggs`."""
    return [total("lines").alias("lines"), sum_money("gmv_usd").alias("gmv_usd")]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is 0."""
    dividend, divisor = (
        col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def ratio_to_positive_base(value: Column | str, base_col: str) -> Column:
    """Return the ratio of the value to `base_col`, or null if the base is not positive."""
    return when(col(base_col) > 0, safe_divide(value, base_col))
