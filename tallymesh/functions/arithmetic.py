"""Arithmetic expressions that are exact for large counts and return null on division by zero."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    expr,
    get,
    lit,
    shiftright,
    size,
    sort_array,
    try_divide,
    unix_micros,
)


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal of 64-bit integers."""
    return expr(f"array({', '.join(f'{value:d}L' for value in values)})")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def decimal_product(left: Column, right: Column) -> Column:
    """Return the exact product of two 64-bit integers as ``decimal(38,0)``."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def pair_count(count: Column) -> Column:
    """Return ``count`` choose 2, halving the even factor first to avoid intermediate overflow."""
    return shiftright(count, 1) * (count - 1).bitwiseOR(1)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return a floating-point ratio, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def normalized_f2(sum_squares: Column, item_count: Column) -> Column:
    """Divide the sum of squared frequencies by the squared item count; null if the count is 0."""
    total = item_count.cast("double")
    return ratio(sum_squares, total * total)


def relative_error(estimate: Column, actual: Column) -> Column:
    """Return ``|estimate - actual| / actual``, or null if ``actual`` is 0."""
    return ratio(F.abs(estimate - actual), actual)


def integer_median(values: Column, count: Column) -> Column:
    """Return the median of an array of ``count`` integers, truncated toward zero."""
    sorted_values = sort_array(values)
    lower, upper = (
        get(sorted_values, shiftright(end, 1)) for end in (count - 1, count)
    )
    return integer_divide(lower + upper, 2)


def integer_median_agg(value: Column) -> Column:
    """Aggregate with ``integer_median``. Intended for small groups, such as runs or sketch rows."""
    values = collect_list(value)
    return integer_median(values, size(values))


def arrival_order_key(timestamp_col: str, id_col: str) -> Column:
    """Build a numeric sort key that orders by timestamp, then by 64-bit id.

    Unlike a struct, the key is fixed-width, so ``min`` uses hash rather than sort aggregation.
    """
    multiplier = lit(str(2**64)).cast("decimal(20,0)")
    return (
        unix_micros(timestamp_col).cast("decimal(18,0)") * multiplier + col(id_col)
    ).cast("decimal(38,0)")
