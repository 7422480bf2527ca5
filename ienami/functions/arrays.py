"""Small helpers for higher-order array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark inlines an expression wherever a lambda references it and re-evaluates it for each
    array element. Binding it to a lambda variable keeps the cost linear.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def positions(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def map_adjacent_pairs(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply `combine` to each pair of adjacent elements."""
    return F.transform(
        positions(F.size(items) - 1), lambda i: combine(items[i], items[i + 1])
    )


def total(numbers: Column, data_type: str = "double") -> Column:
    """Sum an array, returning 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)
