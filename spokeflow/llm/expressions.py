"""Helpers for complex column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark re-evaluates repeated subexpressions inside a lambda, even for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(array_col: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Spark has no scan over arrays, and appending one element at a time is quadratic. Doubling
    the span of every sum in each step (Hillis and Steele, 1986) takes O(log n) steps.
    """

    def scan_step(totals: Column, step: Column) -> Column:
        span = call_function("shiftleft", lit(1), step)
        return transform(totals, lambda x, i: coalesce(x + get(totals, i - span), x))

    def scan(values: Column) -> Column:
        last_step = floor(log2(size(values) + 0.5)).cast("int")
        return aggregate(
            sequence(lit(0), greatest(last_step, lit(0))), values, scan_step
        )

    return bind(array_col.cast("array<int>"), scan)
