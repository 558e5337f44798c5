"""Small helpers for array expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, explode, lit, transform

from rankmill.functions import ColumnOrName


def array_sum(values: ColumnOrName, element_type: str = "double") -> Column:
    """Return the sum of a numeric array, or 0 if it is empty."""
    return aggregate(values, lit(0).cast(element_type), lambda acc, x: acc + x)


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal."""
    return lit([float(value) for value in values]).cast("array<double>")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a lambda."""
    return transform(array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a single-row generator so that predicate pushdown cannot inline it into filters."""
    return explode(array(value))
