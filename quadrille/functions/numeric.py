"""Numeric and fixed-width vector expressions that avoid interpreted higher-order functions."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    avg,
    coalesce,
    col,
    lit,
    pmod,
    size,
    sqrt,
    xxhash64,
)


def is_finite(col_name: str) -> Column:
    """Return true for a finite, non-null number, using a range predicate for Parquet pushdown."""
    # Spark orders NaN above infinity, so the upper bound rejects it too.
    return (
        col(col_name).isNotNull()
        & (col(col_name) > -math.inf)
        & (col(col_name) < math.inf)
    )


def is_finite_vector(col_name: str, width: int | Column) -> Column:
    """Return true for an array of exactly ``width`` finite numbers, and false otherwise."""
    # array_contains returns null, not false, when the array contains a null.
    all_finite = (array_max(col_name) < math.inf) & ~array_contains(col_name, -math.inf)
    return coalesce((size(col_name) == width) & all_finite, lit(False))


def dot(left: Column, right: Column, width: int) -> Column:
    """Compute the dot product of two arrays in double precision."""
    terms = (left[i].cast("double") * right[i] for i in range(width))
    return reduce(operator.add, terms)


def root_mean_square(value: Column) -> Column:
    """Aggregate a column to its root mean square, ignoring nulls."""
    return sqrt(avg(value * value))


def bucket(n_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed bucket in ``[0, n_buckets)``."""
    return pmod(xxhash64(*columns), lit(n_buckets)).cast("int")
