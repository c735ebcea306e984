"""Predicates and sanitizers for values that may be null, NaN or infinite."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: Column | str) -> Column:
    """Return true where all columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns))


def is_finite(*columns: Column | str) -> Column:
    """Return true where all columns are finite. NaN fails, as Spark orders it above infinity."""
    return reduce(and_, (F.abs(column) < math.inf for column in columns))


def is_positive(*columns: str) -> Column:
    """Return true where all columns are finite and greater than zero."""
    return reduce(
        and_, ((F.col(name) > 0) & (F.col(name) < math.inf) for name in columns)
    )


def finite(value: Column) -> Column:
    """Replace NaN and infinity with null.

    `value - value` is zero for a finite number and NaN otherwise. Avoiding a conditional lets Spark
    evaluate the value once, which keeps generated methods small enough for the JIT compiler.
    """
    return nan_to_null(value - (value - value))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))
