"""Operations on short vectors stored as arrays of doubles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, zip_with


def sum_as_vector(exprs: Iterable[str]) -> Column:
    """Sum each SQL expression in `exprs` across rows and return the sums as a vector."""
    return F.expr(
        f"CAST(array({', '.join(f'sum({expr})' for expr in exprs)}) AS array<double>)"
    )


def vector_sum(values: Column | str) -> Column:
    """Sum the elements of a vector within each row."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors of equal length."""
    return vector_sum(zip_with(left, right, lambda a, b: a * b))
