"""P-values for test statistics, computed with the Commons Math library that ships with Spark."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, try_reflect, when


def normal_two_sided(z: Column) -> Column:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def student_two_sided(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of `t` under Student's t with `dof` degrees of freedom."""
    return f_upper_tail(t * t, lit(1), dof)


def f_upper_tail(f: Column, dof_num: Column, dof_denom: Column) -> Column:
    """Return the upper-tail p-value of the F statistic `f` for the given degrees of freedom."""
    x = try_divide(dof_denom, dof_denom + dof_num * f)
    return _call_special_function(
        "Beta", "regularizedBeta", x, dof_denom / 2, dof_num / 2
    )


def _call_special_function(
    class_name: str, method: str, first_arg: Column, *other_args: Column
) -> Column:
    args = [arg.cast("double") for arg in (first_arg, *other_args)]
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    return when(
        first_arg.isNotNull(),
        try_reflect(java_class, lit(method), *args).cast("double"),
    )
