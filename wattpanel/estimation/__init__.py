"""Regression with fixed effects, as passes over DataFrames.

Records are collapsed to cells (`cells`), the effects are projected out (`absorb`, `grouped`),
and slopes and clustered errors follow from cross-products (`ols`). Many models share the same
passes. Only matrices sized by the number of periods and regressors leave the executors.
"""


class ConvergenceError(RuntimeError):
    """An iterative fit stopped short of its tolerance."""
