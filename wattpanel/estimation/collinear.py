"""Collinearity checks for regressors after absorbing fixed effects."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wattpanel.estimation.moments import Moments

# A variable is collinear if less than this fraction of its variance remains unexplained.
COLLINEARITY_TOLERANCE = 1e-9
# Variance below this fraction of the uncentered sum of squares is treated as rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-13


class TermStatus(NamedTuple):
    """A term's status (`kept`, `constant`, `absorbed`, `dependent`) and residual variance share."""

    status: str
    share_left: float = 0.0


def check_collinearity(
    moments: Moments | None, indices: Sequence[int]
) -> list[TermStatus]:
    """Check each variable at `indices`, in order, against the previously retained variables.

    `moments` is None for an empty sample, in which case every variable is reported as constant.
    """
    if moments is None:
        return [TermStatus("constant") for _ in indices]
    residual = moments.within.copy()
    statuses = []
    for i in indices:
        total = moments.total[i]
        if total <= _ZERO_VARIANCE_TOLERANCE * moments.raw[i]:
            statuses.append(TermStatus("constant"))
        elif moments.within[i, i] < COLLINEARITY_TOLERANCE * total:
            statuses.append(TermStatus("absorbed"))
        elif residual[i, i] < COLLINEARITY_TOLERANCE * total:
            statuses.append(TermStatus("dependent"))
        else:
            statuses.append(TermStatus("kept", float(residual[i, i] / total)))
            residual -= np.outer(residual[:, i], residual[i]) / residual[i, i]
    return statuses
