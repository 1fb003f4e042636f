"""Least-squares trend aggregates.

The trend of a group is the slope of ``y`` on ``x``.  Two rules are offered:

* ``"all_x"`` (the warehouse's report rule): the spread of ``x`` is taken over
  every row of the group, including rows whose ``y`` is NULL, while the
  co-variation only sums rows that have a ``y``.  This equals
  ``sum((x-xbar)(y-ybar)) / sum((x-xbar)^2)`` with ``xbar`` over all rows and
  ``ybar`` over non-NULL ``y``, since the ``xbar`` term cancels against
  ``sum(y - ybar) = 0``.
* ``"pairwise"``: the ordinary slope over rows where both are present.

Both are plain aggregate expressions, so Spark plans them as a partial
aggregate, one shuffle on the group keys and a final aggregate; a hot group is
combined map-side before the shuffle.  The sums use Spark's numerically stable
central-moment aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slope(y: Column, x: Column, nulls: str = "all_x") -> Column:
    """Aggregate expression for the slope of ``y`` on ``x``; NULL when undefined."""
    if nulls == "pairwise":
        both = F.when(y.isNotNull(), x)
        return F.when(F.min(both) != F.max(both), F.regr_slope(y, x))
    if nulls != "all_x":
        raise ValueError(f"unknown null rule {nulls!r}")
    x = x.cast("double")
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(x, x)
    # merged partial sums may leave a tiny spread where all x are equal
    return F.when(F.min(x) != F.max(x), F.try_divide(sxy, F.when(sxx != 0, sxx)))
