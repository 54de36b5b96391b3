"""Aggregate expressions for correlation that never fail and never give NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation of ``x`` and ``y`` over rows where both are present.

    NULL with fewer than two such rows or when either side is constant over
    them. All three moments come from the same covariance aggregate, so a
    series correlated with an identical series gives exactly 1. The result
    is clamped to [-1, 1] against rounding.
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    r = F.try_divide(F.covar_samp(xs, ys), F.sqrt(F.covar_samp(xs, xs) * F.covar_samp(ys, ys)))
    # Merged partial sums can leave a constant series a tiny variance, so its range decides.
    return F.when(varies & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))

