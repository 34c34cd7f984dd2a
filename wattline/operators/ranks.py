"""Exact order statistics without gathering a group's values in one place.

Values are first counted per (group, value) with Spark's partial
aggregation, so a group with billions of repeated readings shrinks to its
distinct values before any shuffle. A running count over those distinct
values then finds the value at any 1-based rank exactly.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def values_at_ranks(
    df: DataFrame,
    keys: list[str],
    value: str,
    fractions: dict[str, Fraction | float | str],
    count_col: str = "n",
    max_col: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Per group, the value at 1-based rank ``ceil(p * n)`` for each named ``p``.

    ``n`` counts the group's non-null values (repeats included) and is
    returned as ``count_col``; ``max_col`` also returns the largest value.
    Groups without values give no row. With ``weight``, a row stands for that many equal ones.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("_c"))
    grp = Window.partitionBy(*keys)
    run = grp.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.select(
        *keys, value,
        F.sum("_c").over(run).alias("_cum"),
        F.sum("_c").over(grp).alias("n_total"),
    )
    aggs = [F.first("n_total").alias(count_col)]
    if max_col:
        aggs.append(F.max(value).alias(max_col))
    for name, p in fractions.items():
        frac = Fraction(str(p)) if not isinstance(p, Fraction) else p
        rank = F.expr(f"greatest(1, ({frac.numerator} * n_total + {frac.denominator - 1}) div {frac.denominator})")
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(name))
    return hist.groupBy(*keys).agg(*aggs)
