"""Numeric training examples for a power forecaster, and the stored encoding that later hours share.

An encoding is one row: the mean of every number and the categories of every text column,
both from training rows only. It is written as a table, so that hours
that arrive later are encoded just like those that a model was fitted on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wattline.functions.timefn import ntz_seconds

WEEK_SECONDS = 7 * 86_400


def newest_of(built: DataFrame, saved: DataFrame, columns: list[str]) -> DataFrame:
    """One row per house and datetime of both tables; where both have one, that of ``built``. NaN becomes NULL."""
    both = built.select(*columns, F.lit(0).alias("_from")).unionByName(saved.select(*columns, F.lit(1).alias("_from")))
    # Everything that follows works per house, so the rows are exchanged only once.
    place = F.row_number().over(Window.partitionBy("house", "datetime").orderBy("_from"))
    rows = both.repartition("house").withColumn("_place", place).where("_place = 1")
    doubles = {name for name, kind in rows.dtypes if kind == "double"}
    return rows.select(*[F.nanvl(c, F.lit(None).cast("double")).alias(c) if c in doubles else F.col(c) for c in columns])


def labelled_hours(hours: DataFrame, label: str, powers: list[str], test_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Hours with a ``label``: each house's last ``test_seconds`` are for testing, and ``powers`` are those of a week before.

    As test rows end one week after the training rows, no power from a test hour gets into any row.
    """
    at = ntz_seconds("datetime")
    house = Window.partitionBy("house")
    week_before = house.orderBy(at).rangeBetween(-WEEK_SECONDS, -WEEK_SECONDS)
    late = at > F.max(at).over(house) - test_seconds
    earlier = [F.first(c).over(week_before).alias(c) for c in powers]
    rest = [c for c in hours.columns if c not in powers]
    return hours.select(*rest, *earlier, F.col(label).alias("label"), F.when(late, "test").otherwise("train").alias("split")).where("label is not null")


def fit_encoding(rows: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """One row: the mean of each of ``numbers`` (0 where none is known) and the sorted distinct values of each of ``texts``.

    Only training rows count. The lists grow with the vocabulary of the weather reports, not with the rows.
    """
    return rows.where("split = 'train'").agg(
        *[F.coalesce(F.avg(F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in numbers],
        *[F.array_sort(F.collect_set(c)).alias(c) for c in texts])


def encoded(encoding: Row, numbers: list[str], texts: list[str]) -> Column:
    """The features of an hour: numbers, 24 hours, 7 weekdays from Monday, then the categories of each text column."""
    def marks(value: Column, known: list) -> list[Column]:
        return [F.coalesce((value == F.lit(k)).cast("double"), F.lit(0.0)) for k in known]

    features = [F.coalesce(F.col(c).cast("double"), F.lit(encoding[c])) for c in numbers]
    features += marks(F.hour("datetime"), list(range(24))) + marks(F.weekday("datetime"), list(range(7)))
    for c in texts:
        features += marks(F.col(c), encoding[c])
    return F.array(*features)
