"""How far the columns of two tables differ in their distributions.

Equal values are counted first. The running counts that numbers need are then made in ranges of values, each
starting from the totals of the ranges before it, so that no column has to pass through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COLUMN, SIDES = "column_name", ("saved", "new")


def value_counts(table: DataFrame, numbers: list[str], texts: list[str], side: str) -> DataFrame:
    """column_name, number, text and how often each value occurs in `side`; NaN counts as null."""
    def cell(name: str, number: Column, text: Column) -> Column:
        return F.struct(F.lit(name).alias(COLUMN), number.cast("double").alias("number"), text.cast("string").alias("text"))

    none = F.lit(None)
    cells = [cell(c, F.nanvl(F.col(c).cast("double"), none.cast("double")), none) for c in numbers]
    cells += [cell(c, none, F.col(c)) for c in texts]
    counted = table.select(F.inline(F.array(*cells))).groupBy(COLUMN, "number", "text").count()
    return counted.select(COLUMN, "number", "text", *[(F.col("count") if s == side else F.lit(0).cast("long")).alias(s) for s in SIDES])


def distribution_distances(saved: DataFrame, new: DataFrame, numbers: list[str], texts: list[str], folder: str) -> DataFrame:
    """One row per column: values and null shares of both tables, and a distance from 0 (alike) to 1 (nothing in common).

    For numbers it is the largest difference between the shares of values up to any point, for texts half the sum of
    the differences between the shares of each text. It is null where a table has no values. `folder` must be new;
    counts are written there.
    """
    spark = saved.sparkSession
    both = value_counts(saved, numbers, texts, "saved").unionByName(value_counts(new, numbers, texts, "new"))
    both.groupBy(COLUMN, "number", "text").agg(*[F.sum(s).alias(s) for s in SIDES]).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = counts.groupBy(COLUMN).agg(
        *[F.sum(F.when(known, F.col(s)).otherwise(0)).alias(f"n_{s}") for s in SIDES], *[F.sum(s).alias(f"rows_{s}") for s in SIDES])

    counts.where(known).repartitionByRange(COLUMN, "number", "text").withColumn("range", F.spark_partition_id()).write.parquet(f"{folder}/ranges")
    ranges = spark.read.parquet(f"{folder}/ranges")
    earlier = Window.partitionBy(COLUMN).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy(COLUMN, "range").agg(*[F.sum(s).alias(f"in_{s}") for s in SIDES]).select(
        COLUMN, "range", *[F.coalesce(F.sum(f"in_{s}").over(earlier), F.lit(0)).alias(f"before_{s}") for s in SIDES])
    upto = Window.partitionBy(COLUMN, "range").orderBy("number", "text").rowsBetween(Window.unboundedPreceding, 0)
    running = ranges.select("*", *[F.sum(s).over(upto).alias(f"upto_{s}") for s in SIDES]).join(before, [COLUMN, "range"]).join(F.broadcast(totals), COLUMN)

    def apart(saved_count: Column, new_count: Column) -> Column:
        return F.abs(F.try_divide(saved_count, F.col("n_saved")) - F.try_divide(new_count, F.col("n_new")))

    below = apart(F.col("before_saved") + F.col("upto_saved"), F.col("before_new") + F.col("upto_new"))
    own = apart(F.col("saved"), F.col("new"))
    distances = running.groupBy(COLUMN).agg(F.when(F.count("text") > 0, F.sum(own) / 2).otherwise(F.max(below)).alias("distance"))
    names = spark.createDataFrame([(c,) for c in [*numbers, *texts]], f"{COLUMN} string")
    return names.join(totals, COLUMN, "left").join(distances, COLUMN, "left").select(
        COLUMN, *[F.coalesce(f"n_{s}", F.lit(0)).cast("long").alias(f"n_{s}") for s in SIDES],
        *[F.try_divide(F.col(f"rows_{s}") - F.col(f"n_{s}"), F.col(f"rows_{s}")).alias(f"null_share_{s}") for s in SIDES], "distance")
