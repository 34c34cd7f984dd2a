"""Load-shape analyses across homes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.similar import most_similar
from wattline.plans.common import HOURLY_CTE, hourly, work_dir
from wattline.plans.energy_jobs import hourly_load_profile


def daily_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each home's 24-hour load shape: mean total power per hour of day over its mean.

    Hours of day without data take the home's mean (ratio 1). Homes whose
    mean is not positive have no shape.
    """
    h = hourly(spark, data_dir).where((F.col("appliance") == "total") & F.col("ap_mean").isNotNull())
    prof = h.groupBy("house", F.hour("hour_start").alias("hod")).agg(F.avg("ap_mean").alias("w"))
    per_house = prof.groupBy("house").agg(
        F.map_from_entries(F.collect_list(F.struct("hod", "w"))).alias("_m"), F.avg("w").alias("_mean"))
    shape = F.transform(F.sequence(F.lit(0), F.lit(23)),
                        lambda k: F.coalesce(F.col("_m")[k], F.col("_mean")) / F.col("_mean"))
    return per_house.where(F.col("_mean") > 0).select("house", shape.alias("shape"))


def cluster_load_profiles(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Group homes into ``k`` clusters by daily load shape (k-means, Spark ML).

    Returns each home's cluster, its distance to the cluster centre and its
    shape; k-means runs distributed, so the number of homes is not bounded.
    """
    folder, shapes = work_dir(spark, "daily-shapes"), daily_shapes(spark, data_dir)
    shapes.write.parquet(folder)  # k-means reads them many times
    shapes = spark.read.schema(shapes.schema).parquet(folder).withColumn("features", array_to_vector("shape"))
    n = shapes.count()
    if n == 0:
        return shapes.select("house", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"), "shape").limit(0)
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(shapes)
    centres = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, centre array<double>")
    out = model.transform(shapes).join(F.broadcast(centres), "cluster")
    dist = F.sqrt(F.aggregate(F.zip_with("shape", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                              lambda acc, x: acc + x))
    return out.select("house", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"), "shape")


def house_profile_similarity(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` homes whose daily load shape is most like each home's, by the cosine of their 24 hourly means.

    Homes without data in some hour of the day, or without any power at all, are left out.
    """
    total = hourly_load_profile(spark, data_dir).where(F.col("appliance") == "total")
    profiles = total.groupBy("house").agg(F.array_sort(F.collect_list(F.struct("hour_of_day", "mean_w"))).alias("p"))
    profiles = profiles.where(F.size("p") == 24).select(F.col("house").alias("id"), F.col("p.mean_w").alias("vector"))
    similar = most_similar(profiles.where(F.exists("vector", lambda w: w != 0)), k, work_dir(spark, "similar-homes"))
    return similar.withColumnRenamed("id", "house")


HOUSE_PROFILE_SIMILARITY_SQL = "WITH " + HOURLY_CTE + r""",
means AS (SELECT house, hour(hour_start) AS h, avg(ap_mean) AS w FROM hourly
          WHERE appliance = 'total' AND ap_mean IS NOT NULL GROUP BY ALL),
profiles AS (SELECT house, list(w ORDER BY h) AS p FROM means GROUP BY house HAVING count(*) = 24 AND bool_or(w <> 0)),
pairs AS (SELECT a.house, b.house AS neighbour, list_cosine_similarity(a.p, b.p) AS similarity
          FROM profiles a JOIN profiles b ON a.house <> b.house)
SELECT house, row_number() OVER (PARTITION BY house ORDER BY similarity DESC, neighbour) AS rank, neighbour, similarity
FROM pairs QUALIFY rank <= 5"""
