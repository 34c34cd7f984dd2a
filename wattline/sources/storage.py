"""Small storage helpers: optional reads, partition-wise upserts, exact CSV."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """Parquet at ``path`` with ``schema`` (a struct or DDL text), or ``None`` when nothing is there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def by_partition(df: DataFrame, partition_cols: list[str], order: list[str] | None = None) -> DataFrame:
    """Bring the rows of a partition together before a write, so that it gets few files; large partitions are split.

    Rows are sorted by ``order``, which starts with the partition columns and is these alone by default.
    """
    return df.hint("rebalance", *partition_cols).sortWithinPartitions(*(order or partition_cols))


# Options for writes that make a file in each of very many folders. On local disks they leave out the checksum file beside
# each data file, since setting its permissions starts a process; Parquet pages have checksums of their own.
MANY_FOLDERS = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], batch_id: int | None = None) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for.

    The rows are first written whole to ``_planned`` inside ``path``, so ``df`` may be
    computed from the very table it replaces. Replacing is not atomic: a stop in
    the middle can leave partitions missing. With the ``batch_id`` of a stream's micro-batch, which a
    restarted stream runs again, the second attempt writes the rows planned by the first and
    so restores them. Plans of batches that the stream has committed are no longer needed.
    """
    spark = df.sparkSession
    planned = f"{path}/_planned/{uuid.uuid4().hex if batch_id is None else batch_id}"
    if read_if_exists(spark, f"{planned}-whole", "whole boolean") is None:
        df.write.mode("overwrite").parquet(planned)
        spark.range(1).select(F.lit(True).alias("whole")).coalesce(1).write.parquet(f"{planned}-whole")
    rows = by_partition(spark.read.schema(df.schema).parquet(planned), partition_cols)
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path))


# CSV options that make a write/read round trip exact: no whitespace trimming,
# microsecond timestamps, the same spelling of special doubles both ways, and
# NULL written as \N so that it stays distinct from an empty string.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "multiLine": "true",
    "escape": '"',
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header row."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back with ``schema``."""
    return spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)
