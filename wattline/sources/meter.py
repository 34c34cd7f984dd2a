"""Meter files: path labels, the raw file tree, and the staged store.

Meter data arrives as one Parquet file per house, day and channel, laid out
as ``<house>/<yyyyMMdd>/<NN>_<name>.parquet.gzip``. The house, directory
date and channel all live in the path, so labelling is a projection over
``file_path``. The staged store holds the labelled samples as Parquet
partitioned by ``house`` and ``date``; reruns replace only the partitions
they write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.catalogue import CHANNEL_OVERRIDES, DEFAULT_TZ
from wattline.functions.timefn import epoch_ms_to_local
from wattline.sources.runs import RunStore
from wattline.sources.storage import MANY_FOLDERS, by_partition
from wattline.sources.tables import METER_READINGS

# Columns of the staged store, in order.
STAGED = T.StructType([
    T.StructField("house", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("channel_no", T.StringType()),
    T.StructField("appliance", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("active_power", T.DoubleType()),
    T.StructField("reactive_power", T.DoubleType()),
])
STAGED_COLUMNS = [f.name for f in STAGED.fields]


def appliance_label(channel_no: Column, name: Column, overrides: dict[str, str] | None = None) -> Column:
    """Channel label: fixed for overridden channel numbers, else the file's name."""
    overrides = CHANNEL_OVERRIDES if overrides is None else overrides
    out = None
    for number, label in overrides.items():
        out = (F.when(channel_no == number, F.lit(label)) if out is None
               else out.when(channel_no == number, F.lit(label)))
    return name if out is None else out.otherwise(name)


# Days of the calendar as ``yyyyMMdd``, years 0001 to 9999: those of every year, then 29 February of leap years.
CALENDAR_DAY = (
    r"(?!0000)(?:[0-9]{4}(?:(?:0[13578]|1[02])(?:0[1-9]|[12][0-9]|3[01])|(?:0[469]|11)(?:0[1-9]|[12][0-9]|30)"
    r"|02(?:0[1-9]|1[0-9]|2[0-8]))|(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)0229)"
)
# A well-formed meter path: house / day / two-digit channel "_" name, with or without a suffix.
VALID_PATH = rf"^[^/]+/{CALENDAR_DAY}/[0-9]{{2}}_[^/]*$"


def _second_segment_day(file_path: Column) -> Column:
    text = F.substring_index(F.substring_index(file_path, "/", 2), "/", -1)
    return F.concat(text.substr(1, 4), F.lit("-"), text.substr(5, 2), F.lit("-"), text.substr(7, 2)).try_cast("date")


def directory_day(file_path: Column) -> Column:
    """The second segment of a path read as a ``yyyyMMdd`` day, or NULL."""
    return F.when(file_path.rlike("^[^/]*/(?!0000)[0-9]{8}(?:/|\\z)"), _second_segment_day(file_path))


def valid_path(file_path: Column | str = "file_path") -> Column:
    """True for paths of three segments with a real ``yyyyMMdd`` day and a two-digit channel.

    One pattern decides it, since this runs for every sample.
    """
    p = F.col(file_path) if isinstance(file_path, str) else file_path
    return F.coalesce(p.rlike(VALID_PATH), F.lit(False))


def with_path_parts(df: DataFrame, file_path: str = "file_path",
                    overrides: dict[str, str] | None = None) -> DataFrame:
    """Add ``house``, ``date``, ``channel_no``, ``name``, ``appliance`` and ``valid`` from a meter path.

    ``house`` is the text before the first ``/``, the date the second segment
    read as ``yyyyMMdd`` and the file name the third. ``channel_no`` is the
    file name up to its first ``_`` and ``name`` runs from there to the next
    ``.`` or the end. Parts a path lacks are NULL. ``valid`` is true only for paths of
    exactly three segments with a real date and a two-digit channel number.

    For samples with valid paths, :func:`label_samples` gives the same parts at less cost.
    """
    p = F.col(file_path)
    file_name = F.split_part(p, F.lit("/"), F.lit(3))
    labelled = F.instr(file_name, "_") > 0
    channel_no = F.when(labelled, F.substring_index(file_name, "_", 1))
    name = F.when(labelled, F.substring_index(F.substr(file_name, F.instr(file_name, "_") + 1), ".", 1))
    return df.withColumns({
        "house": F.when(F.instr(p, "/") > 0, F.substring_index(p, "/", 1)),
        "date": directory_day(p),
        "channel_no": channel_no,
        "name": name,
        "valid": valid_path(p),
    }).withColumn("appliance", appliance_label(F.col("channel_no"), F.col("name"), overrides))


def nan_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def valid_path_labels(file_path: str) -> list[Column]:
    """``house``, ``date``, ``channel_no`` and ``appliance`` of a valid path; of others they mean nothing."""
    # A valid path has exactly three segments, and its file name starts with two digits and "_".
    p = F.col(file_path)
    file_name = F.substring_index(p, "/", -1)
    channel_no = file_name.substr(1, 2)
    return [
        F.substring_index(p, "/", 1).alias("house"),
        _second_segment_day(p).alias("date"),
        channel_no.alias("channel_no"),
        appliance_label(channel_no, F.substring_index(F.substr(file_name, F.lit(4)), ".", 1)).alias("appliance"),
    ]


def label_samples(readings: DataFrame, tz: str = DEFAULT_TZ, keep_source: bool = False) -> DataFrame:
    """Label raw meter rows with house, date, channel and local time.

    NaN powers become NULL. Rows whose path does not parse are dropped (see
    :func:`malformed_rows`). With ``keep_source`` the raw ``file_path`` and
    ``timestamp`` columns are kept for audits.
    """
    cols = [
        *valid_path_labels("file_path"),
        epoch_ms_to_local("timestamp", tz).alias("ts"),
        nan_to_null("active_power").alias("active_power"),
        nan_to_null("reactive_power").alias("reactive_power"),
    ]
    if keep_source:
        cols += [F.col("file_path"), F.col("timestamp")]
    raw = readings.select("file_path", "timestamp", "active_power", "reactive_power")
    return raw.where(valid_path("file_path")).select(*cols)


def malformed_rows(readings: DataFrame) -> DataFrame:
    """Raw rows whose path lacks three segments, a date or a channel number."""
    return readings.where(~valid_path("file_path"))


def read_meter_tree(spark: SparkSession, root: str, glob: str = "*.parquet*") -> DataFrame:
    """Scan a meter file tree into the raw table (``file_path`` relative to ``root``).

    Spark lists the tree recursively and skips hidden files such as
    ``.DS_Store``; the path of each sample comes from the file metadata.
    """
    file_schema = T.StructType([f for f in METER_READINGS.fields if f.name != "file_path"])
    df = (
        spark.read.schema(file_schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .parquet(root)
    )
    # Metadata paths are URIs (file:/..., s3a://...) with escapes; keep the part under root.
    root_path = root.split("://", 1)[-1].removeprefix("file:").rstrip("/") + "/"
    uri = F.col("_metadata.file_path")
    full = F.when(F.contains(uri, F.lit("%")), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))).otherwise(uri)
    at = F.locate(root_path, full)
    rel = F.when(at > 0, F.substr(full, at + len(root_path)))
    return df.select(rel.alias("file_path"), "timestamp", "active_power", "reactive_power")


def write_staged(samples: DataFrame, store: str, max_records_per_file: int = 5_000_000,
                 partition_cols: tuple[str, ...] = ("house", "date")) -> None:
    """Write labelled samples to the staged store, replacing only touched partitions.

    The rows of a partition are brought together first, so that it gets
    few files; adaptive execution splits those of a busy house over several tasks.
    Jobs that read whole homes back partition by ``("house",)`` alone: a file for each home
    and day would hold about a thousand rows, and making it takes longer than all work on them.
    """
    (
        by_partition(samples.select(*STAGED_COLUMNS), list(partition_cols), ["house", "date"])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .options(**MANY_FOLDERS)
        .partitionBy(*partition_cols)
        .parquet(store)
    )


def read_staged(spark: SparkSession, store: str) -> DataFrame:
    """Read the staged store back, whether one full ingest or many runs filled it; house codes stay strings."""
    runs = RunStore(spark, store)
    if runs.finished:
        return runs.read("samples", STAGED).select(*STAGED_COLUMNS)
    return spark.read.schema(STAGED).parquet(store).select(*STAGED_COLUMNS)


def load_staged_houses(spark: SparkSession, store: str, houses: list[str]) -> DataFrame:
    """All staged days of the given houses; Spark prunes the other partitions."""
    df = read_staged(spark, store)
    if not houses:
        return df.limit(0)
    return df.where(F.col("house").isin(list(houses)))


def ingest(readings: DataFrame, store: str, quarantine: str | None = None, tz: str = DEFAULT_TZ,
           partition_cols: tuple[str, ...] = ("house", "date")) -> None:
    """Label every meter row and write the staged store, partitioned by house and date unless told otherwise.

    Rows with malformed paths go to ``quarantine`` (Parquet) when given.
    """
    write_staged(label_samples(readings, tz), store, partition_cols=partition_cols)
    if quarantine is not None:
        malformed_rows(readings).write.mode("overwrite").parquet(quarantine)


# --- incremental ingest -------------------------------------------------------

FILES = T.StructType([T.StructField("file_path", T.StringType())])


def new_files(readings: DataFrame, runs: RunStore) -> DataFrame:
    """Record the files of ``readings`` that no finished run has recorded, and return them."""
    files = readings.select("file_path").distinct()
    return runs.write("files", files.join(runs.read("files", FILES), "file_path", "left_anti"))


def ingest_new_files(readings: DataFrame, store: str, tz: str = DEFAULT_TZ) -> int:
    """Add files not yet recorded as ingested; return how many were added.

    A run brings whole files; ``readings`` may hold new ones only. Their rows and names become part of the store in one
    step at the end, so a run that stops anywhere has added nothing and can be started again.
    :func:`read_staged` reads the store.
    """
    runs = RunStore(readings.sparkSession, store)
    added = new_files(readings, runs)
    n_new = added.count()
    if n_new:
        samples = label_samples(readings.join(added, "file_path", "left_semi"), tz).select(*STAGED_COLUMNS)
        runs.write("samples", samples, ("house", "date"))
        runs.finish()
    return n_new
