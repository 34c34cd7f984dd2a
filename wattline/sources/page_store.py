"""A page table keyed by (station, date) that always holds the latest fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.sources.pages import latest_pages
from wattline.sources.storage import overwrite_partitions, read_if_exists
from wattline.sources.tables import WEATHER_PAGES

PAGE_COLUMNS = ["station", "date", "url", "fetched_at", "html"]


def merge_pages(spark: SparkSession, batch: DataFrame, table: str, batch_id: int | None = None) -> None:
    """Upsert a batch of fetches: per (station, date) the latest fetch wins.

    Only the date partitions the batch touches are read and rewritten. The
    winner is a ``max`` over (fetched_at, html), so batches merge in any
    order, an older fetch arriving late never replaces a newer one, and
    merging the same batch again changes nothing. A stream passes its ``batch_id``, so that
    a batch that stopped half-way is completed when it runs again.
    """
    incoming = latest_pages(batch.select(*PAGE_COLUMNS))
    current = read_if_exists(spark, table, WEATHER_PAGES)
    if current is not None:
        touched = incoming.select("date").distinct()
        existing = current.select(*PAGE_COLUMNS).join(touched, "date", "left_semi")
        incoming = latest_pages(existing.unionByName(incoming))
    overwrite_partitions(incoming.select(*PAGE_COLUMNS), table, ["date"], batch_id)


def read_page_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(WEATHER_PAGES).parquet(table).select(*PAGE_COLUMNS)
