"""File trees under odd folder names, runs given only new files, and page cells with references."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wattline.sources import meter, pages
from wattline.sources.tables import WEATHER_PAGES


def _rows(path, *times):
    return [(path, t, 1.5, None) for t in times]


SCHEMA = "file_path string, timestamp long, active_power double, reactive_power double"
DAY = 1635724800000  # 2021-11-01 in Seoul, from 09:00


def test_runs_given_only_new_files_equal_one_full_ingest(spark, scratch):
    files = [_rows("00001/20211101/00_total.parquet.gzip", DAY, DAY + 1000), _rows("00001/20211101/01_TV.parquet.gzip", DAY), _rows("00002/20211101/00_total.parquet.gzip", DAY)]
    for rows in (files[0], files[1], files[2] + files[0]):
        meter.ingest_new_files(spark.createDataFrame(rows, SCHEMA), f"{scratch}/parts")
    meter.ingest(spark.createDataFrame(sum(files, []), SCHEMA), f"{scratch}/whole")
    whole, parts = (sorted(map(str, meter.read_staged(spark, f"{scratch}/{x}").collect())) for x in ("whole", "parts"))
    assert parts == whole and len(whole) == 4


def test_tree_under_a_folder_with_blanks_and_quotes(spark, scratch):
    root = f"{scratch}/my meters' data+1"
    folder = f"{root}/00001/20211101"
    os.makedirs(folder)
    spark.createDataFrame([(DAY, 2.0, 0.1)], "timestamp long, active_power double, reactive_power double").toPandas().to_parquet(f"{folder}/00_total.parquet.gzip")
    assert [r["file_path"] for r in meter.read_meter_tree(spark, root).collect()] == ["00001/20211101/00_total.parquet.gzip"]


def test_only_the_exact_class_matches(spark):
    page = lambda attribute: f"<TABLE {attribute}><tr><td>1</td></tr></TABLE>"
    found = {a: None for a in ('class="obs day"', "CLASS = 'obs day'", 'class="OBS day"', 'data-class="obs day"', 'id="x" class="obs day"')}
    table = spark.createDataFrame([(a, page(a)) for a in found], "a string, html string")
    got = {r["a"] for r in table.where(pages.observation_table(F.col("html"), "obs day").isNotNull()).collect()}
    assert got == {'class="obs day"', "CLASS = 'obs day'", 'id="x" class="obs day"'}


def test_references_in_cells(spark):
    cells = {"5&nbsp;&ordm;F": "5 ºF", "&#x1F600;&#128512;": "😀😀", "&#176;&#xB0;": "°°", "&amp;lt; &lt;": "&lt; <", "&unknown; &apos;": "&unknown; '", "&#xD800;&#9999999999;": "\ufffd\ufffd"}
    got = {r["x"]: r["y"] for r in spark.createDataFrame([(c,) for c in cells], "x string").select("x", pages.cell_text(F.col("x")).alias("y")).collect()}
    assert got == cells


def test_each_cell_of_a_page_is_read_once(spark):
    rows = pages.extract_observation_rows(spark.createDataFrame([], WEATHER_PAGES))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("</td") == 1
