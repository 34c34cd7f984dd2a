"""Sources and sinks: page extraction, meter tree, staged store, CSV round trip."""

from __future__ import annotations

import datetime as dt
import html as htmllib
import os
from html.parser import HTMLParser

from pyspark.sql import functions as F

from tests.compare import assert_frames_equal
from tests.conftest import data_root
from wattline.catalogue import OBSERVATION_TABLE_CLASS, PAGE_HEADERS
from wattline.plans import meter_jobs as mj
from wattline.sources import meter
from wattline.sources.pages import extract_observation_rows
from wattline.sources.storage import read_csv, write_csv
from wattline.sources.tables import HOURLY_FEATURES, read_table


class _Tables(HTMLParser):
    """Brute-force parser built on the standard library: cells of the first observation table."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth, self.done, self.in_body, self.cell = 0, False, False, None
        self.heads, self.rows, self.row = [], [], None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table" and self.depth == 0 and dict(attrs).get("class") == OBSERVATION_TABLE_CLASS:
            self.depth = 1
        elif self.depth:
            if tag == "tbody":
                self.in_body = True
            elif tag == "tr":
                self.row = []
            elif tag in ("td", "th"):
                self.cell = [tag, ""]

    def handle_endtag(self, tag):
        if not self.depth or self.done:
            return
        if tag in ("td", "th") and self.cell:
            text = " ".join(self.cell[1].replace("\xa0", " ").split())
            (self.heads if self.cell[0] == "th" else self.row).append(text)
            self.cell = None
        elif tag == "tr" and self.row is not None:
            if self.row:
                self.rows.append(self.row)
            self.row = None
        elif tag == "table":
            self.done = True

    def handle_data(self, data):
        if self.cell is not None:
            self.cell[1] += data


def _brute_force(pages):
    out = []
    for p in pages:
        parser = _Tables()
        parser.feed(p["html"])
        if not parser.depth:
            continue
        names = dict(PAGE_HEADERS)
        for i, cells in enumerate(parser.rows):
            values = {names[h]: (cells[j] if j < len(cells) else None) for j, h in enumerate(parser.heads)}
            if any(v in (None, "", "N/A", "NA", "NaN", "null", "None") for v in values.values()):
                continue
            out.append((p["station"], p["date"], p["fetched_at"], i, *[values[n] for _, n in PAGE_HEADERS]))
    return out


def test_page_extraction_matches_a_real_html_parser(spark):
    pages = read_table(spark, os.path.join(data_root(), "odd"), "weather_pages")
    got = extract_observation_rows(pages)
    expected = spark.createDataFrame(_brute_force(pages.collect()), got.schema)
    assert expected.count() > 0
    assert_frames_equal(got, expected)


def test_pages_without_the_table_give_nothing(spark):
    # made-up pages: a decoy table only, and an observation table with an empty row and entities
    decoy = "<html><table class='summary-table'><tr><th>Time</th></tr><tr><td>1:00 AM</td></tr></table></html>"
    heads = "".join(f"<th>{h}</th>" for h, _ in PAGE_HEADERS)
    cells = "".join(f"<td><span>{v}</span>&nbsp;<span>x</span></td>" for v in
                    ["1:00 AM", "41&#176;", "30&#xB0;", "65", "W", "7", "0", "29.92", "0.0", "Fair &amp; Windy"])
    good = (f'<table class="{OBSERVATION_TABLE_CLASS}"><thead><tr>{heads}</tr></thead>'
            f"<tbody><tr></tr><tr>{cells}</tr></tbody></table>")
    pages = spark.createDataFrame([("S", "20211001", dt.datetime(2021, 10, 2), decoy), ("S", "20211002",
                                   dt.datetime(2021, 10, 3), good)], "station string, date string, fetched_at timestamp, html string")
    rows = extract_observation_rows(pages).collect()
    assert len(rows) == 1 and rows[0]["date"] == "20211002" and rows[0]["row_no"] == 0
    assert rows[0]["temperature"] == "41° x" and rows[0]["dew_point"] == "30° x"
    assert rows[0]["sky_condition"] == "Fair & Windy x"
    assert htmllib.unescape("&amp;") == "&"


def test_meter_tree_scan_and_staged_round_trip(spark, scratch):
    root = os.path.join(scratch, "tree")
    # made-up meter files laid out as house/day/channel, plus an OS metadata file
    rows = [("00000", "20211001", "00_total", 1633014564000, 100.0), ("00000", "20211001", "03_fridge", 1633014564000, 5.0),
            ("00001", "20211002", "01_TV", 1633100964000, 20.0)]
    for house, day, name, ts, w in rows:
        folder = os.path.join(root, house, day)
        spark.createDataFrame([(ts, w, 1.0)], "timestamp long, active_power double, reactive_power double") \
            .coalesce(1).write.mode("overwrite").parquet(os.path.join(scratch, "w", house + day + name))
        os.makedirs(folder, exist_ok=True)
        src = os.path.join(scratch, "w", house + day + name)
        part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, part), os.path.join(folder, f"{name}.parquet.gzip"))
    open(os.path.join(root, ".DS_Store"), "w").close()
    raw = meter.read_meter_tree(spark, root)
    assert sorted(r["file_path"] for r in raw.collect()) == sorted(f"{h}/{d}/{n}.parquet.gzip" for h, d, n, _, _ in rows)
    store = os.path.join(scratch, "store")
    meter.ingest(raw, store)
    back = meter.read_staged(spark, store)
    assert_frames_equal(back, meter.label_samples(raw))
    assert {r["house"] for r in back.collect()} == {"00000", "00001"}
    assert meter.load_staged_houses(spark, store, ["0"]).count() == 0


def test_incremental_ingest_survives_a_stop(spark, scratch):
    odd = os.path.join(data_root(), "odd")
    readings = read_table(spark, odd, "meter_readings")
    store = os.path.join(scratch, "store")
    first = readings.where(F.col("file_path") < "00002")
    meter.ingest_new_files(first, store)
    # a run that stopped after rewriting some partitions but before recording its files
    meter.write_staged(meter.label_samples(readings.where(F.col("file_path").startswith("00002"))), store)
    meter.ingest_new_files(readings, store)
    assert meter.ingest_new_files(readings, store) == 0
    assert_frames_equal(meter.read_staged(spark, store), mj.ingest_meter_tree(spark, odd))


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    fields = HOURLY_FEATURES.fieldNames()
    base = read_table(spark, os.path.join(data_root(), "odd"), "hourly_features").limit(3).collect()
    # made-up awkward values: padded, quoted and multi-line text, empty vs NULL, NaN, microseconds
    awkward = []
    for i, r in enumerate(base):
        d = r.asDict()
        d["condition_cat"] = ["Fair ", 'say "hi", ok', "line\nbreak"][i]
        d["wind_direction_cat"] = ["", None, " lead"][i]
        d["ap_total"] = [1e-7, float("nan"), 123456.123456789][i]
        d["datetime"] = dt.datetime(2021, 10, 1, 1, 0, 0, 123456 * (i == 0))
        awkward.append(tuple(d[f] for f in fields))
    df = spark.createDataFrame(awkward, HOURLY_FEATURES)
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    assert_frames_equal(read_csv(spark, path, HOURLY_FEATURES), df)
