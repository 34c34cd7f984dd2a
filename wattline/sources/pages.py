"""Saved daily weather pages: table extraction, latest-fetch selection, manifest.

Pages are rows of a table (``station, date, url, fetched_at, html``), so
extraction is a per-row projection with Spark's regular-expression and
higher-order array functions: no HTML library, no Python in the hot path.
The parser handles the observation table's flat structure (rows of cells,
tags nested inside cells, ``&nbsp;`` and other entities); nested tables and
spanning cells are not supported.
"""

from __future__ import annotations

import re
from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.catalogue import OBSERVATION_TABLE_CLASS, PAGE_HEADERS, PAGE_MISSING_MARKERS

# The entities that most cells have, with the character each stands for. All others are looked up.
ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&deg;", "°")]

DEFAULT_BASE_URL = "https://weather-history.example.invalid/history/daily"


def _table_pattern(table_class: str) -> str:
    """Tags and attribute names in any case; the class itself as written, and no longer name such as data-class."""
    cls = re.escape(table_class)
    return r"(?is)<table\b[^>]*?\sclass\s*=\s*(?-i:\"" + cls + r"\"|'" + cls + r"')[^>]*>(.*?)</table\s*>"


def observation_table(html: Column, table_class: str = OBSERVATION_TABLE_CLASS) -> Column:
    """Inner HTML of the first table whose class is exactly ``table_class``, else NULL."""
    pattern = _table_pattern(table_class)
    return F.when(html.rlike(pattern), F.regexp_extract(html, pattern, 1))


def _referred(ref: Column) -> Column:
    """The character of a named or numeric reference; unknown names stay, and numbers of no character give U+FFFD."""
    named = F.create_map(*[F.lit(x) for name, code in name2codepoint.items() for x in (f"&{name};", chr(code))], F.lit("&apos;"), F.lit("'"))
    is_hex = F.lower(F.substr(ref, F.lit(3), F.lit(1))) == "x"
    digits = F.regexp_extract(ref, r"&#[xX]?0*([0-9a-fA-F]+);", 1)
    code = F.lpad(F.when(is_hex, F.conv(digits, 16, 16)).otherwise(F.conv(digits, 10, 16)), 16, "0")
    character = (code <= "000000000010FFFF") & ~code.between("000000000000D800", "000000000000DFFF")
    numeric = F.when(character, F.decode(F.unhex(F.substr(code, F.lit(9))), "UTF-32")).otherwise("\uFFFD")
    return F.when(F.substr(ref, F.lit(2), F.lit(1)) == "#", numeric).otherwise(F.coalesce(F.try_element_at(named, ref), ref))


def cell_text(cell: Column) -> Column:
    """Visible text of an HTML cell: tags removed, entities decoded, spaces collapsed."""
    text = F.regexp_replace(cell, r"<[^>]*>", "")
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    refs = F.regexp_extract_all(text, F.lit(r"(&(?:#[xX][0-9a-fA-F]+|#[0-9]+|[A-Za-z][A-Za-z0-9]*);)"), F.lit(1))
    text = F.aggregate(F.array_remove(refs, "&amp;"), text, lambda acc, ref: F.replace(acc, ref, _referred(ref)))
    text = F.replace(text, F.lit("&amp;"), F.lit("&"))  # last, so "&amp;lt;" stays "&lt;"
    text = F.regexp_replace(text, r"[\s\x{A0}]+", " ")
    return F.regexp_replace(text, r"^ | $", "")


def _cells(fragment: Column, tag: str) -> Column:
    return F.regexp_extract_all(fragment, F.lit(rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}\s*>"), F.lit(1))


def extract_observation_rows(
    pages: DataFrame,
    table_class: str = OBSERVATION_TABLE_CLASS,
    headers: list[tuple[str, str]] | None = None,
    missing: list[str] | None = None,
    keep: tuple[str, ...] = ("station", "date", "fetched_at"),
) -> DataFrame:
    """Rows of each page's observation table as text columns, stamped from the page.

    Body rows that hold ``<td>`` cells are numbered from 0 in page order
    (``row_no``); header cells name the columns. Rows with an empty cell or a
    missing marker are dropped. Pages without the table give no rows.
    """
    headers = PAGE_HEADERS if headers is None else headers
    missing = PAGE_MISSING_MARKERS if missing is None else missing
    staged = pages.select(*keep, F.regexp_extract("html", _table_pattern(table_class), 1).alias("_table"))
    body = "coalesce(nullif(regexp_extract(_table, '(?is)<tbody\\\\b[^>]*>(.*)</tbody\\\\s*>', 1), ''), _table)"
    staged = staged.select(
        *keep,
        F.coalesce(F.transform(_cells(F.col("_table"), "th"), cell_text), F.array()).alias("_heads"),
        F.expr(f"filter(regexp_extract_all({body}, '(?is)<tr\\\\b[^>]*>(.*?)</tr\\\\s*>', 1), r -> r rlike '(?is)<td\\\\b')").alias("_rows"),
    )
    # Cells are read before rows are taken apart, and heads are never NULL: Spark would otherwise move the
    # filter below up to the pages and read all cells again for each of its terms.
    texts = F.transform("_rows", lambda row: F.transform(_cells(row, "td"), cell_text))
    rows = staged.select(*keep, "_heads", F.posexplode(texts).alias("row_no", "_cells"))
    values = []
    for header, name in headers:
        pos = F.array_position(F.col("_heads"), F.lit(header)).cast("int") - F.lit(1)
        values.append(F.get(F.col("_cells"), pos).alias(name))
    rows = rows.select(*keep, F.col("row_no").cast("bigint").alias("row_no"), *values)
    ok = None
    for _, name in headers:
        c = F.col(name)
        good = c.isNotNull() & (c != "") & ~c.isin(missing)
        ok = good if ok is None else ok & good
    return rows.where(ok)


def pages_without_table(pages: DataFrame, table_class: str = OBSERVATION_TABLE_CLASS) -> DataFrame:
    """Page rows that hold no observation table (error pages)."""
    return pages.where(observation_table(F.col("html"), table_class).isNull()).select(
        "station", "date", "url", "fetched_at")


def has_table(html: Column, table_class: str = OBSERVATION_TABLE_CLASS) -> Column:
    return html.rlike(_table_pattern(table_class))


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per (station, date), the fetch with the greatest ``fetched_at``, then greatest html.

    A ``max`` over a struct is associative, commutative and idempotent, so any
    split of the input into batches, in any order and even repeated, gives
    the same table; Spark also pre-aggregates it before the shuffle.
    """
    best = pages.groupBy("station", "date").agg(
        F.max(F.struct("fetched_at", "html", "url")).alias("_best"))
    return best.select("station", "date", "_best.url", "_best.fetched_at", "_best.html")


def page_manifest(meter_days: DataFrame, households: DataFrame, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Page address for every (station, date) with meter data in a home near the station.

    ``meter_days`` holds ``house`` and ``date`` (directory text ``yyyyMMdd``).
    """
    stations = households.where(F.col("station").isNotNull()).select("house", "station")
    days = meter_days.select("house", "date").distinct().join(stations, "house").select("station", "date").distinct()
    iso = F.concat_ws("-", F.substring("date", 1, 4), F.substring("date", 5, 2), F.substring("date", 7, 2))
    url = F.concat(F.lit(base.rstrip("/") + "/"), F.col("station"), F.lit("/date/"), iso)
    return days.select("station", "date", url.alias("url"))
