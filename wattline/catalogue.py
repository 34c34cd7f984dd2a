"""Household channel catalogue and other fixed domain values.

The catalogue decides which meter channels reach the hourly feature table,
what their columns are called and which of them get an on/off flag.
"""

from __future__ import annotations

# Meter channel labels that reach the feature table, in output order, with the
# column suffix each one gets (``ap_<suffix>``, ``rp_<suffix>``, ``i_<suffix>``).
CHANNELS: list[tuple[str, str]] = [
    ("total", "total"),
    ("TV", "tv"),
    ("washing-machine", "washing_machine"),
    ("rice-cooker", "rice_cooker"),
    ("water-purifier", "water_purifier"),
    ("microwave", "microwave"),
    ("kimchi-fridge", "kimchi_fridge"),
]

# The whole-house channel; every other catalogue channel is an appliance.
TOTAL = "total"

# Column suffixes of the appliances that carry an on/off flag (all but total).
FLAGGED = [suffix for label, suffix in CHANNELS if label != TOTAL]

# Channel numbers whose label is fixed whatever the file name says.
CHANNEL_OVERRIDES: dict[str, str] = {"03": "fridge_1", "05": "fridge_2"}

# An appliance is "on" in an hour when its mean active power exceeds this (W).
ON_THRESHOLD_W = 15.0

# Local time zone of the meters when a home does not say otherwise.
DEFAULT_TZ = "Asia/Seoul"

# Class attribute of the observation table on a saved daily weather page.
OBSERVATION_TABLE_CLASS = "mat-table cdk-table mat-sort ng-star-inserted"

# Header cells of the observation table and the raw weather column each fills.
PAGE_HEADERS: list[tuple[str, str]] = [
    ("Time", "obs_time"),
    ("Temperature", "temperature"),
    ("Dew Point", "dew_point"),
    ("Humidity", "humidity"),
    ("Wind", "wind"),
    ("Wind Speed", "wind_speed"),
    ("Wind Gust", "wind_gust"),
    ("Pressure", "pressure"),
    ("Precip.", "precip"),
    ("Condition", "sky_condition"),
]

# Cell texts that mean "missing" on an extracted page row.
PAGE_MISSING_MARKERS = ["N/A", "NA", "NaN", "null", "None"]

# Cell texts that a CSV reader treats as missing by default (compared after
# trimming, case-sensitively); used to drop incomplete exported weather rows.
CSV_MISSING_MARKERS = [
    "N/A", "n/a", "NA", "#N/A", "#NA", "NaN", "nan", "-NaN", "-nan", "NULL",
    "null", "None", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
    "#N/A N/A",
]

# Raw weather columns in export order.
WEATHER_RAW_COLUMNS = [
    "station", "date", "row_no", "obs_time", "temperature", "dew_point",
    "humidity", "wind", "wind_speed", "wind_gust", "pressure", "precip",
    "sky_condition",
]


def ap(suffix: str) -> str:
    return f"ap_{suffix}"


def rp(suffix: str) -> str:
    return f"rp_{suffix}"


def flag(suffix: str) -> str:
    return f"i_{suffix}"


def power_columns() -> list[str]:
    """The 14 hourly power columns in feature-table order."""
    out: list[str] = []
    for _, suffix in CHANNELS:
        out += [ap(suffix), rp(suffix)]
    return out
