"""Every job that has a SQL statement of its result must agree with it.

The statements run in DuckDB over the same tables, at a small scale and on
the dirty ``odd`` copy (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_root
from wattline.plans import energy_jobs as ej
from wattline.plans import feature_jobs as fj
from wattline.plans import meter_jobs as mj
from wattline.plans import profile_jobs as pj
from wattline.plans import weather_jobs as wj

CASES = {
    "daily_energy_per_house": (ej.daily_energy, ej.DAILY_ENERGY_SQL),
    "appliance_daily_energy": (ej.appliance_daily_energy, ej.APPLIANCE_DAILY_ENERGY_SQL),
    "hourly_load_profile": (ej.hourly_load_profile, ej.HOURLY_LOAD_PROFILE_SQL),
    "weekday_weekend_profile": (ej.weekday_weekend_profile, ej.WEEKDAY_WEEKEND_PROFILE_SQL),
    "peak_hour_per_day": (ej.peak_hour_per_day, ej.PEAK_HOUR_PER_DAY_SQL),
    "appliance_energy_share": (ej.appliance_energy_share, ej.APPLIANCE_ENERGY_SHARE_SQL),
    "appliance_daily_on_hours": (ej.appliance_daily_on_hours, ej.APPLIANCE_DAILY_ON_HOURS_SQL),
    "hourly_anomalies": (ej.hourly_anomalies, ej.HOURLY_ANOMALIES_SQL),
    "monthly_energy_by_building_type": (ej.monthly_energy_by_building_type, ej.MONTHLY_ENERGY_BY_BUILDING_TYPE_SQL),
    "area_peak_demand": (ej.area_peak_demand, ej.AREA_PEAK_DEMAND_SQL),
    "house_profile_similarity": (pj.house_profile_similarity, pj.HOUSE_PROFILE_SIMILARITY_SQL),
    "epoch_to_local": (mj.epoch_to_local, mj.EPOCH_TO_LOCAL_SQL),
    "hourly_channel_mean": (mj.hourly_channel_mean, mj.HOURLY_CHANNEL_MEAN_SQL),
    "dense_hourly_grid": (mj.dense_hourly_grid, mj.DENSE_HOURLY_GRID_SQL),
    "widen_channels": (mj.widen_channels, mj.WIDEN_CHANNELS_SQL),
    "calendar_features": (mj.calendar_features, mj.CALENDAR_FEATURES_SQL),
    "on_off_indicator": (mj.on_off_indicator, mj.ON_OFF_INDICATOR_SQL),
    "ingest_meter_tree": (mj.ingest_meter_tree, mj.INGEST_METER_TREE_SQL),
    "incremental_meter_ingest": (mj.incremental_meter_ingest, mj.INGEST_METER_TREE_SQL),
    "load_staged_house": (mj.load_staged_house, mj.LOAD_STAGED_HOUSE_SQL),
    "meter_path_columns": (mj.meter_path_columns, mj.METER_PATH_COLUMNS_SQL),
    "quarantine_bad_readings": (mj.quarantine_bad_readings, mj.QUARANTINE_BAD_READINGS_SQL),
    "duplicate_readings": (mj.duplicate_readings, mj.DUPLICATE_READINGS_SQL),
    "late_readings": (mj.late_readings, mj.LATE_READINGS_SQL),
    "unknown_channels": (mj.unknown_channels, mj.UNKNOWN_CHANNELS_SQL),
    "meter_coverage_report": (mj.meter_coverage_report, mj.METER_COVERAGE_REPORT_SQL),
    "reading_gaps": (mj.reading_gaps, mj.READING_GAPS_SQL),
    "sampling_interval_report": (mj.sampling_interval_report, mj.SAMPLING_INTERVAL_REPORT_SQL),
    "standby_power": (mj.standby_power, mj.STANDBY_POWER_SQL),
    "appliance_standby_energy": (mj.appliance_standby_energy, mj.APPLIANCE_STANDBY_ENERGY_SQL),
    "appliance_usage_sessions": (mj.appliance_usage_sessions, mj.APPLIANCE_USAGE_SESSIONS_SQL),
    "parse_clock": (wj.parse_clock_times, wj.PARSE_CLOCK_SQL),
    "parse_unit_integers": (wj.parse_unit_integers, wj.PARSE_UNIT_INTEGERS_SQL),
    "parse_pressure": (wj.parse_pressure, wj.PARSE_PRESSURE_SQL),
    "signed_weather_values": (wj.signed_weather_values, wj.SIGNED_WEATHER_VALUES_SQL),
    "day_coverage": (wj.day_coverage, wj.DAY_COVERAGE_SQL),
    "rows_of_day_class": (wj.rows_of_day_class, wj.ROWS_OF_DAY_CLASS_SQL),
    "readings_per_hour": (wj.readings_per_hour, wj.READINGS_PER_HOUR_SQL),
    "expected_slots": (wj.expected_slots, wj.EXPECTED_SLOTS_SQL),
    "reconcile_short_days": (wj.reconcile_short_days, wj.RECONCILE_SHORT_DAYS_SQL),
    "first_per_hour": (wj.first_per_hour, wj.FIRST_PER_HOUR_SQL),
    "drop_incomplete_rows": (wj.drop_incomplete_rows, wj.DROP_INCOMPLETE_ROWS_SQL),
    "weather_gap_report": (wj.weather_gap_report, wj.WEATHER_GAP_REPORT_SQL),
    "midnight_gap_audit": (wj.midnight_gap_audit, wj.MIDNIGHT_GAP_AUDIT_SQL),
    "clean_weather": (wj.clean_weather, wj.CLEAN_WEATHER_SQL),
    "page_manifest": (wj.page_manifest, wj.PAGE_MANIFEST_SQL),
    "latest_weather_pages": (wj.latest_weather_pages, wj.LATEST_WEATHER_PAGES_SQL),
    "station_coverage": (wj.station_coverage, wj.STATION_COVERAGE_SQL),
    "reference_integrity_report": (wj.reference_integrity_report, wj.REFERENCE_INTEGRITY_REPORT_SQL),
    "missing_profile": (fj.missing_profile, fj.MISSING_PROFILE_SQL),
    "forward_fill_day": (fj.forward_fill_day, fj.FORWARD_FILL_DAY_SQL),
    "backward_fill_series": (fj.backward_fill_series, fj.BACKWARD_FILL_SERIES_SQL),
    "day_offset_values": (fj.day_offset_values, fj.DAY_OFFSET_VALUES_SQL),
    "lag_features": (fj.lag_features, fj.LAG_FEATURES_SQL),
    "rolling_24h_mean": (fj.rolling_24h_mean, fj.ROLLING_24H_MEAN_SQL),
    "saved_flag_disagreement": (fj.saved_flag_disagreement, fj.SAVED_FLAG_DISAGREEMENT_SQL),
    "feature_csv_round_trip": (fj.feature_csv_round_trip, fj.FEATURE_CSV_ROUND_TRIP_SQL),
    "impute_adjacent": (fj.impute_adjacent, fj.IMPUTE_ADJACENT_SQL),
    "impute_nearest_day": (fj.impute_nearest_day, fj.IMPUTE_NEAREST_DAY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root(), scale)
    assert_same(job(spark, data_dir), sql, data_dir)
