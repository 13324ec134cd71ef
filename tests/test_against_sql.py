"""Every report against the SQL that states what it returns."""

import os

import pytest

from gridtally.plans import daily_sql as D
from gridtally.plans import energy_reports as er
from gridtally.plans import store_reports as sr
from gridtally.plans import job_sql as J
from gridtally.plans import sample_reports as tr
from gridtally.plans import store_sql as S
from tests.helpers import assert_same_rows, duck

CASES = [
    (er.daily_energy_report, D.DAILY_ENERGY_SQL),
    (er.hybrid_daily_energy_report, D.HYBRID_DAILY_ENERGY_SQL),
    (er.family_daily_energy_report, D.FAMILY_DAILY_ENERGY_SQL),
    (er.daily_energy_5kw_report, D.DAILY_ENERGY_CAPACITY_5KW_SQL),
    (er.daily_rollup_wh_report, D.DAILY_ROLLUP_WH_SQL),
    (er.pv_energy_report, D.PV_ENERGY_PER_DAY_SQL),
    (er.import_export_report, D.IMPORT_EXPORT_PER_DAY_SQL),
    (er.inverter_output_report, D.INVERTER_OUTPUT_PER_DAY_SQL),
    (er.energy_balance_report, D.ENERGY_BALANCE_SQL),
    (er.round_to_kwh_report, D.ROUND_TO_KWH_SQL),
    (er.record_keys_report, D.RECORD_KEYS_SQL),
    (er.tag_totals_report, D.TAG_TOTALS_SQL),
    (er.negative_balance_days_report, D.NEGATIVE_BALANCE_DAYS_SQL),
    (er.fleet_daily_energy_report, D.FLEET_DAILY_ENERGY_SQL),
    (er.counters_to_wh_report, S.COUNTERS_TO_WH_SQL),
    (er.sample_gaps_report, D.SAMPLE_GAPS_SQL),
    (er.capped_gaps_report, D.CAPPED_GAPS_SQL),
    (er.counter_steps_report, D.COUNTER_STEPS_SQL),
    (er.masked_dips_report, D.MASKED_DIPS_SQL),
    (er.masked_recoveries_report, D.MASKED_RECOVERIES_SQL),
    (er.step_ceilings_report, D.STEP_CEILINGS_SQL),
    (er.ordered_series_report, D.ORDERED_SERIES_SQL),
    (er.last_samples_report, D.LAST_SAMPLES_SQL),
    (er.logging_interval_report, D.LOGGING_INTERVAL_SQL),
    (er.outage_gaps_report, D.OUTAGE_GAPS_SQL),
    (er.device_intervals_report, D.DEVICE_INTERVALS_SQL),
    (er.counter_fault_counts_report, D.COUNTER_FAULT_COUNTS_SQL),
    (sr.load_samples_report, S.LOAD_SAMPLES_SQL),
    (sr.local_date_hour_report, S.LOCAL_DATE_HOUR_SQL),
    (sr.daylight_samples_report, S.DAYLIGHT_SAMPLES_SQL),
    (sr.family_filter_report, S.FAMILY_FILTER_SQL),
    (sr.time_window_filter_report, S.TIME_WINDOW_FILTER_SQL),
    (sr.project_telemetry_fields_report, S.PROJECT_TELEMETRY_FIELDS_SQL),
    (sr.singleton_batch_guard_report, S.SINGLETON_BATCH_GUARD_SQL),
    (sr.future_clock_samples_report, S.FUTURE_CLOCK_SAMPLES_SQL),
    (sr.duplicate_sample_report, S.DUPLICATE_SAMPLE_REPORT_SQL),
    (sr.successful_runs_report, S.SUCCESSFUL_RUNS_SQL),
    (sr.resume_point_report, S.RESUME_POINT_SQL),
    (sr.run_day_bounds_report, S.RUN_DAY_BOUNDS_SQL),
    (sr.batch_extent_report, S.BATCH_EXTENT_SQL),
    (sr.checkpoint_lag_report, S.CHECKPOINT_LAG_SQL),
    (sr.late_samples_missed_report, S.LATE_SAMPLES_MISSED_SQL),
    (sr.run_health_daily_report, S.RUN_HEALTH_DAILY_SQL),
    (sr.run_log_record_report, S.RUN_LOG_RECORD_SQL),
    (sr.stored_device_totals_report, S.STORED_DEVICE_TOTALS_SQL),
    (sr.duplicate_stored_keys_report, S.DUPLICATE_STORED_KEYS_SQL),
    (sr.stored_totals_for_batch_report, S.STORED_TOTALS_FOR_BATCH_SQL),
    (sr.union_old_new_totals_report, S.UNION_OLD_NEW_TOTALS_SQL),
    (sr.merge_additive_totals_report, S.MERGE_ADDITIVE_TOTALS_SQL),
    (sr.totals_reconciliation_report, S.TOTALS_RECONCILIATION_SQL),
    (tr.curate_samples_report, J.CURATE_SAMPLES_SQL),
    (tr.hourly_rollup_report, J.HOURLY_ROLLUP_SQL),
    (tr.relative_yield_report, J.RELATIVE_YIELD_SQL),
    (tr.repair_clocks_report, J.REPAIR_CLOCKS_SQL),
    (tr.metered_energy_report, J.METERED_ENERGY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, folder, fn, sql):
    path = os.path.join(data_dir, folder)
    if not os.path.exists(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    assert_same_rows(fn(spark, path), duck(path, sql))
