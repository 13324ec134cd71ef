"""DuckDB SQL stating what the store reports return.

Views are named after the tables (``inverter_samples``, ``energy_totals``,
``run_log``).  Local times use ``timezone('Asia/Kolkata', ...)``.
"""

from __future__ import annotations

from gridtally.plans.daily_sql import daily_sql

_NAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
_READINGS = ("PAC", "CT_POWER", "PV1_POWER", "ENERGY_EXP_OUT", "ENERGY_EXP_IN", "ENERGY_TODAY_AC")
_LOCAL = "timezone('Asia/Kolkata', {c})"

LOAD_SAMPLES_SQL = (
    "SELECT seq, Topic, createdAt, timezone('Asia/Kolkata', createdAt) AS createdAt_local, "
    + ", ".join(_NAN.format(c=c) for c in _READINGS)
    + " FROM inverter_samples"
)

LOCAL_DATE_HOUR_SQL = (
    "SELECT seq, createdAt, CAST(timezone('Asia/Kolkata', createdAt) AS DATE) AS Date,"
    " CAST(hour(timezone('Asia/Kolkata', createdAt)) AS INTEGER) AS hour FROM inverter_samples"
)

DAYLIGHT_SAMPLES_SQL = (
    "SELECT seq, Topic, createdAt, CAST(timezone('Asia/Kolkata', createdAt) AS DATE) AS Date,"
    " CAST(hour(timezone('Asia/Kolkata', createdAt)) AS INTEGER) AS hour FROM inverter_samples"
    " WHERE hour(timezone('Asia/Kolkata', createdAt)) >= 5 AND hour(timezone('Asia/Kolkata', createdAt)) < 19"
)

FAMILY_FILTER_SQL = "SELECT seq, Topic, createdAt FROM inverter_samples WHERE starts_with(Topic, 'QXOG')"

TIME_WINDOW_FILTER_SQL = (
    "SELECT seq, Topic, createdAt FROM inverter_samples"
    " WHERE createdAt >= TIMESTAMPTZ '2026-03-05 00:00:00+00' AND createdAt <= TIMESTAMPTZ '2026-03-06 12:00:00+00'"
)

PROJECT_TELEMETRY_FIELDS_SQL = (
    "SELECT seq, Topic, createdAt, PAC, CT_POWER, PV1_POWER, ENERGY_EXP_OUT, ENERGY_EXP_IN, ENERGY_TODAY_AC"
    " FROM inverter_samples"
)

COUNTERS_TO_WH_SQL = (
    "SELECT seq,"
    " CASE WHEN isnan(ENERGY_TODAY_AC) THEN NULL ELSE ENERGY_TODAY_AC END * CAST(1000 AS DOUBLE) AS OP_Wh,"
    " CASE WHEN isnan(ENERGY_EXP_IN) THEN NULL ELSE ENERGY_EXP_IN END * CAST(1000 AS DOUBLE) AS Grid_to_load_Wh,"
    " CASE WHEN isnan(ENERGY_EXP_OUT) THEN NULL ELSE ENERGY_EXP_OUT END * CAST(1000 AS DOUBLE) AS PV_to_grid_Wh"
    " FROM inverter_samples"
)

SINGLETON_BATCH_GUARD_SQL = (
    "WITH b AS (SELECT Topic AS batch, seq, createdAt FROM inverter_samples"
    " WHERE starts_with(Topic, 'QXOG') AND CAST(timezone('UTC', createdAt) AS DATE) = DATE '2026-03-10')"
    " SELECT batch, seq, createdAt FROM b WHERE batch IN (SELECT batch FROM b GROUP BY batch HAVING count(*) <> 1)"
)

FUTURE_CLOCK_SAMPLES_SQL = (
    "SELECT Topic, count(*) FILTER (WHERE createdAt > ingestedAt) AS ahead_rows, count(*) AS total_rows,"
    " max((epoch_us(createdAt) - epoch_us(ingestedAt)) / CAST(1e6 AS DOUBLE)) AS max_lead_s"
    " FROM inverter_samples WHERE Topic IS NOT NULL GROUP BY Topic"
    " HAVING count(*) FILTER (WHERE createdAt > ingestedAt) > 0"
)

DUPLICATE_SAMPLE_REPORT_SQL = (
    "WITH i AS (SELECT Topic, createdAt FROM inverter_samples GROUP BY Topic, createdAt"
    " HAVING count(DISTINCT seq) >= 2)"
    " SELECT s.Topic, count(*) AS rows, count(*) - count(DISTINCT seq) AS redelivered,"
    " coalesce(max(x.n), 0) AS shared_instants"
    " FROM inverter_samples s LEFT JOIN (SELECT Topic, count(*) AS n FROM i GROUP BY Topic) x"
    " ON s.Topic IS NOT DISTINCT FROM x.Topic GROUP BY s.Topic"
)

SUCCESSFUL_RUNS_SQL = "SELECT * FROM run_log WHERE type = 'OnGrid_report_metrics_log' AND status = 'success'"

_RESUME = (
    "SELECT coalesce(max(endtime), TIMESTAMPTZ '2026-03-09 18:29:59+00') AS resume_at FROM run_log"
    " WHERE type = 'OnGrid_report_metrics_log' AND status = 'success'"
)

RESUME_POINT_SQL = _RESUME

RUN_DAY_BOUNDS_SQL = (
    "SELECT run_date,"
    " timezone('Asia/Kolkata', CAST(run_date - INTERVAL 1 DAY AS DATE) + TIME '23:59:59') AS lower_at,"
    " timezone('Asia/Kolkata', run_date + TIME '23:59:59') AS upper_at"
    " FROM (SELECT DISTINCT CAST(timezone('Asia/Kolkata', insert_datetime) AS DATE) AS run_date FROM run_log)"
)

BATCH_EXTENT_SQL = (
    f"WITH c AS ({_RESUME}) SELECT count(*) AS rows, min(createdAt) AS first_at, max(createdAt) AS last_at"
    " FROM inverter_samples, c WHERE starts_with(Topic, 'QXOG') AND createdAt >= c.resume_at"
    " AND createdAt <= TIMESTAMPTZ '2026-03-10 18:29:59+00'"
)

CHECKPOINT_LAG_SQL = (
    f"WITH c AS ({_RESUME}), s AS (SELECT createdAt FROM inverter_samples WHERE starts_with(Topic, 'QXOG'))"
    " SELECT c.resume_at, (SELECT max(createdAt) FROM s) AS latest_created,"
    " (epoch_us((SELECT max(createdAt) FROM s)) - epoch_us(c.resume_at)) / CAST(1e6 AS DOUBLE) AS lag_s,"
    " (SELECT count(*) FROM s WHERE createdAt >= c.resume_at"
    " AND createdAt <= TIMESTAMPTZ '2026-03-10 18:29:59+00') AS pending_rows FROM c"
)

LATE_SAMPLES_MISSED_SQL = (
    f"WITH c AS ({_RESUME}), t AS (SELECT min(insert_datetime) AS t FROM run_log, c"
    " WHERE type = 'OnGrid_report_metrics_log' AND status = 'success' AND endtime = c.resume_at)"
    " SELECT Topic, count(*) AS missed, min(createdAt) AS first_missed,"
    " max((epoch_us(ingestedAt) - epoch_us(createdAt)) / CAST(1e6 AS DOUBLE)) AS max_delay_s"
    " FROM inverter_samples, c, t WHERE starts_with(Topic, 'QXOG') AND createdAt < c.resume_at"
    " AND ingestedAt > t.t GROUP BY Topic"
)

RUN_HEALTH_DAILY_SQL = (
    "SELECT CAST(timezone('Asia/Kolkata', insert_datetime) AS DATE) AS day, count(*) AS runs,"
    " count(*) FILTER (WHERE status = 'failure') AS failures, median(run_time) AS median_run_time,"
    " max(run_time) AS max_run_time, max(endtime) FILTER (WHERE status = 'success') AS last_endtime"
    " FROM run_log GROUP BY 1"
)

RUN_LOG_RECORD_SQL = daily_sql(
    ", b AS (SELECT Topic, createdAt, CAST(timezone('Asia/Kolkata', createdAt) AS DATE) AS d,"
    " hour(timezone('Asia/Kolkata', createdAt)) AS h FROM inverter_samples WHERE starts_with(Topic, 'QXOG'))"
    " SELECT d AS batch_date, min(createdAt) AS starttime, max(createdAt) AS endtime,"
    " '(' || count(DISTINCT Topic) FILTER (WHERE h >= 5 AND h < 19) || ', 12)' AS shape,"
    " 'OnGrid_report_metrics_log' AS type, 'success' AS status, CAST(NULL AS VARCHAR) AS error,"
    " CAST(0 AS DOUBLE) AS run_time, timezone('Asia/Kolkata', CAST(d + INTERVAL 1 DAY AS TIMESTAMP)) AS insert_datetime"
    " FROM b WHERE d BETWEEN DATE '2026-03-07' AND DATE '2026-03-10' GROUP BY d"
)

STORED_DEVICE_TOTALS_SQL = (
    "SELECT Topic, count(DISTINCT Date) AS days, count(*) AS stored_rows, min(Date) AS first_date,"
    " max(Date) AS last_date, sum(PV_kWh) AS PV_kWh, sum(OP_kWh) AS OP_kWh, sum(Grid_to_load_kWh) AS Grid_to_load_kWh,"
    " sum(PV_to_grid_kWh) AS PV_to_grid_kWh, sum(PV_to_load_kWh) AS PV_to_load_kWh,"
    " sum(Total_Load_kWh) AS Total_Load_kWh FROM energy_totals GROUP BY Topic"
)

DUPLICATE_STORED_KEYS_SQL = (
    "SELECT key, count(*) AS rows, list_sort(list(id)) AS ids, min(insert_datetime) AS first_insert"
    " FROM energy_totals WHERE key IS NOT NULL GROUP BY key HAVING count(*) >= 2"
)

_NEW = (
    ", new AS (SELECT Topic, Date, PV_kWh, OP_kWh, Grid_to_load_kWh, PV_to_grid_kWh, PV_to_load_kWh, Total_Load_kWh,"
    " 'solar' AS solar_flag, TIMESTAMPTZ '2026-03-11 00:00:00+00' AS insert_datetime, 'OnGrid_report_metrics' AS type,"
    " Topic || '_' || strftime(Date, '%Y-%m-%d') || '_solar_qx' AS key FROM daily),"
    " old AS (SELECT * FROM energy_totals WHERE type = 'OnGrid_report_metrics' AND key IN (SELECT key FROM new))"
)

STORED_TOTALS_FOR_BATCH_SQL = daily_sql(_NEW + " SELECT * FROM old")

UNION_OLD_NEW_TOTALS_SQL = daily_sql(
    _NEW
    + " SELECT id, Topic, Date, PV_kWh, OP_kWh, Grid_to_load_kWh, PV_to_grid_kWh, PV_to_load_kWh, Total_Load_kWh,"
    " solar_flag, insert_datetime, type, key, note, 0 AS origin FROM old UNION ALL"
    " SELECT CAST(NULL AS BIGINT), Topic, Date, PV_kWh, OP_kWh, Grid_to_load_kWh, PV_to_grid_kWh, PV_to_load_kWh,"
    " Total_Load_kWh, solar_flag, insert_datetime, type, key, CAST(NULL AS VARCHAR), 1 FROM new"
)

_FIRST = "arg_min({c}, struct_pack(o := origin, t := insert_datetime, i := id)) FILTER (WHERE {c} IS NOT NULL) AS {c}"
MERGE_ADDITIVE_TOTALS_SQL = daily_sql(
    _NEW
    + ", u AS (SELECT *, 0 AS origin FROM old UNION ALL BY NAME SELECT *, 1 AS origin FROM new)"
    " SELECT "
    + _FIRST.format(c="id")
    + ", "
    + _FIRST.format(c="Topic")
    + ", "
    + _FIRST.format(c="Date")
    + ", "
    + ", ".join(
        f"coalesce(sum({c}), 0) AS {c}"
        for c in ("PV_kWh", "OP_kWh", "Grid_to_load_kWh", "PV_to_grid_kWh", "PV_to_load_kWh", "Total_Load_kWh")
    )
    + ", "
    + ", ".join(_FIRST.format(c=c) for c in ("solar_flag", "insert_datetime", "type"))
    + ", key, "
    + _FIRST.format(c="note")
    + " FROM u GROUP BY key"
)

TOTALS_RECONCILIATION_SQL = daily_sql(
    ", s AS (SELECT Topic, Date, count(*) AS stored_rows, sum(PV_kWh) AS a, sum(OP_kWh) AS b,"
    " sum(Grid_to_load_kWh) AS c, sum(PV_to_grid_kWh) AS d, sum(PV_to_load_kWh) AS e, sum(Total_Load_kWh) AS f"
    " FROM energy_totals GROUP BY Topic, Date)"
    " SELECT s.Topic, s.Date, stored_rows, a - PV_kWh AS d_PV_kWh, b - OP_kWh AS d_OP_kWh,"
    " c - Grid_to_load_kWh AS d_Grid_to_load_kWh, d - PV_to_grid_kWh AS d_PV_to_grid_kWh,"
    " e - PV_to_load_kWh AS d_PV_to_load_kWh, f - Total_Load_kWh AS d_Total_Load_kWh"
    " FROM s JOIN daily ON s.Topic = daily.Topic AND s.Date = daily.Date"
)


MERGED_COLUMNS = (
    "Topic, Date, PV_kWh, OP_kWh, Grid_to_load_kWh, PV_to_grid_kWh, PV_to_load_kWh, Total_Load_kWh,"
    " solar_flag, insert_datetime, type, key, id, note"
)


def _merge_select(new_rows: str) -> str:
    """CTEs new/old/u over ``new_rows`` (a daily CTE) and the merged rows."""
    return (
        _NEW.replace("FROM daily)", f"FROM {new_rows})")
        + ", u AS (SELECT *, 0 AS origin FROM old UNION ALL BY NAME SELECT *, 1 AS origin FROM new)"
        + ", merged AS (SELECT "
        + ", ".join(_FIRST.format(c=c) for c in ("id", "Topic", "Date"))
        + ", "
        + ", ".join(
            f"coalesce(sum({c}), 0) AS {c}"
            for c in ("PV_kWh", "OP_kWh", "Grid_to_load_kWh", "PV_to_grid_kWh", "PV_to_load_kWh", "Total_Load_kWh")
        )
        + ", "
        + ", ".join(_FIRST.format(c=c) for c in ("solar_flag", "insert_datetime", "type"))
        + ", key, "
        + _FIRST.format(c="note")
        + " FROM u GROUP BY key)"
    )


def _batch_pre(lower: str, upper: str) -> str:
    return (
        f"c AS ({lower}), batch AS (SELECT s.* FROM inverter_samples s, c WHERE starts_with(Topic, 'QXOG')"
        f" AND createdAt >= c.resume_at AND createdAt <= {upper}), "
    )


_UPPER = "TIMESTAMPTZ '2026-03-10 18:29:59+00'"
_COLD = "SELECT TIMESTAMPTZ '2026-03-09 18:29:59+00' AS resume_at"
_WINDOW_LO = "SELECT TIMESTAMPTZ '2026-03-08 18:30:00+00' AS resume_at"


def _run_sql(lower: str, select: str) -> str:
    return daily_sql(
        _merge_select("daily") + select,
        pre=_batch_pre(lower, _UPPER),
        source="batch",
        where="AND (SELECT count(*) FROM batch) <> 1",
    )


INCREMENTAL_ENERGY_RUN_SQL = _run_sql(_RESUME, f" SELECT {MERGED_COLUMNS} FROM merged")
COLD_START_RUN_SQL = _run_sql(_COLD, f" SELECT {MERGED_COLUMNS} FROM merged")
FIXED_WINDOW_RUN_SQL = _run_sql(_WINDOW_LO, f" SELECT {MERGED_COLUMNS} FROM merged")
RERUN_AFTER_STOP_SQL = _run_sql(
    _RESUME,
    f" SELECT {MERGED_COLUMNS} FROM energy_totals WHERE key IS NULL OR key NOT IN (SELECT key FROM merged)"
    f" UNION ALL SELECT {MERGED_COLUMNS} FROM merged",
)


LOCAL_TIME_COLUMNS_SQL = (
    "SELECT timezone('Asia/Kolkata', date_trunc('second', starttime)) AS starttime_local,"
    " CAST(NULL AS TIMESTAMP) AS endtime_local, insert_datetime FROM run_log"
)

LOCALIZE_LOG_TIMES_SQL = (
    "SELECT strftime(timezone('UTC', insert_datetime), '%Y-%m-%d %H:%M:%S')"
    " || CASE WHEN run_time > 1 THEN '+02:00' ELSE '' END AS t,"
    " date_trunc('second', insert_datetime) - CASE WHEN run_time > 1 THEN INTERVAL 2 HOUR"
    " ELSE INTERVAL 330 MINUTE END AS at FROM run_log"
)

APPEND_RUN_LOG_SQL = (
    "SELECT starttime - INTERVAL 330 MINUTE AS starttime, endtime - INTERVAL 330 MINUTE AS endtime,"
    " shape, type, status, error, run_time, insert_datetime - INTERVAL 330 MINUTE AS insert_datetime FROM run_log"
)

APPEND_SAMPLES_SQL = (
    "SELECT seq, Topic, createdAt, PAC, CT_POWER, PV1_POWER, ENERGY_EXP_OUT, ENERGY_EXP_IN, ENERGY_TODAY_AC,"
    " ingestedAt, status_text FROM inverter_samples WHERE starts_with(Topic, 'QXOG')"
)

UPSERT_TOTALS_BY_KEY_SQL = (
    "WITH base AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY id) AS rn"
    " FROM energy_totals WHERE Date = DATE '2026-03-06' AND key IS NOT NULL) WHERE rn = 1),"
    " d AS (SELECT id, Topic, Date, PV_kWh * 2 AS PV_kWh, OP_kWh * 2 AS OP_kWh,"
    " Grid_to_load_kWh * 2 AS Grid_to_load_kWh, PV_to_grid_kWh * 2 AS PV_to_grid_kWh,"
    " PV_to_load_kWh * 2 AS PV_to_load_kWh, Total_Load_kWh * 2 AS Total_Load_kWh, solar_flag,"
    " insert_datetime, type, key, 'upserted' AS note FROM base),"
    " m AS (SELECT id, Topic, DATE '2026-03-07' AS Date, PV_kWh, OP_kWh, Grid_to_load_kWh, PV_to_grid_kWh,"
    " PV_to_load_kWh, Total_Load_kWh, solar_flag, insert_datetime, type,"
    " Topic || '_2026-03-07_' || solar_flag || '_qx' AS key, note FROM d),"
    " n AS (SELECT * FROM d UNION ALL SELECT * FROM m)"
    " SELECT * FROM energy_totals WHERE key IS NULL OR key NOT IN (SELECT key FROM n)"
    " UNION ALL SELECT * FROM n"
)


STREAM_SAMPLES_PER_DEVICE_DAY_SQL = (
    "SELECT Topic, CAST(timezone('Asia/Kolkata', createdAt) AS DATE) AS Date, count(*) AS samples,"
    " min(createdAt) AS first_at, max(createdAt) AS last_at FROM inverter_samples"
    " WHERE starts_with(Topic, 'QXOG') GROUP BY 1, 2"
)
STREAM_RESTART_COUNTS_SQL = STREAM_SAMPLES_PER_DEVICE_DAY_SQL
