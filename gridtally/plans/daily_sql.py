"""DuckDB SQL stating what the daily energy operators return.

Each constant is a complete query over views named after the tables
(``inverter_samples``); the tests run it next to the Spark operator and
compare the rows.  The SQL uses plain per-device windows, which is the
brute-force form of what ``operators.series`` computes in segments.
Numeric literals are cast to DOUBLE so that both engines do the same
floating-point arithmetic.
"""

from __future__ import annotations

_KEPT = """
kept AS (
  SELECT seq, Topic, createdAt, epoch_us(createdAt) AS us,
         CAST(timezone('Asia/Kolkata', createdAt) AS DATE) AS Date,
         CAST(hour(timezone('Asia/Kolkata', createdAt)) AS INTEGER) AS hour,
         CASE WHEN isnan(PV1_POWER) THEN NULL ELSE PV1_POWER END AS PV1_POWER,
         CASE WHEN isnan(ENERGY_TODAY_AC) THEN NULL ELSE ENERGY_TODAY_AC END * CAST(1000 AS DOUBLE) AS op,
         CASE WHEN isnan(ENERGY_EXP_IN) THEN NULL ELSE ENERGY_EXP_IN END * CAST(1000 AS DOUBLE) AS imp,
         CASE WHEN isnan(ENERGY_EXP_OUT) THEN NULL ELSE ENERGY_EXP_OUT END * CAST(1000 AS DOUBLE) AS exp
  FROM {source}
  WHERE starts_with(Topic, '{prefix}') {where}
    AND hour(timezone('Asia/Kolkata', createdAt)) >= 5
    AND hour(timezone('Asia/Kolkata', createdAt)) < 19
),
ctx AS (
  SELECT *,
    coalesce((us - lag(us) OVER wdev) / CAST(1e6 AS DOUBLE), CAST(0 AS DOUBLE)) AS gap_s,
    to_timestamp((lag(us) OVER wdev) / CAST(1e6 AS DOUBLE)) AS prev_at,
    coalesce((us - lag(us) OVER wday) / CAST(1e6 AS DOUBLE), CAST(0 AS DOUBLE)) AS elapsed_s,
    coalesce(op - lag(op) OVER wday, CAST(0 AS DOUBLE)) AS op_step,
    coalesce(imp - lag(imp) OVER wday, CAST(0 AS DOUBLE)) AS in_step,
    coalesce(exp - lag(exp) OVER wday, CAST(0 AS DOUBLE)) AS out_step,
    coalesce((lag(op) OVER wday) - (lag(op, 2) OVER wday) < 0, false) AS op_rec,
    coalesce((lag(imp) OVER wday) - (lag(imp, 2) OVER wday) < 0, false) AS in_rec,
    coalesce((lag(exp) OVER wday) - (lag(exp, 2) OVER wday) < 0, false) AS out_rec
  FROM kept
  WINDOW wdev AS (PARTITION BY Topic ORDER BY createdAt, seq),
         wday AS (PARTITION BY Topic, Date ORDER BY createdAt, seq)
),
clean AS (
  SELECT *,
    CAST({capacity} AS DOUBLE) * CAST(1000 AS DOUBLE) * elapsed_s / CAST(3600 AS DOUBLE) * CAST(20 AS DOUBLE) AS ceiling_wh,
    CASE WHEN op_rec OR op_step < 0 THEN CAST(0 AS DOUBLE) ELSE op_step END AS op_clean,
    CASE WHEN in_rec OR in_step < 0 THEN CAST(0 AS DOUBLE) ELSE in_step END AS in_clean,
    CASE WHEN out_rec OR out_step < 0 THEN CAST(0 AS DOUBLE) ELSE out_step END AS out_clean
  FROM ctx
),
last100 AS (
  SELECT gap_s FROM ctx ORDER BY Topic DESC, createdAt DESC, seq DESC LIMIT 100
),
iv AS (
  SELECT CASE WHEN m IS NULL OR m <= 0 THEN (SELECT median(gap_s) FROM ctx) ELSE m END AS interval_s
  FROM (SELECT median(gap_s) AS m FROM last100)
),
capped AS (
  SELECT clean.*, iv.interval_s,
    CASE WHEN gap_s > CAST(1.3 AS DOUBLE) * iv.interval_s THEN iv.interval_s ELSE gap_s END AS dt_s
  FROM clean CROSS JOIN iv
),
rollup AS (
  SELECT Topic, Date,
    coalesce(sum(PV1_POWER * dt_s / CAST(3600 AS DOUBLE)), CAST(0 AS DOUBLE)) AS PV_Wh,
    coalesce(sum(CASE WHEN op_clean > ceiling_wh THEN ceiling_wh ELSE op_clean END), CAST(0 AS DOUBLE)) AS OP_Wh,
    coalesce(sum(CASE WHEN in_clean > ceiling_wh THEN CAST(0 AS DOUBLE) ELSE in_clean END), CAST(0 AS DOUBLE)) AS Grid_to_load_Wh,
    coalesce(sum(CASE WHEN out_clean > ceiling_wh THEN CAST(0 AS DOUBLE) ELSE out_clean END), CAST(0 AS DOUBLE)) AS PV_to_grid_Wh
  FROM capped GROUP BY Topic, Date
),
balance AS (
  SELECT *, OP_Wh - PV_to_grid_Wh AS PV_to_load_Wh, OP_Wh + Grid_to_load_Wh - PV_to_grid_Wh AS Total_Load_Wh
  FROM rollup
),
daily AS (
  SELECT Topic, Date,
    round_even(PV_Wh / CAST(1000 AS DOUBLE) * CAST(1000 AS DOUBLE), 0) / CAST(1000 AS DOUBLE) + CAST(0 AS DOUBLE) AS PV_kWh,
    round_even(OP_Wh / CAST(1000 AS DOUBLE) * CAST(1000 AS DOUBLE), 0) / CAST(1000 AS DOUBLE) + CAST(0 AS DOUBLE) AS OP_kWh,
    round_even(Grid_to_load_Wh / CAST(1000 AS DOUBLE) * CAST(1000 AS DOUBLE), 0) / CAST(1000 AS DOUBLE) + CAST(0 AS DOUBLE) AS Grid_to_load_kWh,
    round_even(PV_to_grid_Wh / CAST(1000 AS DOUBLE) * CAST(1000 AS DOUBLE), 0) / CAST(1000 AS DOUBLE) + CAST(0 AS DOUBLE) AS PV_to_grid_kWh,
    round_even(PV_to_load_Wh / CAST(1000 AS DOUBLE) * CAST(1000 AS DOUBLE), 0) / CAST(1000 AS DOUBLE) + CAST(0 AS DOUBLE) AS PV_to_load_kWh,
    round_even(Total_Load_Wh / CAST(1000 AS DOUBLE) * CAST(1000 AS DOUBLE), 0) / CAST(1000 AS DOUBLE) + CAST(0 AS DOUBLE) AS Total_Load_kWh
  FROM balance
)
"""


def daily_sql(
    select: str,
    prefix: str = "QXOG",
    capacity: float = 3.3,
    pre: str = "",
    source: str = "inverter_samples",
    where: str = "",
) -> str:
    """A query over the daily-energy CTEs (kept, ctx, clean, iv, capped,
    rollup, balance, daily) ending in ``select``.  ``pre`` adds CTEs before
    them (ending in a comma); ``source`` and ``where`` choose the samples."""
    body = _KEPT.format(prefix=prefix, capacity=repr(float(capacity)), source=source, where=where)
    return "WITH " + pre + body + select


DAILY_ENERGY_SQL = daily_sql("SELECT * FROM daily")
HYBRID_DAILY_ENERGY_SQL = daily_sql("SELECT * FROM daily", prefix="QXHY")
DAILY_ENERGY_CAPACITY_5KW_SQL = daily_sql("SELECT * FROM daily", capacity=5.0)
DAILY_ROLLUP_WH_SQL = daily_sql("SELECT Topic, Date, PV_Wh, OP_Wh, Grid_to_load_Wh, PV_to_grid_Wh FROM rollup")
PV_ENERGY_PER_DAY_SQL = daily_sql("SELECT Topic, Date, PV_Wh FROM rollup")
IMPORT_EXPORT_PER_DAY_SQL = daily_sql("SELECT Topic, Date, Grid_to_load_Wh, PV_to_grid_Wh FROM rollup")
INVERTER_OUTPUT_PER_DAY_SQL = daily_sql("SELECT Topic, Date, OP_Wh FROM rollup")
ENERGY_BALANCE_SQL = daily_sql("SELECT Topic, Date, PV_to_load_Wh, Total_Load_Wh FROM balance")
ROUND_TO_KWH_SQL = DAILY_ENERGY_SQL
NEGATIVE_BALANCE_DAYS_SQL = daily_sql("SELECT * FROM daily WHERE PV_to_load_kWh < 0 OR Total_Load_kWh < 0")
FLEET_DAILY_ENERGY_SQL = daily_sql(
    "SELECT Date, count(*) AS devices, sum(PV_kWh) AS PV_kWh, sum(OP_kWh) AS OP_kWh,"
    " sum(Grid_to_load_kWh) AS Grid_to_load_kWh, sum(PV_to_grid_kWh) AS PV_to_grid_kWh,"
    " sum(PV_to_load_kWh) AS PV_to_load_kWh, sum(Total_Load_kWh) AS Total_Load_kWh FROM daily GROUP BY Date"
)
RECORD_KEYS_SQL = daily_sql(
    "SELECT Topic, Date, Topic || '_' || strftime(Date, '%Y-%m-%d') || '_solar_qx' AS key FROM daily"
)
TAG_TOTALS_SQL = daily_sql(
    "SELECT *, 'solar' AS solar_flag, 'OnGrid_report_metrics' AS type,"
    " TIMESTAMPTZ '2026-03-11 00:00:00+00' AS insert_datetime FROM daily"
)
SAMPLE_GAPS_SQL = daily_sql("SELECT seq, Topic, createdAt, gap_s FROM ctx")
CAPPED_GAPS_SQL = daily_sql("SELECT seq, Topic, createdAt, gap_s, dt_s FROM capped")
COUNTER_STEPS_SQL = daily_sql("SELECT seq, Topic, createdAt, Date, op_step AS step_wh, elapsed_s FROM ctx")
MASKED_DIPS_SQL = daily_sql(
    "SELECT seq, Topic, createdAt, Date, op_step < 0 AS dip,"
    " CASE WHEN op_step < 0 THEN CAST(0 AS DOUBLE) ELSE op_step END AS kept_wh FROM ctx"
)
MASKED_RECOVERIES_SQL = daily_sql(
    "SELECT seq, Topic, createdAt, Date, op_rec AS recovery, op_clean AS clean_wh FROM clean"
)
STEP_CEILINGS_SQL = daily_sql("SELECT seq, Topic, createdAt, Date, ceiling_wh FROM clean")
LOGGING_INTERVAL_SQL = daily_sql("SELECT interval_s FROM iv")
LAST_SAMPLES_SQL = daily_sql(
    "SELECT seq, Topic, createdAt, gap_s FROM ctx ORDER BY Topic DESC, createdAt DESC, seq DESC LIMIT 100"
)
ORDERED_SERIES_SQL = daily_sql(
    "SELECT seq, Topic, createdAt, row_number() OVER (ORDER BY Topic, createdAt, seq) AS pos FROM kept"
)
OUTAGE_GAPS_SQL = daily_sql(
    "SELECT seq, Topic, createdAt, prev_at, gap_s FROM capped WHERE gap_s > CAST(1.3 AS DOUBLE) * interval_s"
)
COUNTER_FAULT_COUNTS_SQL = daily_sql(
    "SELECT Topic, Date,"
    " count(*) FILTER (WHERE op_step < 0) AS op_dips, count(*) FILTER (WHERE op_rec) AS op_recoveries,"
    " count(*) FILTER (WHERE op_clean > ceiling_wh) AS op_over_cap,"
    " count(*) FILTER (WHERE in_step < 0) AS in_dips, count(*) FILTER (WHERE in_rec) AS in_recoveries,"
    " count(*) FILTER (WHERE in_clean > ceiling_wh) AS in_over_cap,"
    " count(*) FILTER (WHERE out_step < 0) AS out_dips, count(*) FILTER (WHERE out_rec) AS out_recoveries,"
    " count(*) FILTER (WHERE out_clean > ceiling_wh) AS out_over_cap"
    " FROM clean GROUP BY Topic, Date"
)
DEVICE_INTERVALS_SQL = daily_sql(
    "SELECT Topic, count(*) AS samples,"
    " median(gap_s) FILTER (WHERE prev_at IS NOT NULL) AS median_gap_s,"
    " (SELECT interval_s FROM iv) AS batch_interval_s FROM ctx GROUP BY Topic"
)

FAMILY_DAILY_ENERGY_SQL = " UNION ALL ".join(
    "(" + daily_sql(f"SELECT '{p}' AS family, * FROM daily", prefix=p) + ")" for p in ("QXOG", "QXHY", "QXMT")
)
