"""DuckDB SQL stating what the sample tables and the jobs on stored totals return."""

from __future__ import annotations

from gridtally.plans.daily_sql import daily_sql
from gridtally.plans.store_sql import (
    FIXED_WINDOW_RUN_SQL,
    INCREMENTAL_ENERGY_RUN_SQL,
    MERGED_COLUMNS,
    RERUN_AFTER_STOP_SQL,
)

_FAMILY = "starts_with(Topic, 'QXOG')"
_ID = "translate(trim(Topic, ' ' || chr(9) || chr(10) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
_MESSAGES = "SELECT * FROM inverter_samples QUALIFY row_number() OVER (PARTITION BY seq ORDER BY createdAt) = 1"


def _known(column: str, *codes: str) -> str:
    return f"CASE WHEN isnan({column}) {' '.join(f'OR {column} = {c}' for c in codes)} THEN NULL ELSE {column} END"


CURATE_SAMPLES_SQL = f"""
WITH m AS ({_MESSAGES}), c AS (SELECT seq, {_ID} AS Topic, createdAt, ingestedAt,
  {_known('PAC')} AS PAC, {_known('CT_POWER')} AS CT_POWER, {_known('PV1_POWER', '65535')} AS PV1_POWER,
  {_known('ENERGY_EXP_OUT')} AS ENERGY_EXP_OUT, {_known('ENERGY_EXP_IN')} AS ENERGY_EXP_IN,
  {_known('ENERGY_TODAY_AC', '6553.5')} AS ENERGY_TODAY_AC, status_text FROM m)
SELECT *, CASE WHEN coalesce(Topic, '') = '' THEN 'no device' WHEN createdAt > ingestedAt THEN 'future time' END AS reason FROM c
"""

HOURLY_ROLLUP_SQL = f"""
WITH m AS ({_MESSAGES})
SELECT Topic, timezone('Asia/Kolkata', date_trunc('hour', timezone('Asia/Kolkata', createdAt))) AS hour_start,
  count(*) AS samples, avg({_known('PAC')}) AS PAC_W, avg({_known('CT_POWER')}) AS CT_W, avg({_known('PV1_POWER', '65535')}) AS PV_W
FROM m WHERE Topic IS NOT NULL GROUP BY 1, 2
"""

REPAIR_CLOCKS_SQL = f"""
WITH m AS (SELECT *, {_ID} AS device FROM ({_MESSAGES})),
o AS (SELECT device, CAST(greatest(floor(median(epoch_us(createdAt) - epoch_us(ingestedAt)) / 1.8e9 + 0.5) * 1800, 0) AS BIGINT) AS s
  FROM m WHERE device <> '' GROUP BY device)
SELECT seq, Topic, createdAt - to_seconds(coalesce(s, 0)) AS createdAt, ingestedAt, PAC, CT_POWER, PV1_POWER, ENERGY_EXP_OUT,
  ENERGY_EXP_IN, ENERGY_TODAY_AC, status_text, coalesce(s, 0) AS offset_s
FROM m LEFT JOIN o USING (device)
"""

_DAY = 86_400_000_000
METERED_ENERGY_SQL = f"""
WITH r AS ({REPAIR_CLOCKS_SQL}),
s AS (SELECT *, epoch_us(timezone('Asia/Kolkata', createdAt)) AS w FROM ({CURATE_SAMPLES_SQL.replace('inverter_samples', 'r')}) WHERE reason IS NULL),
v AS (SELECT Topic, 1 AS meter, w, seq, ENERGY_EXP_IN AS v FROM s UNION ALL SELECT Topic, 2, w, seq, ENERGY_EXP_OUT FROM s),
n AS (SELECT *, lag(v) OVER o AS a, lead(v) OVER o AS b FROM v WHERE v IS NOT NULL WINDOW o AS (PARTITION BY Topic, meter ORDER BY w, seq)),
k AS (SELECT Topic, meter, w, v - lag(v) OVER o AS step, lag(w) OVER o AS since FROM n
  WHERE NOT coalesce((v < a AND v < b) OR (v > a AND v > b), false) WINDOW o AS (PARTITION BY Topic, meter ORDER BY w, seq)),
c AS (SELECT *, unnest(range(since // {_DAY}, w // {_DAY} + 1)) AS d FROM k WHERE step > 0 AND step <= 66.0 * ((w - since) / 3.6e9)),
e AS (SELECT Topic, d, meter, sum(step * (least((d + 1) * {_DAY}, w) - greatest(d * {_DAY}, since)) / (w - since)) AS kWh FROM c GROUP BY ALL),
days AS (SELECT Topic, unnest(range(min(w) // {_DAY}, max(w) // {_DAY} + 1)) AS d FROM s GROUP BY Topic),
q AS (SELECT Topic, w // {_DAY} AS d, count(*) AS samples FROM s GROUP BY ALL)
SELECT Topic, DATE '1970-01-01' + CAST(d AS INTEGER) AS Date, coalesce(samples, 0) AS samples,
  coalesce(i.kWh, 0) AS import_kWh, coalesce(x.kWh, 0) AS export_kWh
FROM days LEFT JOIN q USING (Topic, d) LEFT JOIN (FROM e WHERE meter = 1) i USING (Topic, d) LEFT JOIN (FROM e WHERE meter = 2) x USING (Topic, d)
"""

RELATIVE_YIELD_SQL = daily_sql("""
, n AS (SELECT Topic, median(PV_kWh) AS norm_kWh FROM daily GROUP BY Topic),
r AS (SELECT Topic, Date, PV_kWh, norm_kWh, PV_kWh / norm_kWh AS own_ratio FROM daily JOIN n USING (Topic) WHERE norm_kWh > 0),
f AS (SELECT Date, median(own_ratio) AS fleet_ratio FROM r GROUP BY Date)
SELECT Topic, Date, PV_kWh, norm_kWh, own_ratio, fleet_ratio, CASE WHEN fleet_ratio > 0 THEN own_ratio / fleet_ratio END AS relative_yield
FROM r JOIN f USING (Date)
""")

ALL_DEVICES_RUN_SQL = INCREMENTAL_ENERGY_RUN_SQL.replace(_FAMILY, "Topic IS NOT NULL")
DEVICE_LIST_RUN_SQL = INCREMENTAL_ENERGY_RUN_SQL.replace(
    _FAMILY,
    "Topic IN ('QXOG0000000000', 'QXOG0000000001', 'QXOG0000000002', 'QXHY0000000005', 'QXHY0000000008', 'QXOG9999999999')",
)
JSON_STORE_RUN_SQL = RERUN_AFTER_STOP_SQL

_OTHER_ROWS = f"SELECT {MERGED_COLUMNS} FROM energy_totals WHERE key IS NULL OR key NOT IN (SELECT key FROM m)"
STOPPED_RUN_RECOVERY_SQL = (
    f"WITH m AS (({FIXED_WINDOW_RUN_SQL}) UNION ALL ({FIXED_WINDOW_RUN_SQL.replace('QXOG', 'QXHY')}))"
    f" {_OTHER_ROWS} UNION ALL SELECT {MERGED_COLUMNS} FROM m"
)

# What a replacement keeps of the rows it replaces.
_KEPT = ", ".join(
    f"min_by({c}, struct_pack(a := insert_datetime, b := id)) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in ("insert_datetime", "id", "note")
)


def _restated(daily: str) -> str:
    return f"""
, d AS ({daily}), old AS (SELECT Topic, Date, {_KEPT} FROM energy_totals GROUP BY Topic, Date)
SELECT d.*, 'solar' AS solar_flag, coalesce(insert_datetime, TIMESTAMPTZ '2026-03-11 00:00:00+00') AS insert_datetime,
  'OnGrid_report_metrics' AS type, Topic || '_' || strftime(Date, '%Y-%m-%d') || '_solar_qx' AS key, id, note
FROM d LEFT JOIN old USING (Topic, Date)
UNION ALL
SELECT {MERGED_COLUMNS} FROM energy_totals t WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.Topic = t.Topic AND d.Date = t.Date)
"""


RESTATE_TOTALS_SQL = daily_sql(_restated("SELECT * FROM daily"))

LATE_DAY_REPAIR_SQL = daily_sql(
    _restated("SELECT daily.* FROM daily SEMI JOIN late USING (Topic, Date)"),
    pre="""
ok AS (SELECT * FROM run_log WHERE status = 'success' AND type = 'OnGrid_report_metrics_log'),
c AS (SELECT coalesce(max(endtime), TIMESTAMPTZ '2026-03-09 18:29:59+00') AS c FROM ok),
t AS (SELECT min(insert_datetime) AS t FROM ok, c WHERE endtime = c.c),
late AS (SELECT DISTINCT Topic, CAST(timezone('Asia/Kolkata', createdAt) AS DATE) AS Date FROM inverter_samples, c, t
  WHERE starts_with(Topic, 'QXOG') AND createdAt < c.c AND ingestedAt > t.t
    AND hour(timezone('Asia/Kolkata', createdAt)) >= 5 AND hour(timezone('Asia/Kolkata', createdAt)) < 19),
""",
    where="AND createdAt <= (SELECT c FROM c)",
)


def _window_daily(first: str, last: str) -> str:
    return daily_sql("SELECT * FROM daily", where=f"AND createdAt {first} AND createdAt {last}")


EXCLUSIVE_RUN_SQL = f"""
WITH a AS ({_window_daily(">= TIMESTAMPTZ '2026-03-06 08:30:00+00'", "< TIMESTAMPTZ '2026-03-08 06:30:00+00'")}),
b AS ({_window_daily(">= TIMESTAMPTZ '2026-03-08 06:30:00+00'", "<= TIMESTAMPTZ '2026-03-10 18:29:59+00'")}),
new AS (SELECT *, 'solar' AS solar_flag, TIMESTAMPTZ '2026-03-11 00:00:00+00' AS insert_datetime, 'OnGrid_report_metrics' AS type,
  Topic || '_' || strftime(Date, '%Y-%m-%d') || '_solar_qx' AS key FROM (SELECT * FROM a UNION ALL SELECT * FROM b)),
u AS (SELECT *, 0 AS origin FROM energy_totals WHERE key IN (SELECT key FROM new) UNION ALL BY NAME SELECT *, 1 AS origin FROM new),
m AS (SELECT {', '.join(f"min_by({c}, struct_pack(o := origin, a := insert_datetime, b := id)) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in ('Topic', 'Date', 'solar_flag', 'insert_datetime', 'type', 'id', 'note'))},
  key, {', '.join(f'coalesce(sum({c}), 0) AS {c}' for c in ('PV_kWh', 'OP_kWh', 'Grid_to_load_kWh', 'PV_to_grid_kWh', 'PV_to_load_kWh', 'Total_Load_kWh'))}
  FROM u GROUP BY key)
{_OTHER_ROWS} UNION ALL SELECT {MERGED_COLUMNS} FROM m
"""

# Samples that arrive later than one with a later time of the same device are skipped.
STREAM_COUNTER_ENERGY_SQL = daily_sql(
    ", n AS (SELECT Topic, Date, count(*) AS samples FROM kept GROUP BY Topic, Date)"
    " SELECT daily.* EXCLUDE (PV_kWh), samples FROM daily JOIN n USING (Topic, Date)",
    pre="""
counted AS (SELECT * FROM inverter_samples
  WHERE starts_with(Topic, 'QXOG') AND hour(timezone('Asia/Kolkata', createdAt)) >= 5 AND hour(timezone('Asia/Kolkata', createdAt)) < 19
  QUALIFY createdAt > coalesce(max(createdAt) OVER (PARTITION BY Topic ORDER BY ingestedAt, seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMPTZ '1900-01-01 00:00:00+00')),
""",
    source="counted",
)

_NEWEST = "max_by({c}, struct_pack(a := createdAt, b := seq)) FILTER (WHERE {c} IS NOT NULL) AS {c}"
LIVE_DEVICE_STATUS_SQL = f"""
WITH c AS ({CURATE_SAMPLES_SQL})
SELECT Topic, max(createdAt) AS last_at, max_by(ingestedAt, struct_pack(a := createdAt, b := seq)) AS last_arrival,
  {', '.join(_NEWEST.format(c=c) for c in ('PAC', 'CT_POWER', 'PV1_POWER', 'ENERGY_EXP_OUT', 'ENERGY_EXP_IN', 'ENERGY_TODAY_AC', 'status_text'))}
FROM c WHERE Topic <> '' GROUP BY Topic
"""
