"""Builds small sample frames and compares Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

from gridtally.sources.schemas import SAMPLES_SCHEMA

IST = dt.timezone(dt.timedelta(hours=5, minutes=30))


def local(day: dt.date, hhmm: str, seconds: int = 0) -> dt.datetime:
    """A wall-clock time in UTC+05:30 as an aware datetime."""
    h, m = (int(x) for x in hhmm.split(":"))
    return dt.datetime(day.year, day.month, day.day, h, m, seconds, tzinfo=IST)


def samples_frame(spark, rows):
    """Rows of (Topic, createdAt, PV1_POWER, ENERGY_TODAY_AC, ENERGY_EXP_IN,
    ENERGY_EXP_OUT); seq follows the list order."""
    data = []
    for i, (topic, ts, pv, op, imp, exp) in enumerate(rows, start=1):
        data.append((i, topic, ts, ts, None, None, pv, exp, imp, op, None))
    return spark.createDataFrame(data, SAMPLES_SCHEMA)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ("inverter_samples", "energy_totals", "run_log"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp,)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _is_missing(x):
    return not isinstance(x, (list, tuple, np.ndarray)) and pd.isna(x)


def normalized_rows(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = [
        tuple(_norm(None if _is_missing(x) else x) for x in rec)
        for rec in pdf[list(cols)].itertuples(index=False, name=None)
    ]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def assert_same_rows(sdf, expected: pd.DataFrame):
    s = spark_pandas(sdf)
    assert set(s.columns) == set(expected.columns), (list(s.columns), list(expected.columns))
    a = normalized_rows(s, s.columns)
    b = normalized_rows(expected, s.columns)
    assert len(a) == len(b)
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:3]


def most_shuffled(df) -> int:
    """The most rows that one shuffle of a DataFrame wrote when it was collected."""
    def visit(plan) -> int:
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return visit(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return visit(plan.plan())
        own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        children = plan.children()
        return max([own, *(visit(children.apply(k)) for k in range(children.size()))])

    return visit(df._jdf.queryExecution().executedPlan())
