"""Unit conversions, balances, rounding, tags and keys of daily totals."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.times import instant_literal
from gridtally.settings import COUNTER_WH_NAMES, SOLAR_FLAG, TOTALS_TYPE


def kwh_to_wh(df: DataFrame, mapping: Iterable[tuple[str, str]] = COUNTER_WH_NAMES) -> DataFrame:
    """Adds ``wh_name = kwh_col * 1000`` for each counter, before differencing.

    Nulls stay null; sentinel readings are converted like any other value.
    """
    return df.withColumns({wh: F.col(kwh) * F.lit(1000.0) for kwh, wh in mapping})


def energy_balance(df: DataFrame, suffix: str = "_Wh") -> DataFrame:
    """Self-consumed and total daytime load from output, import and export.

    ``PV_to_load = OP - PV_to_grid`` and
    ``Total_Load = OP + Grid_to_load - PV_to_grid`` (left to right).  Both can
    be negative; generation plays no part.
    """
    op, imp, exp = (F.col(f"{n}{suffix}") for n in ("OP", "Grid_to_load", "PV_to_grid"))
    return df.withColumns(
        {
            f"PV_to_load{suffix}": op - exp,
            f"Total_Load{suffix}": (op + imp) - exp,
        }
    )


def round_half_even(c: Column, digits: int = 3) -> Column:
    """Rounds by scaling, rounding to the nearest integer (ties to even) and
    unscaling; a rounded negative zero becomes 0."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def wh_to_kwh(df: DataFrame, digits: int = 3, suffix: str = "_Wh") -> DataFrame:
    """Replaces every ``*_Wh`` column by ``*_kWh`` = Wh / 1000, rounded."""
    wh_cols = [c for c in df.columns if c.endswith(suffix)]
    exprs = []
    for c in df.columns:
        if c in wh_cols:
            name = c[: -len(suffix)] + "_kWh"
            exprs.append(round_half_even(F.col(c) / F.lit(1000.0), digits).alias(name))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def record_key(
    df: DataFrame,
    suffix: str,
    topic: str = "Topic",
    date: str = "Date",
    flag: str = "solar_flag",
    key: str = "key",
) -> DataFrame:
    """Builds ``<Topic>_<yyyy-MM-dd>_<flag>_<suffix>``; null when a part is null."""
    return df.withColumn(key, record_key_column(suffix, topic, date, flag))


def record_key_column(suffix: str, topic: str = "Topic", date: str = "Date", flag: str = "solar_flag") -> Column:
    # concat (not concat_ws) so that a null part gives a null key
    return F.concat(
        F.col(topic),
        F.lit("_"),
        F.date_format(F.col(date), "yyyy-MM-dd"),
        F.lit("_"),
        F.col(flag),
        F.lit("_" + suffix),
    )


def tag_rows(
    df: DataFrame,
    now: _dt.datetime,
    constants: Mapping[str, str] | None = None,
) -> DataFrame:
    """Adds the constant tags and the write time of daily totals."""
    tags = {"solar_flag": SOLAR_FLAG, "type": TOTALS_TYPE} if constants is None else dict(constants)
    cols = {name: F.lit(value) for name, value in tags.items()}
    cols["insert_datetime"] = instant_literal(now)
    return df.withColumns(cols)
