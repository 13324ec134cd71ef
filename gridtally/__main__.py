"""Command line: ``spark-submit -m gridtally <command> ...`` or
``python -m gridtally <command> ...``.

Commands:

- ``daily``: daily energy of one family over a samples table, written as
  Parquet partitioned by Date.
- ``init-totals``: writes existing daily totals as a totals table.
- ``run``: one incremental run against a totals table and a run log.
- ``stream-totals``: keeps the totals current from a folder samples land in.
- ``stream-counts``: live samples per device and local day.

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are those given to ``spark-submit``.  Work folders live under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from gridtally.plans.daily import daily_energy
from gridtally.plans.incremental import create_totals_table, incremental_run
from gridtally.settings import EnergyParams
from gridtally.sources.schemas import SAMPLES_SCHEMA, TOTALS_SCHEMA
from gridtally.sources.tables import scan_table, work_root
from gridtally.streaming.counts import start_device_day_counts
from gridtally.streaming.totals import start_stream_totals


def _params(args) -> EnergyParams:
    return EnergyParams(capacity_kw=args.capacity, tz=args.tz)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="gridtally", description="Daily energy totals from inverter telemetry")
    sub = p.add_subparsers(dest="command", required=True)

    def common(sp):
        sp.add_argument("--prefix", required=True, help="device family prefix, e.g. QXOG")
        sp.add_argument("--capacity", type=float, default=3.3, help="system capacity in kW for step ceilings")
        sp.add_argument("--tz", default="Asia/Kolkata", help="business time zone")

    d = sub.add_parser("daily", help="daily energy of one family")
    d.add_argument("--samples", required=True, help="samples table (Parquet)")
    d.add_argument("--out", required=True, help="output folder")
    common(d)

    i = sub.add_parser("init-totals", help="write existing totals as a totals table")
    i.add_argument("--source", required=True, help="existing totals (Parquet)")
    i.add_argument("--totals", required=True, help="new totals table folder")

    r = sub.add_parser("run", help="one incremental run")
    r.add_argument("--samples", required=True)
    r.add_argument("--totals", required=True)
    r.add_argument("--log", required=True)
    r.add_argument("--key-suffix", required=True, help="vendor tag at the end of stored keys")
    r.add_argument("--run-date", help="YYYY-MM-DD; default: today in the business time zone")
    common(r)

    st = sub.add_parser("stream-totals", help="keep totals current from a landing folder")
    st.add_argument("--source", required=True)
    st.add_argument("--totals", required=True)
    st.add_argument("--log", required=True)
    st.add_argument("--late", required=True, help="folder for rows skipped as late")
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--key-suffix", required=True)
    st.add_argument("--every", default="10 minutes", help="trigger interval")
    common(st)

    sc = sub.add_parser("stream-counts", help="live samples per device and local day")
    sc.add_argument("--source", required=True)
    sc.add_argument("--out", required=True)
    sc.add_argument("--checkpoint", required=True)
    sc.add_argument("--every", default="10 minutes")
    sc.add_argument("--prefix", required=True)
    sc.add_argument("--tz", default="Asia/Kolkata")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"gridtally-{args.command}").getOrCreate()
    if args.command == "daily":
        samples = scan_table(spark, args.samples, SAMPLES_SCHEMA)
        daily_energy(samples, args.prefix, _params(args)).write.mode("overwrite").partitionBy("Date").parquet(args.out)
    elif args.command == "init-totals":
        create_totals_table(scan_table(spark, args.source, TOTALS_SCHEMA), args.totals)
    elif args.command == "run":
        now = dt.datetime.now(dt.timezone.utc)
        run_date = dt.date.fromisoformat(args.run_date) if args.run_date else now.astimezone(ZoneInfo(args.tz)).date()
        result = incremental_run(
            spark,
            scan_table(spark, args.samples, SAMPLES_SCHEMA),
            args.totals,
            args.log,
            f"{work_root(spark)}/gridtally",
            run_date,
            now,
            args.prefix,
            args.key_suffix,
            _params(args),
        )
        print(result.status, result.log_row["shape"] if result.log_row else "(0, 0)")
    elif args.command == "stream-totals":
        start_stream_totals(
            spark, args.source, args.totals, args.log, args.late, f"{work_root(spark)}/gridtally",
            args.checkpoint, args.prefix, args.key_suffix, _params(args), processing_time=args.every,
        ).awaitTermination()
    elif args.command == "stream-counts":
        start_device_day_counts(
            spark, args.source, args.out, args.checkpoint, args.prefix, args.tz, processing_time=args.every
        ).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
