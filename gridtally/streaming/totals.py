"""Stored daily totals kept current as samples arrive.

Every micro-batch is handled like one scheduled incremental run: its samples
in the run's window are computed, merged, upserted and logged.  The run date
and write time of a micro-batch are those of the latest arrival in it.

Every row of the family is counted, pending or late:

* Rows stamped after the run date, and a row that is alone in its window, are
  kept in a pending folder and join the next micro-batch.  A scheduled job
  would read them again; a stream reads each row once.
* Rows whose sample time lies before the resume point reached when they
  arrive are never counted, as in the scheduled job.  They are written to a
  late-rows table partitioned by micro-batch id.

Each micro-batch saves its resume point before it runs and uses it again when
it is replayed; one whose log row is already there is not counted twice.

A ``lag`` is not allowed on a streaming DataFrame, which is why the batch
operators run inside ``foreachBatch``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtally.functions.times import day_bounds, local_wall_clock, utc
from gridtally.operators.filters import filter_prefix
from gridtally.plans.incremental import current_resume_point, incremental_run, read_run_log
from gridtally.settings import STATUS_SUCCESS, EnergyParams
from gridtally.sources.schemas import SAMPLES_SCHEMA
from gridtally.sources.tables import child_names, is_complete


def start_stream_totals(
    spark: SparkSession,
    source_dir: str,
    totals_path: str,
    log_path: str,
    late_path: str,
    work: str,
    checkpoint: str,
    prefix: str,
    key_suffix: str,
    params: EnergyParams = EnergyParams(),
    max_files_per_trigger: int = 1,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts the streaming totals job over a folder of sample files."""
    stream = (
        spark.readStream.schema(SAMPLES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    )

    def written_at(now: _dt.datetime) -> DataFrame:
        log = read_run_log(spark, log_path)
        return log.where((F.col("insert_datetime") == F.lit(now)) & (F.col("status") == STATUS_SUCCESS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.max("ingestedAt").alias("now"), F.to_date(F.max(local_wall_clock("ingestedAt", params.tz))).alias("day")).first()
        if latest["now"] is None:
            return
        now, run_date = utc(latest["now"]), latest["day"]
        state = f"{checkpoint.rstrip('/')}/totals/{batch_id}"
        if not is_complete(spark, f"{state}/resume"):
            resume = current_resume_point(spark, log_path, run_date, params.tz)
            logged = written_at(now).count()
            waiting = max((int(n) for n in child_names(spark, f"{checkpoint.rstrip('/')}/totals") if int(n) < batch_id), default=-1)
            spark.createDataFrame([(resume, logged, waiting)], "resume timestamp, logged long, waiting long").write.mode("overwrite").parquet(f"{state}/resume")
        saved = spark.read.parquet(f"{state}/resume").first()
        resume = utc(saved["resume"])
        _, upper = day_bounds(run_date, params.tz)
        own = filter_prefix(batch, prefix)
        late = own.where(F.col("createdAt") < F.lit(resume))
        # one partition per micro-batch, overwritten: a retried micro-batch
        # records its late rows once
        late.select(F.lit(resume).alias("resume_at"), "seq", "Topic", "createdAt", "ingestedAt").write.mode(
            "overwrite"
        ).parquet(f"{late_path}/batch_id={batch_id}")
        earlier = f"{checkpoint.rstrip('/')}/totals/{saved['waiting']}/pending"
        fresh = own.where(F.col("createdAt").isNull() | (F.col("createdAt") >= F.lit(resume)))
        if is_complete(spark, earlier):
            fresh = fresh.unionByName(spark.read.schema(SAMPLES_SCHEMA).parquet(earlier))
        after = F.col("createdAt").isNull() | (F.col("createdAt") > F.lit(upper))
        alone = fresh.where(~after).limit(2).count() < 2
        fresh.where(F.lit(alone) | after).write.mode("overwrite").parquet(f"{state}/pending")
        if not alone and written_at(now).count() == saved["logged"]:
            incremental_run(spark, fresh, totals_path, log_path, work, run_date, now, prefix, key_suffix, params, window=(resume, upper))

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
