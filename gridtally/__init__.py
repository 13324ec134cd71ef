"""gridtally: daily energy totals from solar-inverter and meter telemetry on Spark.

The package turns irregular power samples and cumulative energy counters into
daily generation, output, import, export and consumption per device, keeps the
stored totals current through restart-safe incremental runs or Structured
Streaming, and reports on the health of the data and of the job.

Layout:

- ``sources``: declared schemas, table reads, appends and keyed upserts.
- ``functions``: column-level helpers (time zones, units, keys, tags).
- ``operators``: DataFrame -> DataFrame building blocks (filters, per-device
  series windows, aggregates, merges).
- ``plans``: composed jobs (daily energy, incremental runs, reports).
- ``streaming``: Structured Streaming versions of the jobs.
"""

from gridtally.settings import EnergyParams

__all__ = ["EnergyParams"]
