"""Structured Streaming versions of the jobs.

- ``counts``: live samples per device and local day (stateful aggregation,
  update mode, upserted by key into a Date-partitioned table).
- ``totals``: stored daily totals kept current by running the incremental
  job on every micro-batch (``foreachBatch``), with its own log row.
"""
