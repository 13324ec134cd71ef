"""Schemas, reads and writes of the telemetry, totals and run log tables."""
