"""Composed jobs: daily energy, incremental runs and reports."""
