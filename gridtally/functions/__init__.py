"""Column-level helpers: time zones, units, keys and tags."""
