"""Default timestamps for the built-in queries.

The values are fixed so that query results are reproducible. Each query takes its timestamp as a
keyword argument; scheduled jobs pass the current time.
"""

LOAD_TIME = 1_712_620_800
"""Load timestamp written to the ``as_of`` column, in epoch seconds (2024-04-09 UTC)."""

REPORT_TIME = 1_711_929_600
"""Reference time for point-in-time reports, in epoch seconds (2024-04-01 UTC)."""

TRAINING_CUTOFF = 1_711_065_600
"""Boundary between a model's training and scoring periods, in epoch seconds (2024-03-22 UTC)."""
