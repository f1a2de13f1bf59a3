"""Streaming intake of enrollment extracts that arrive over time."""

from rollbook.streaming.intake import (
    read_cohort,
    start_cohort_intake,
    take_in_batch,
)

__all__ = ["read_cohort", "start_cohort_intake", "take_in_batch"]
