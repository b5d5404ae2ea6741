"""Column-level helpers, all built from Spark's own SQL functions."""

from pitwall.functions.columns import (
    full_name,
    lap_time_ms,
    position_score,
    race_start_timestamp,
    start_time_problem,
    wildcard_to_regex,
)

__all__ = [
    "full_name", "lap_time_ms", "position_score", "race_start_timestamp",
    "start_time_problem", "wildcard_to_regex",
]
