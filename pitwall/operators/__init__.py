"""Reusable DataFrame operators: conformation, delivery selection, joins, ranking."""

from pitwall.operators.conform import (
    PROCESSED, align_to_columns, audit_time, conform, partition_column_last, processed_columns,
)
from pitwall.operators.deliveries import dealt_out, distinct_rows_by, latest_copy, latest_per_key, of_delivery
from pitwall.operators.joins import RACE_RESULTS_COLUMNS, race_results_join, semi_join_null_safe
from pitwall.operators.ranking import rank_within, top_by_rank

__all__ = [
    "PROCESSED", "align_to_columns", "audit_time", "conform", "partition_column_last",
    "processed_columns", "dealt_out", "distinct_rows_by", "latest_copy", "latest_per_key", "of_delivery",
    "RACE_RESULTS_COLUMNS", "race_results_join", "semi_join_null_safe", "rank_within",
    "top_by_rank",
]
