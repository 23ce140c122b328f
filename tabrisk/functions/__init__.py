"""Column expressions shared by the operators; all are built-in Spark functions."""

from tabrisk.functions.columns import (
    day_of_offset,
    hour_of_day,
    is_missing,
    is_numeric_type,
    log_amount,
    predicted_class,
    stand_in_score,
)

__all__ = [
    "day_of_offset",
    "hour_of_day",
    "is_missing",
    "is_numeric_type",
    "log_amount",
    "predicted_class",
    "stand_in_score",
]
