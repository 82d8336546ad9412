"""Reusable column expressions."""

from pulsekit.functions.columns import (
    clean_vote,
    flag_from_text,
    is_valid,
    month_start,
    pct,
    quarter_start,
    ratio,
    utc_day,
    vote_label,
    week_start,
    weekday_number,
    whole_days,
)

__all__ = [
    "clean_vote",
    "flag_from_text",
    "is_valid",
    "month_start",
    "pct",
    "quarter_start",
    "ratio",
    "utc_day",
    "vote_label",
    "week_start",
    "weekday_number",
    "whole_days",
]
