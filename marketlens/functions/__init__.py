"""Column expressions shared by the jobs."""

from marketlens.functions.exprs import (
    elapsed_days,
    elapsed_seconds,
    half_up_ratio,
    month_label,
    month_start,
    not_like,
    pretty_size,
    round_half_up,
)

__all__ = [
    "elapsed_days",
    "elapsed_seconds",
    "half_up_ratio",
    "month_label",
    "month_start",
    "not_like",
    "pretty_size",
    "round_half_up",
]
