"""Reusable column expressions; all run JVM-side under whole-stage codegen."""

from loanbook.functions.columns import (
    clamp,
    finite,
    is_finite,
    keyed_uniform,
    large_money,
    money,
    money_sum,
    month_label,
    readable_date,
    round_half_even,
    total_money,
    trimmed,
)

__all__ = [
    "clamp",
    "finite",
    "is_finite",
    "keyed_uniform",
    "large_money",
    "money",
    "money_sum",
    "month_label",
    "readable_date",
    "round_half_even",
    "total_money",
    "trimmed",
]
