"""Column expressions shared by the operators; all are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from encore.functions.exact import (
    half_up,
    half_up_ratio,
    line_revenue,
    money_sum,
    to_double,
)
from encore.functions.calendar import add_months_ts, complete_months, plus_one_year

__all__ = [
    "half_up",
    "half_up_ratio",
    "line_revenue",
    "money_sum",
    "to_double",
    "add_months_ts",
    "complete_months",
    "plus_one_year",
]
