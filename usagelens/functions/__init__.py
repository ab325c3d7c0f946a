"""Column expressions shared by the queries."""

from usagelens.functions.columns import (
    activity_date,
    bare_id,
    clean_id,
    credit_date,
    day_of_week,
    exact_avg,
    first_non_empty,
    money_sum,
    overage_cost,
    pct,
    ratio,
    total_ai_lines,
    usage_status,
    user_segment,
    year_month,
)

__all__ = [
    "activity_date", "bare_id", "clean_id", "credit_date", "day_of_week",
    "exact_avg", "first_non_empty", "money_sum", "overage_cost", "pct", "ratio", "total_ai_lines",
    "usage_status", "user_segment", "year_month",
]
