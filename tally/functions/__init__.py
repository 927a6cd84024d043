"""Column expressions with the exact semantics the reports need."""

from tally.functions.names import full_name
from tally.functions.money import line_value, truncated_mean, LINE_VALUE_TYPE
from tally.functions.time import (
    year_start, period_of_year, in_period, whole_days_between, month_start, order_year,
)

__all__ = [
    "full_name", "line_value", "truncated_mean", "LINE_VALUE_TYPE",
    "year_start", "period_of_year", "in_period", "whole_days_between",
    "month_start", "order_year",
]
