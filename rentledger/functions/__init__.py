"""Column expressions shared by the operators: text cleaning, calendar arithmetic,
keyed random draws and money rounding. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from rentledger.functions.dates import (
    Horizon,
    month_end,
    month_spine,
    month_start,
    next_month_start,
)
from rentledger.functions.draws import uniform
from rentledger.functions.money import round_money, to_money
from rentledger.functions.text import clean_enum

__all__ = [
    "Horizon", "month_end", "month_spine", "month_start", "next_month_start",
    "uniform", "round_money", "to_money", "clean_enum",
]
