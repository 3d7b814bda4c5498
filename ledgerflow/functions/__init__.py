"""Column expressions used across the jobs; all are built-in Spark functions,
so they stay inside whole-stage code generation."""

from ledgerflow.functions.cells import (
    account_number_from_text,
    amount_cell_state,
    amount_from_text,
    label_text,
)
from ledgerflow.functions.dates import calendar_parts, parse_period

__all__ = [
    "account_number_from_text",
    "amount_cell_state",
    "amount_from_text",
    "calendar_parts",
    "label_text",
    "parse_period",
]
