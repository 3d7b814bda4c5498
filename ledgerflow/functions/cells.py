"""Decoding of workbook cells: account numbers, amounts and header labels.

Cells arrive as ``(kind, value)`` text pairs, with numbers written as plain
decimals and dates as ``yyyy-MM-dd``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import AMOUNT_TYPE, MISSING_AMOUNT_TOKENS

# A whole number, optionally written with a zero fraction such as 40123.0.
WHOLE_NUMBER_REGEX = r"^[0-9]+(\.0+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def account_number_from_text(value: Column | str) -> Column:
    """Column-1 text read as a whole number (``40123`` or ``40123.0``), else NULL.

    Caption and ``Total`` rows therefore get a NULL account.
    """
    v = _col(value)
    return F.when(
        v.rlike(WHOLE_NUMBER_REGEX),
        F.substring_index(v, ".", 1).try_cast("bigint"),
    )


def amount_from_text(value: Column | str) -> Column:
    """Exact decimal value of a number cell."""
    return _col(value).try_cast(AMOUNT_TYPE)


def amount_cell_state(kind: Column | str, value: Column | str) -> Column:
    """Classify an amount-area cell as ``number``, ``missing`` or ``invalid``.

    Error cells and the usual missing-value spellings read as missing; any
    other non-number cell is invalid and rejects its sheet.
    """
    k, v = _col(kind), _col(value)
    return (
        F.when(k == "number", F.lit("number"))
        .when((k == "error") | ((k == "text") & v.isin(*MISSING_AMOUNT_TOKENS)), F.lit("missing"))
        .otherwise(F.lit("invalid"))
    )


def label_text(kind: Column | str, value: Column | str) -> Column:
    """A header label as text: date cells are rendered ``MM/dd/yyyy``; other
    cells keep their text exactly, spaces and case included."""
    k, v = _col(kind), _col(value)
    return F.when(
        k == "date", F.date_format(F.try_to_date(v, "yyyy-MM-dd"), "MM/dd/yyyy")
    ).otherwise(v)
