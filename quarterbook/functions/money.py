"""Money expressions: ledger balances as decimals, and rounding to the stored precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

AMOUNT_TYPE = "decimal(18,4)"
STORED_AMOUNT_TYPE = "decimal(15,2)"

# A plain number: optional minus, digits, optional '.' and digits.
# `\z` is the very end, where `$` would let a final line break pass.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def is_plain_number(value: Column) -> Column:
    """Null-tolerant test used for the per-file format check: nulls do not disqualify a file."""
    return value.isNull() | value.rlike(PLAIN_NUMBER)


def plain_number_text(value: Column) -> Column:
    """'R$ 1.234,56' -> '1234.56': drop 'R$', trim, drop every '.', read ',' as the point."""
    cleaned = F.replace(strip_ws(F.replace(value, F.lit("R$"), F.lit(""))), F.lit("."), F.lit(""))
    return F.replace(cleaned, F.lit(","), F.lit("."))


def brazilian_to_decimal(value: Column) -> Column:
    """'R$ 1.234,56' -> 1234.56.

    Text that is no number after cleaning gives 0; null stays null. A value too large for the type
    raises instead of passing as junk.
    """
    cleaned = plain_number_text(value)
    return (F.when(value.isNull(), F.lit(None).cast(AMOUNT_TYPE))
            .when(cleaned.rlike(PLAIN_NUMBER), cleaned.cast(AMOUNT_TYPE))
            .otherwise(F.lit(0).cast(AMOUNT_TYPE)))


def ledger_amount(value: Column, file_is_plain: Column) -> Column:
    """A balance read by its file's format: plain files pass numbers through as written."""
    return F.when(file_is_plain, value.cast(AMOUNT_TYPE)).otherwise(brazilian_to_decimal(value))


def to_stored_amount(value: Column) -> Column:
    """Round to cents and cast to the stored type; overflow gives null (checked by callers)."""
    return F.round(value, 2).try_cast(STORED_AMOUNT_TYPE)
