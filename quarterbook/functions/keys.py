"""Identifier expressions: operator numbers and tax ids (CNPJ)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

# A decimal number as the registry writes ids: optional sign, digits, optional '.' and digits.
DECIMAL_TEXT = r"^([+-]?)([0-9]+)(\.([0-9]+))?$"
PLAIN_ID = r"\A[0-9]{1,18}\z"


def _integral_parts(text: Column):
    t = strip_ws(text)
    matches = t.rlike(DECIMAL_TEXT)
    sign = F.regexp_extract(t, DECIMAL_TEXT, 1)
    digits = F.regexp_extract(t, DECIMAL_TEXT, 2)
    fraction = F.regexp_extract(t, DECIMAL_TEXT, 4)
    integral = matches & fraction.rlike(r"^0*$")
    return integral, sign, digits


def operator_id(text: Column) -> Column:
    """Operator number text as a 64-bit id: '007', ' 7 ' and '7.0' give 7; junk gives null.

    Nearly all ids are plain digits, which one short test settles; only others are taken apart.
    """
    integral, sign, digits = _integral_parts(text)
    signed = F.concat(F.when(sign == "-", F.lit("-")).otherwise(F.lit("")), digits)
    return F.when(text.rlike(PLAIN_ID), text.try_cast("bigint")).when(integral, signed.try_cast("bigint"))


def integer_text(text: Column, pad: int | None = None) -> Column:
    """Tax id rewritten as integer digits: leading zeros and '.0' go; other text gives null.

    With `pad` (14 for a CNPJ) non-negative ids are left-padded with zeros to that width
    instead; longer ids are kept whole rather than cut.
    """
    integral, sign, digits = _integral_parts(text)
    stripped = F.regexp_replace(digits, "^0+", "")
    plain = (F.when(~integral, F.lit(None).cast("string"))
             .when(stripped == "", F.lit("0"))
             .otherwise(F.concat(F.when(sign == "-", F.lit("-")).otherwise(F.lit("")), stripped)))
    if pad is None:
        return plain
    widened = F.when(F.length(plain) < pad, F.lpad(plain, pad, "0")).otherwise(plain)
    return F.when(plain.startswith("-"), plain).otherwise(widened)


def tax_id_digits(text: Column) -> Column:
    """Only the characters 0-9 of a tax id."""
    return F.regexp_replace(text, "[^0-9]", "")


def _digit(number: Column, i: int, width: int = 14) -> Column:
    """Digit i (1-based, from the left) of a `width`-digit number, by integer arithmetic.

    The number is below 2**52, so dividing in double precision and flooring is exact.
    """
    return F.floor(number / F.lit(float(10 ** (width - i)))) % 10


def _check_digit(number: Column, n: int) -> Column:
    """Expected digit n+1 of a CNPJ: weights ((n - i) mod 8) + 2 over digits 1..n, mod 11.

    r < 2 gives 0, else 11 - r, written branch-free as ((11 - r) mod 11) mod 10. The sum is
    unrolled into plain arithmetic so it stays inside generated code.
    """
    total = None
    for i in range(1, n + 1):
        term = _digit(number, i) * F.lit((n - i) % 8 + 2)
        total = term if total is None else total + term
    return ((F.lit(11) - total % 11) % 11) % 10


def digits_valid(d: Column) -> Column:
    """CNPJ test on a digits-only column: 14 digits, not all equal, both check digits correct.

    Callers should project the digits once (`tax_id_digits`) and pass the column. The check
    digits are computed on the 14-digit number with integer arithmetic and no branches, so the
    digits shared by both sums are evaluated once per row.
    """
    number = d.try_cast("bigint")
    mismatch = (F.abs(_digit(number, 13) - _check_digit(number, 12))
                + F.abs(_digit(number, 14) - _check_digit(number, 13)))
    well_formed = (F.length(d) == 14) & (d != F.repeat(F.substring(d, 1, 1), 14))
    return F.coalesce((mismatch == 0) & well_formed, F.lit(False))


def tax_id_valid(text: Column) -> Column:
    """Fourteen digits (punctuation ignored), not all equal, and both check digits correct.

    For large inputs prefer projecting `tax_id_digits` first and applying `digits_valid`.
    """
    return digits_valid(tax_id_digits(text))
