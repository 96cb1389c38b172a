"""Company tax ID (CNPJ) checks as Column expressions.

A CNPJ has 14 digits; the last two are modulo-11 check digits.  The check
digit of a weighted digit sum ``s`` is 0 when ``s % 11 < 2`` and
``11 - s % 11`` otherwise, which equals ``s * 10 % 11 % 10``.  All checks are
unrolled arithmetic on a digits column, so they stay inside whole-stage
codegen; callers should materialise the digits as a column first so the
expression names it rather than re-deriving it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sinistral.constants import CNPJ_WEIGHTS_FIRST, CNPJ_WEIGHTS_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cnpj_digits(cnpj: Column | str) -> Column:
    """Every non-digit character removed; null stays null. Leading zeros are never restored."""
    return F.regexp_replace(_col(cnpj), r"[^0-9]", "")


def _digit(digits: Column, pos: int) -> Column:
    # ascii() of a one-character digit string minus ascii('0'); safe on short strings.
    return F.ascii(F.substring(digits, pos, 1)) - F.lit(48)


def _check_digit(digits: Column, weights: tuple[int, ...]) -> Column:
    total = None
    for pos, weight in enumerate(weights, start=1):
        term = _digit(digits, pos) * F.lit(weight)
        total = term if total is None else total + term
    return F.pmod(total * F.lit(10), F.lit(11)) % F.lit(10)


def _all_same(digits: Column) -> Column:
    return digits == F.repeat(F.substring(digits, 1, 1), 14)


def _checks_pass(digits: Column) -> Column:
    return (_check_digit(digits, CNPJ_WEIGHTS_FIRST) == _digit(digits, 13)) & (
        _check_digit(digits, CNPJ_WEIGHTS_SECOND) == _digit(digits, 14)
    )


def cnpj_is_valid(digits: Column | str) -> Column:
    """True exactly when ``digits`` is a valid 14-digit CNPJ; never null (null is invalid)."""
    d = _col(digits)
    ok = F.when(F.length(d) != 14, F.lit(False)).when(_all_same(d), F.lit(False)).otherwise(_checks_pass(d))
    return F.coalesce(ok, F.lit(False))


def cnpj_invalid_reason(cnpj: Column | str, digits: Column | str) -> Column:
    """First failing check of a filed tax ID, or null when it is valid.

    Reasons, in order: ``missing`` (null), ``length`` (not 14 digits),
    ``repeated_digit`` (all 14 equal), ``check_digit``.
    """
    c, d = _col(cnpj), _col(digits)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(F.length(d) != 14, F.lit("length"))
        .when(_all_same(d), F.lit("repeated_digit"))
        .when(~_checks_pass(d), F.lit("check_digit"))
    )


def cnpj_defect(cnpj: Column | str, digits: Column | str) -> Column:
    """Profile class of a filed tax ID.

    ``missing``, ``valid`` (plain digits), ``formatted`` (valid digits written
    with punctuation), ``lost_zeros`` (short but valid once left-padded to 14),
    ``length``, ``repeated_digit`` or ``check_digit``.
    """
    c, d = _col(cnpj), _col(digits)
    padded = F.lpad(d, 14, "0")
    valid = cnpj_is_valid(d)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(valid & (c == d), F.lit("valid"))
        .when(valid, F.lit("formatted"))
        .when((F.length(d) < 14) & cnpj_is_valid(padded), F.lit("lost_zeros"))
        .when(F.length(d) != 14, F.lit("length"))
        .when(_all_same(d), F.lit("repeated_digit"))
        .otherwise(F.lit("check_digit"))
    )
