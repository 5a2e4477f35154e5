"""Numeric helpers: strict reads of numeric text, exact ratios and rounding.

Money stays decimal end to end. Ratios divide exact decimals with enough
scale that rounding to two places happens once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.functions.text import col
from lodgeflow.schemas import MISSING

# Whole numbers: optional sign, digits, optionally a point and only zeros (3 or 3.0).
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"
# Prices and scores: at most 8 digits before the point, any fraction digits.
DECIMAL_PATTERN = r"^[+-]?([0-9]{1,8}(\.[0-9]*)?|\.[0-9]+)\z"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

MONEY = "decimal(10,2)"
RESULT = "decimal(20,2)"


def _whole_value(c: Column) -> Column:
    return c.try_cast("decimal(38,0)")


def valid_integer_text(c: str | Column) -> Column:
    c = col(c)
    v = _whole_value(c)
    return c.rlike(INTEGER_PATTERN) & v.isNotNull() & v.between(INT_MIN, INT_MAX)


def valid_decimal_text(c: str | Column) -> Column:
    return col(c).rlike(DECIMAL_PATTERN)


def _fail(name: str, c: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"invalid {name}: "), c))


def text_to_int(c: str | Column, name: str) -> Column:
    """Strict integer read: 'NaN' and null give null, '3.0' gives 3, bad text fails.

    Each value is parsed once. Long expressions over many columns end up in one generated
    method, and Java never compiles a method of more than 8000 bytes.
    """
    c = col(c)
    value = F.when(c.rlike(INTEGER_PATTERN), _whole_value(c).try_cast("int"))
    return F.when(c != F.lit(MISSING), F.coalesce(value, _fail(name, c).cast("int")))


def text_to_money(c: str | Column, name: str, missing_as: Column | None = None) -> Column:
    """Strict decimal(10,2) read; 'NaN' gives `missing_as` (null by default)."""
    c = col(c)
    missing = F.lit(None) if missing_as is None else missing_as
    text = F.when(c == F.lit(MISSING), missing.cast("string")).when(~valid_decimal_text(c), _fail(name, c).cast("string")).otherwise(c)
    return text.cast(MONEY)


def round_half_up_int(c: str | Column) -> Column:
    """Round a number to an int, half away from zero (0.8 -> 1, 2.5 -> 3)."""
    return F.round(col(c).cast("decimal(38,6)"), 0).cast("int")


def exact_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """num / den rounded once to `places`, half away from zero; null on a zero divisor."""
    q = F.try_divide(col(num).cast("decimal(28,2)"), col(den).cast("decimal(20,0)"))
    return F.round(q, places).cast(RESULT)


def exact_money_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """Like exact_ratio for a decimal numerator with more than two places."""
    q = F.try_divide(col(num).cast("decimal(30,4)"), col(den).cast("decimal(20,0)"))
    return F.round(q, places).cast(RESULT)


def trunc_div(a: str | Column, b: str | Column) -> Column:
    """Whole-number division truncating toward zero, as SQL integer division does."""
    return F.try_divide(col(a).cast("decimal(20,0)"), col(b).cast("decimal(20,0)")).cast("long")


def pct_change_truncated(cur: str | Column, prev: str | Column) -> Column:
    """((cur - prev) div prev) * 100 in whole numbers, 0 when prev is null or 0."""
    cur, prev = col(cur).cast("long"), col(prev).cast("long")
    return F.when(prev.isNull() | (prev == 0), F.lit(0).cast("long")).otherwise(
        trunc_div(cur - prev, prev) * 100
    )


def pct_change_decimal(cur: str | Column, prev: str | Column) -> Column:
    """100 * (cur - prev) / prev rounded to 2 places; null when prev is null or 0."""
    cur, prev = col(cur), col(prev)
    num = ((cur - prev) * 100).cast("decimal(28,2)")
    return F.round(F.try_divide(num, F.nullif(prev, F.lit(0)).cast("decimal(20,0)")), 2).cast(RESULT)
