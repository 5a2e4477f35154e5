"""Text helpers: staging of raw values, case folding, ids and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.schemas import MISSING, MISSING_TOKENS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stage_text(c: str | Column) -> Column:
    """Store a raw value as text: a null or a gap token becomes 'NaN'.

    Nothing is trimmed and case is kept, so ' NaN' or 'N/a' stay as they are.
    """
    c = col(c).cast("string")
    return F.when(c.isNull() | c.isin(*MISSING_TOKENS), F.lit(MISSING)).otherwise(c)


def fill_missing(c: str | Column, default: str) -> Column:
    """Replace the staged gap 'NaN' by a default; a real null stays null."""
    c = col(c)
    return F.when(c == F.lit(MISSING), F.lit(default)).otherwise(c)


def match_key(c: str | Column) -> Column:
    """Case-insensitive join key: upper case, no trimming."""
    return F.upper(col(c))


def pad_with_ones(n: str | Column, width: int = 5) -> Column:
    """Left-pad a number with the digit 1 and cut it to `width` characters.

    This collides on purpose: 1, 11, 111, 1111 and 11111 all give '11111'.
    """
    return F.lpad(col(n).cast("string"), width, "1")


def pad_with_zeros(n: str | Column, width: int = 5) -> Column:
    """Left-pad a number with zeros to `width` digits, never cutting it."""
    s = col(n).cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def code_suffix(c: str | Column, width: int = 5) -> Column:
    """'LGA10050' -> '10050'."""
    return F.right(col(c), F.lit(width))


def surrogate_key(*cols: str | Column, sep: str = "-") -> Column:
    """Lower-case hex MD5 of the parts joined by `sep`; a null part is spelt out."""
    parts = [F.coalesce(col(c).cast("string"), F.lit("_null_")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))
