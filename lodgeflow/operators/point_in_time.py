"""Joins of observations with values as they were known at the time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_as_of(
    rows: DataFrame, observed: DataFrame, key: Sequence[str], at: str, value: str, tie_order: Sequence[str] = ()
) -> DataFrame:
    """`rows` with the newest non-null `value` that `observed` has for their key on or before their date.

    Both sides hold the `key` columns and the date `at`; of several observations
    on one date, the first in `tie_order` counts. A row without an earlier
    observation, or with a null key or date, gets null.

    No range join is needed: the dates of both sides are merged in order and each
    takes the last value seen. One row per key and date enters that merge, however
    many rows a key has, and the join back is on equal keys and dates, which
    adaptive execution splits where one of them is very common.
    """
    order = F.struct(*tie_order) if tie_order else F.lit(0)
    daily = observed.where(F.col(value).isNotNull()).groupBy(*key, at).agg(F.min_by(value, order).alias("_value"))
    wanted = rows.select(*key, at).distinct().withColumn("_wanted", F.lit(True))
    so_far = Window.partitionBy(*key).orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = (
        wanted.unionByName(daily, allowMissingColumns=True)
        .withColumn(value, F.last("_value", ignorenulls=True).over(so_far))
        .where("_wanted")
        .select(*key, at, value)
    )
    return rows.join(known, [*key, at], "left")
