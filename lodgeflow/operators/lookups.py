"""Lookups against small reference tables: area codes and the suburb map.

Reference tables are broadcast only after their size is checked against a
bound; a table over the bound joins through a normal shuffle instead, where
adaptive execution may still pick a broadcast from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.text import match_key

# Largest reference table (in rows) that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


# Results of size checks, per checked DataFrame object, so a table that feeds
# several lookups in one plan is counted once.
_CHECKED: dict[int, tuple[DataFrame, bool]] = {}


def within_rows(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True if `df` holds at most `max_rows` rows; reads at most `max_rows + 1` rows."""
    hit = _CHECKED.get(id(df))
    if hit is not None and hit[0] is df:
        return hit[1]
    small = df.limit(max_rows + 1).count() <= max_rows
    if len(_CHECKED) > 512:
        _CHECKED.clear()
    _CHECKED[id(df)] = (df, small)
    return small


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, basis: DataFrame | None = None) -> DataFrame:
    """`df` marked for broadcast if it (or `basis`, a table it has no more rows than)
    holds at most `max_rows` rows; otherwise `df` unchanged, for a shuffle join.
    """
    return F.broadcast(df) if within_rows(basis if basis is not None else df, max_rows) else df


def area_codes_by_name(area_codes: DataFrame, one_per_name: bool = False) -> DataFrame:
    """(name_key, lga_code) for matching an area name ignoring case.

    With `one_per_name`, a name listed under several codes takes the smallest
    code in binary order; otherwise every matching code is kept.
    """
    t = area_codes.select(match_key("lga_name").alias("name_key"), F.col("lga_code").cast("string"))
    t = t.filter(F.col("name_key").isNotNull())
    if one_per_name:
        t = t.groupBy("name_key").agg(F.min("lga_code").alias("lga_code"))
    return bounded_broadcast(t, basis=area_codes)


def suburbs_by_name(suburbs: DataFrame, one_per_suburb: bool = False) -> DataFrame:
    """(suburb_key, suburb_lga_name) for matching a suburb name ignoring case.

    With `one_per_suburb`, a suburb listed in several areas resolves to the
    smallest non-null area name in binary order (null if all are null), so a
    suburb never multiplies rows.
    """
    t = suburbs.select(match_key("suburb_name").alias("suburb_key"), F.col("lga_name").alias("suburb_lga_name"))
    t = t.filter(F.col("suburb_key").isNotNull())
    if one_per_suburb:
        t = t.groupBy("suburb_key").agg(F.min("suburb_lga_name").alias("suburb_lga_name"))
    return bounded_broadcast(t, basis=suburbs)


def attach_area_code(df: DataFrame, name_col: str, codes: DataFrame, out: str = "lga_code") -> DataFrame:
    """Left join `codes` on upper(`name_col`) = name_key; no match gives a null code."""
    joined = df.join(codes, match_key(name_col) == codes["name_key"], "left")
    return joined.drop("name_key").withColumnRenamed("lga_code", out) if out != "lga_code" else joined.drop("name_key")
