"""Date helpers for scrape dates, host start dates and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.functions.text import col

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DMY_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def iso_date_or_null(c: str | Column) -> Column:
    """A real calendar date written YYYY-MM-DD, else null."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def dmy_date_or_null(c: str | Column) -> Column:
    """A real date written day/month/year with 1 or 2 digit day and month, else null."""
    c = col(c)
    return F.when(c.rlike(DMY_DATE_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def iso_date(c: str | Column, what: str = "scraped_date") -> Column:
    """Strict YYYY-MM-DD date: an invalid value fails the query."""
    c = col(c)
    return F.coalesce(
        iso_date_or_null(c),
        F.raise_error(F.concat(F.lit(f"invalid {what}: "), F.coalesce(c, F.lit("null")))).cast("date"),
    )


def dmy_normalized(c: str | Column, what: str = "host_since") -> Column:
    """'21/2/2011' -> '21/02/2011'; an invalid date fails the query."""
    c = col(c)
    parsed = F.coalesce(
        dmy_date_or_null(c),
        F.raise_error(F.concat(F.lit(f"invalid {what}: "), F.coalesce(c, F.lit("null")))).cast("date"),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.date_format(parsed, "dd/MM/yyyy"))


def month_label(d: str | Column) -> Column:
    """MM/YYYY text of a date, the month key of the reporting layer."""
    return F.date_format(col(d), "MM/yyyy")


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def label_to_month(label: str | Column) -> Column:
    """'11/2020' -> 2020-11-01."""
    return F.to_date(F.concat(F.lit("01/"), col(label)), "dd/MM/yyyy")


def drop_month(source_file: str | Column) -> Column:
    """First day of the month a drop file is named for ('11_2020.csv', '11_2020_p02.csv')."""
    return F.try_to_date(F.substring(col(source_file), 1, 7), "MM_yyyy")
