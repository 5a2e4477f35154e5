"""Raw layer: keyed listing loads, census and area loads, and load audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions.dates import dmy_date_or_null, drop_month, iso_date_or_null
from lodgeflow.functions.numbers import round_half_up_int, valid_decimal_text, valid_integer_text
from lodgeflow.functions.text import stage_text
from lodgeflow.operators.arrivals import (
    MONTH_PARTITION,
    deal_by_key,
    first_arrivals,
    key_violations,
    require_keys,
    stage_listing_lines,
    with_scrape_month,
)
from lodgeflow.schemas import (
    AREA_CODE_COLUMNS,
    CENSUS_COUNT_COLUMNS,
    CENSUS_KEY,
    CENSUS_MEDIAN_COLUMNS,
    INTEGER_COLUMNS,
    LISTING_COLUMNS,
    LISTING_KEY,
    MISSING,
    REVIEW_SCORE_COLUMNS,
    SUBURB_COLUMNS,
)

FILE_ORDER = ("source_file", "line_no")
FIRST_DROP = "05_2020.csv"


# ---------------------------------------------------------------- listings


def kept_listings(lines: DataFrame, order: Sequence[str] = FILE_ORDER, extra: Sequence[str] = FILE_ORDER) -> DataFrame:
    """The raw listing table: one staged row per (listing_id, scraped_date).

    The first line in `order` wins (drops in binary file-name order, then line
    number). A null or missing-value key fails the query. Lines are dealt by listing, so
    what groups or ranks the kept rows by listing needs no further shuffle, and no task
    sorts the long lines of its input before they are dealt. They are counted first, as
    larger tables are dealt into more tasks.
    """
    return _first_lines(lines, order, extra)


def _first_lines(lines: DataFrame, order: Sequence[str], extra: Sequence[str], by_month: bool = False) -> DataFrame:
    carried = tuple(dict.fromkeys([*extra, *order]))
    dealt = deal_by_key(require_keys(stage_listing_lines(lines, extra=carried)), LISTING_KEY[:1], lines.count())
    if not by_month:
        return first_arrivals(dealt, LISTING_KEY, list(order)).select(*LISTING_COLUMNS, *extra)
    # The month follows from the key, so it only changes the order in which keys are ranked.
    return first_arrivals(with_scrape_month(dealt), (MONTH_PARTITION, *LISTING_KEY), list(order)).select(*LISTING_COLUMNS, *extra, MONTH_PARTITION)


def kept_by_month(lines: DataFrame, order: Sequence[str] = FILE_ORDER, extra: Sequence[str] = FILE_ORDER) -> DataFrame:
    """The rows of `kept_listings` with their scrape month, each task's rows in the order of their months.

    So a table that is partitioned by month is written without sorting the rows a second time.
    """
    return _first_lines(lines, order, extra, by_month=True)


def first_load_violations(lines: DataFrame, drop: str = FIRST_DROP) -> DataFrame:
    """Keys of one drop that block an all-or-nothing first load.

    A key is reported when a part is null or a missing-value token, or when it
    is on more than one line of the drop (exact copies included).
    """
    staged = stage_listing_lines(lines.filter(F.col("source_file") == drop), extra=("source_file",))
    return key_violations(staged, LISTING_KEY).select("listing_id", "scraped_date", F.col("lines").cast("long"))


# ---------------------------------------------------------------- census and areas


def _by_lower_name(df: DataFrame) -> dict[str, str]:
    return {c.lower(): c for c in df.columns}


def select_named(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pick `columns` by case-insensitive name; a missing one is an error."""
    names = _by_lower_name(df)
    missing = [c for c in columns if c.lower() not in names]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f"`{names[c.lower()]}`").alias(c.lower()) for c in columns])


def as_int(df: DataFrame, c: str) -> F.Column:
    """An int column: whole numbers unchanged, fractions rounded half away from zero."""
    if isinstance(df.schema[c].dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.col(c).cast("int")
    return round_half_up_int(c)


def census_counts_raw(census_counts: DataFrame) -> DataFrame:
    """The raw census count table: code + 108 int counts, lower-case names."""
    df = select_named(census_counts, (CENSUS_KEY, *CENSUS_COUNT_COLUMNS))
    return df.select(F.col(CENSUS_KEY).cast("string"), *[as_int(df, c).alias(c) for c in CENSUS_COUNT_COLUMNS])


def census_medians_raw(census_medians: DataFrame) -> DataFrame:
    """The raw census median table: every measure stored as int, averages rounded."""
    df = select_named(census_medians, (CENSUS_KEY, *CENSUS_MEDIAN_COLUMNS))
    return df.select(F.col(CENSUS_KEY).cast("string"), *[as_int(df, c).alias(c) for c in CENSUS_MEDIAN_COLUMNS])


def area_codes_raw(area_codes: DataFrame) -> DataFrame:
    df = select_named(area_codes, AREA_CODE_COLUMNS)
    return df.select(*[F.col(c).cast("string") for c in AREA_CODE_COLUMNS])


def suburbs_raw(suburbs: DataFrame) -> DataFrame:
    df = select_named(suburbs, SUBURB_COLUMNS)
    return df.select(*[F.col(c).cast("string") for c in SUBURB_COLUMNS])


def long_fields(wide: DataFrame, ids: Sequence[str], fields: Sequence[str], value_type: str = "int") -> DataFrame:
    """One row per id and field: (ids..., field, value)."""
    return wide.select(*ids, *[F.col(f).cast(value_type).alias(f) for f in fields]).unpivot(
        list(ids), list(fields), "field", "value"
    )


def require_unique_key(df: DataFrame, key: str, what: str) -> DataFrame:
    """Fail now if `key` is null or repeated in a (small) reference table."""
    bad = df.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1)).limit(1).collect()
    if bad:
        raise ValueError(f"{what}: null or repeated {key} {bad[0][key]!r}")
    return df


# ---------------------------------------------------------------- audits


def load_report(lines: DataFrame) -> DataFrame:
    """Per drop: lines read, rows kept by the keyed load, lines skipped, landing time."""
    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines_read"), F.min("arrived_at").alias("arrived_at")
    )
    keys = require_keys(lines.select(*[stage_text(k).alias(k) for k in LISTING_KEY], *FILE_ORDER))
    kept = (
        first_arrivals(keys, LISTING_KEY, list(FILE_ORDER))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows_loaded"))
    )
    return per_file.join(kept, "source_file", "left").select(
        "source_file",
        F.col("lines_read").cast("long"),
        F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
        (F.col("lines_read") - F.coalesce("rows_loaded", F.lit(0))).cast("long").alias("lines_skipped"),
        "arrived_at",
    )


def duplicate_keys(lines: DataFrame) -> DataFrame:
    """Keys on two or more lines: line, version and file counts, and the winning file.

    Lines are compared by a 128-bit hash of their staged values, so none of their
    text is shuffled. They are dealt by key once, into more tasks for larger tables,
    and only keys on several lines go on to have their versions and files counted.
    """
    staged = stage_listing_lines(lines, extra=("source_file",))
    values = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in LISTING_COLUMNS]
    hashed = staged.select(*LISTING_KEY, "source_file", F.unhex(F.md5(F.concat(*values))).alias("_content"))
    return (
        deal_by_key(hashed, LISTING_KEY, lines.count())
        .groupBy(*LISTING_KEY, "_content", "source_file")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .withColumn("lines", F.sum("_lines").over(Window.partitionBy(*LISTING_KEY)))
        .where("lines >= 2")
        .groupBy(*LISTING_KEY)
        .agg(
            F.max("lines").alias("lines"),
            F.count_distinct("_content").alias("versions"),
            F.count_distinct("source_file").alias("files"),
            F.min_by("source_file", F.struct("source_file")).alias("first_file"),
        )
    )


def late_scrapes(lines: DataFrame) -> DataFrame:
    """Per drop: off-month lines, and whether a drop for a later month landed first."""
    month = drop_month("source_file")
    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(
            F.when(F.substring("scraped_date", 1, 7) == F.date_format(month, "yyyy-MM"), 0).otherwise(1)
        ).alias("off_month_lines"),
        F.min("arrived_at").alias("arrived_at"),
    )
    per_file = per_file.withColumn("_month", month)
    # At most one row per calendar month, whose window looks at later months only.
    later = Window.orderBy(F.col("_month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    first_later = per_file.where("_month is not null").groupBy("_month").agg(F.min("arrived_at").alias("_first"))
    first_later = first_later.select("_month", F.min("_first").over(later).alias("_first_later"))
    return per_file.join(first_later, "_month", "left").select(
        "source_file",
        F.col("lines").cast("long"),
        F.col("off_month_lines").cast("long"),
        "arrived_at",
        F.coalesce(F.col("_first_later") < F.col("arrived_at"), F.lit(False)).alias("landed_late"),
    )


def value_rules() -> dict[str, F.Column]:
    """Per checked column, a predicate that is true when its staged text is readable."""
    rules = {
        "scraped_date": iso_date_or_null("scraped_date").isNotNull(),
        "host_since": dmy_date_or_null("host_since").isNotNull(),
    }
    for c in INTEGER_COLUMNS:
        rules[c] = valid_integer_text(c)
    for c in ("price", *REVIEW_SCORE_COLUMNS):
        rules[c] = valid_decimal_text(c)
    return rules


def invalid_values(kept: DataFrame) -> DataFrame:
    """Staged values (other than 'NaN') that the typed layers cannot read.

    Rows are filtered to those with any bad value before being split into one
    row per column, so clean rows never fan out.
    """
    rules = value_rules()
    bad = {c: (F.col(c) != F.lit(MISSING)) & ~F.coalesce(r, F.lit(False)) for c, r in rules.items()}
    flagged = kept.select(
        *LISTING_KEY,
        F.array(
            *[F.when(b, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c, b in bad.items()]
        ).alias("_bad"),
    ).filter(F.exists("_bad", lambda x: x.isNotNull()))
    return (
        flagged.select(*LISTING_KEY, F.explode("_bad").alias("_b"))
        .filter(F.col("_b").isNotNull())
        .select(*LISTING_KEY, "_b.column_name", "_b.value")
    )
