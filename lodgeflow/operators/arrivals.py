"""Keyed loading: staging, key checks, first-arrival wins and appends of new keys.

The raw listing table behaves like a table with a primary key and an
`ON CONFLICT DO NOTHING` insert: the first line to arrive for a key is kept,
later lines with that key are ignored, and reloading a drop adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions.text import stage_text
from lodgeflow.schemas import LISTING_COLUMNS, LISTING_KEY, MISSING
from lodgeflow.sources import files

# Stored raw listings are partitioned by the scrape month ('YYYY-MM'), so a
# load only reads the keys of the months its batch touches.
MONTH_PARTITION = "scrape_month"

#: Listing lines that one task gets where lines are dealt by key; sorting them takes about 150 MB.
TASK_LINES = 250_000
#: With more partitions than these (Spark's bypassMergeThreshold), a task that deals lines out holds them in memory first.
DIRECT_PARTITIONS = 200


def stage_listing_lines(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The 22 listing columns staged as text, followed by `extra` columns unchanged."""
    return df.select(*[stage_text(c).alias(c) for c in LISTING_COLUMNS], *extra)


def key_is_missing(key: Sequence[str] = LISTING_KEY) -> Column:
    cond = F.lit(False)
    for k in key:
        cond = cond | F.col(k).isNull() | (F.col(k) == F.lit(MISSING))
    return cond


def require_keys(df: DataFrame, key: Sequence[str] = LISTING_KEY) -> DataFrame:
    """Fail the query on a null or missing-value key part; otherwise pass rows through."""
    first = key[0]
    guarded = F.when(
        key_is_missing(key),
        F.raise_error(F.concat(F.lit("null or missing key part in "), F.lit(", ".join(key)))),
    ).otherwise(F.col(first))
    return df.withColumn(first, guarded.cast("string"))


def partitions_for(lines: int, most_direct: int = DIRECT_PARTITIONS) -> int:
    """Into how many partitions so many lines are dealt, so that a task's share doesn't grow with the table.

    Very large tables first get shares of up to five times the usual size, then more partitions.
    """
    return max(1, min(-(-lines // TASK_LINES), most_direct), -(-lines // (5 * TASK_LINES)))


def deal_by_key(df: DataFrame, key: Sequence[str], lines: int) -> DataFrame:
    """`df`, made from so many `lines`, dealt by `key` into tasks of bounded size.

    The number of tasks is fixed here unless one task could take all lines: Spark would
    merge partitions whose number it chose itself, by their compressed size. Every core
    gets a task, if the session has as many shuffle partitions.
    """
    needed = partitions_for(lines)
    if needed == 1:
        return df.repartition(*key)
    spark = df.sparkSession
    cores = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")), DIRECT_PARTITIONS)
    return df.repartition(max(needed, cores), *key)


def first_arrivals(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first in `order`.

    Planned as a top-1-per-key window; Spark keeps only the first row of each
    key within every input partition before the shuffle, so a key repeated
    millions of times moves as one row per partition.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_arrival", F.row_number().over(w)).filter(F.col("_arrival") == 1).drop("_arrival")


def keep_new_keys(batch: DataFrame, stored: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """Rows of `batch` whose key is not in `stored` (a left anti join)."""
    if stored is None:
        return batch
    return batch.join(stored.select(*key), list(key), "left_anti")


def key_violations(df: DataFrame, key: Sequence[str] = LISTING_KEY) -> DataFrame:
    """Keys that are null, a missing-value token, or on more than one row, with their row count."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("lines"))
    return counts.filter(key_is_missing(key) | (F.col("lines") > 1))


def with_scrape_month(df: DataFrame) -> DataFrame:
    """`df` with the month of each row, unless it has that already.

    The month is never null: Spark would write a text partition column that may be null
    as a new one, and so sort rows again that lie in the order of their months.
    """
    if MONTH_PARTITION in df.columns:
        return df
    return df.withColumn(MONTH_PARTITION, F.coalesce(F.substring("scraped_date", 1, 7), F.lit("")))


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at `path`, or None if there is none; `schema` reads a (possibly empty) table without inference."""
    if not files.exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def stored_key_schema() -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in (*LISTING_KEY, MONTH_PARTITION)])


def scrape_months(lines: DataFrame) -> list[str]:
    """The scrape months ('YYYY-MM') of some lines; first arrivals have the same, as the date is part of their key."""
    dates = lines.select(stage_text("scraped_date").alias("scraped_date"))
    return sorted(r[0] for r in with_scrape_month(dates).select(MONTH_PARTITION).distinct().collect())


def append_new_listing_keys(spark: SparkSession, batch: DataFrame, target: str, months: list[str] | None = None) -> list[str]:
    """Append the rows of `batch` whose key is not yet stored at `target`.

    `batch` must already hold one row per key. Only the stored months that the
    batch touches are read for the anti join. Returns those months
    ('YYYY-MM'), a small list; give them as `months` if they are known, or they are
    read from the batch. Idempotent: replaying a batch appends nothing.
    """
    months = scrape_months(batch) if months is None else months
    stored = read_stored(spark, target, stored_key_schema())
    if stored is not None:
        stored = stored.filter(F.col(MONTH_PARTITION).isin(months))
    new_rows = keep_new_keys(with_scrape_month(batch), stored, LISTING_KEY)
    new_rows.write.mode("append").partitionBy(MONTH_PARTITION).parquet(target)
    return months
