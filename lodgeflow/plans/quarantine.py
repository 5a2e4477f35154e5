"""Loads that go on although some lines cannot be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators.arrivals import append_new_listing_keys, deal_by_key, first_arrivals, read_stored, stage_listing_lines
from lodgeflow.plans.raw import FILE_ORDER, value_rules
from lodgeflow.schemas import LISTING_COLUMNS, LISTING_KEY, MISSING


def judge_lines(lines: DataFrame) -> DataFrame:
    """Staged lines with `unreadable`, the names of the columns that the typed layers cannot read.

    A missing part of the key counts as unreadable, other missing values do not.
    """
    faults = {c: (F.col(c) != MISSING) & ~F.coalesce(readable, F.lit(False)) for c, readable in value_rules().items()}
    for part in LISTING_KEY:
        faults[part] = faults.get(part, F.lit(False)) | (F.col(part) == MISSING)
    named = F.array_compact(F.array(*[F.when(fault, F.lit(c)) for c, fault in faults.items()]))
    return stage_listing_lines(lines, extra=FILE_ORDER).withColumn("unreadable", named)


def load_with_quarantine(spark: SparkSession, lines: DataFrame, target: str, quarantine: str) -> None:
    """Append the readable lines with new keys to `target`, and unreadable ones whole to `quarantine`.

    The first readable line of each key wins, so a later one takes a key whose first
    line is unreadable. Loading the same lines again adds to neither table, also
    after a run that stopped between the two.
    """
    judged = judge_lines(lines)
    readable = judged.where(F.size("unreadable") == 0).drop("unreadable")
    readable = deal_by_key(readable, LISTING_KEY, lines.count())
    append_new_listing_keys(spark, first_arrivals(readable, LISTING_KEY, list(FILE_ORDER)), target)

    # A drop sent again under its name may hold other text on the same line.
    content = F.xxhash64(*LISTING_COLUMNS).alias("content")
    aside = judged.where(F.size("unreadable") > 0)
    stored = read_stored(spark, quarantine, aside.schema)
    if stored is not None:
        known = stored.select(*FILE_ORDER, content)
        aside = aside.select("*", content).join(known, [*FILE_ORDER, "content"], "left_anti").drop("content")
    aside.write.mode("append").parquet(quarantine)


def key_outcomes(loaded: DataFrame, quarantined: DataFrame) -> DataFrame:
    """For every key that came on any line, the line loaded for it, if any, and how many were set aside."""
    aside = quarantined.groupBy(*LISTING_KEY).agg(F.count(F.lit(1)).alias("quarantined_lines"))
    return loaded.select(*LISTING_KEY, *FILE_ORDER).join(aside, list(LISTING_KEY), "full").select(
        *LISTING_KEY, *FILE_ORDER, F.coalesce("quarantined_lines", F.lit(0)).alias("quarantined_lines")
    )
