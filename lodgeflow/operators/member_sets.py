"""Exact sets of members per group and month, stored as bitmaps and merged on demand.

Members get dense numbers, those of one group next to each other, so that a group's
members fill few bitmaps. A month that is stored again replaces its older summary;
members keep their numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.operators.monthly import MonthlySummaries
from lodgeflow.sources import files

#: A group's new members are numbered by this many tasks.
SHARDS = 16


class MemberSets:
    """Which members each `group` has had in each month, at the location `root`.

    `flags` name conditions for which a set of its own is kept beside that of all members.
    """

    def __init__(self, spark: SparkSession, root: str, flags: Sequence[str] = ()):
        self.spark, self.flags, self.numbers = spark, list(flags), f"{root.rstrip('/')}/numbers"
        self.sets = MonthlySummaries(spark, f"{root.rstrip('/')}/sets")

    def add_months(self, rows: DataFrame) -> None:
        """Summarise whole months of `rows` (`group`, `month`, `member` and the boolean flags).

        A row without a member counts for its group's presence in the month only.
        """
        members = rows.groupBy("group", "month", "member").agg(*[F.bool_or(f).alias(f) for f in self.flags]).persist()
        try:
            self._number(members)
            numbered = members.join(self.spark.read.parquet(self.numbers), "member", "left")
            bit = F.bitmap_bit_position("number")
            sets = numbered.groupBy("group", "month", F.bitmap_bucket_number("number").alias("bucket")).agg(
                F.bitmap_construct_agg(bit).alias("members"), *[F.bitmap_construct_agg(F.when(F.col(f), bit)).alias(f) for f in self.flags]
            )
            self.sets.add(sets)
        finally:
            members.unpersist()

    def _number(self, members: DataFrame) -> None:
        """Append numbers for members that have none yet."""
        new = members.where("member is not null").groupBy("member").agg(F.min("group").alias("home"))
        last = 0
        if files.exists(self.spark, self.numbers):
            known = self.spark.read.parquet(self.numbers)
            new = new.join(known, "member", "left_anti")
            last = known.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
        shard = ["home", F.pmod(F.xxhash64("member"), F.lit(SHARDS)).alias("shard")]
        new = new.select("member", *shard)
        sizes = new.groupBy("home", "shard").agg(F.count(F.lit(1)).alias("size"))
        before = F.sum("size").over(Window.orderBy("home", "shard")) - F.col("size")  # one row per group and shard
        place = F.row_number().over(Window.partitionBy("home", "shard").orderBy("member"))
        starts = sizes.select("home", "shard", (before + last).alias("start"))
        same = new["home"].eqNullSafe(starts["home"]) & (new["shard"] == starts["shard"])
        numbered = new.withColumn("place", place).join(starts, same).select("member", (F.col("start") + F.col("place")).alias("number"))
        numbered.write.mode("append").parquet(self.numbers)

    def counts_over_spans(self) -> DataFrame:
        """Different members of each group in every span of stored months in which it is present.

        Returns `group`, `from_month`, `to_month`, `members` and a count per flag. For
        each first month, sets are merged month by month, so a span costs one merge.
        """
        months = self.sets.months()
        sets = ["members", *self.flags]
        spans = self.sets.read().select("group", "bucket", "month", *sets, F.explode(F.filter(months, lambda m: m <= F.col("month"))).alias("from_month"))
        in_order = Window.partitionBy("group", "bucket", "from_month").orderBy("month")

        def merged(column: str) -> Column:
            return F.bitmap_count(F.bitmap_or_agg(column).over(in_order)).alias(column)

        counted = spans.select("group", "from_month", "month", *map(merged, sets), F.lead("month").over(in_order).alias("next"))
        lasts = F.filter(months, lambda m: (m >= F.col("month")) & F.coalesce(m < F.col("next"), F.lit(True)))
        return (
            counted.select("group", "from_month", F.explode(lasts).alias("to_month"), *sets)
            .groupBy("group", "from_month", "to_month")
            .agg(*[F.sum(c).alias(c) for c in sets])
        )
