"""Stored summaries, one set of rows per month, of which the newest build counts."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class MonthlySummaries:
    """Summary rows with a `month` at the location `path`; adding a month again replaces it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def add(self, rows: DataFrame) -> None:
        rows.write.parquet(f"{self.path}/built={time.time_ns()}")

    def _builds(self) -> DataFrame:
        """One row per month with its newest build."""
        return self.spark.read.parquet(self.path).groupBy("month").agg(F.max("built").alias("built"))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).join(F.broadcast(self._builds()), ["month", "built"]).drop("built")

    def months(self) -> Column:
        """All stored months as one array."""
        return F.array(*[F.lit(r["month"]) for r in self._builds().collect()]).cast("array<date>")
