"""Sketch-based dashboard measures: bounded memory per group at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.schemas import ACTIVE

# HyperLogLog++ relative standard deviations: 0.5% for one global count
# (2% is four deviations), 1% per group (5% is five deviations).
GLOBAL_RSD = 0.005
GROUP_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most n / 10,000 ranks.
QUANTILE_ACCURACY = 10_000


def approx_host_total(silver: DataFrame) -> DataFrame:
    return silver.agg(F.approx_count_distinct("host_id", GLOBAL_RSD).cast("long").alias("approx_distinct_hosts"))


def approx_distinct_hosts_by_area_month(silver: DataFrame) -> DataFrame:
    return silver.groupBy("listing_neighbourhood", "lga_code", F.col("date").alias("month_year")).agg(
        F.approx_count_distinct("host_id", GROUP_RSD).cast("long").alias("approx_distinct_hosts")
    )


def approx_median_price_by_area_month(silver: DataFrame) -> DataFrame:
    active = silver.filter((F.col("has_availability") == F.lit(ACTIVE)) & F.col("price").isNotNull())
    return active.groupBy("listing_neighbourhood", "lga_code", F.col("date").alias("month_year")).agg(
        F.percentile_approx(F.col("price").cast("double"), 0.5, QUANTILE_ACCURACY).cast("double").alias("approx_median_price")
    )
