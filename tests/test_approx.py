"""Sketch answers stay within their stated error of the exact answers."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from lodgeflow import jobs

KEYS = ["listing_neighbourhood", "lga_code", "month_year"]


def test_approx_host_total(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = jobs.host_total(spark, folder).first()[0]
    approx = jobs.approx_host_total(spark, folder).first()[0]
    assert abs(approx - exact) <= 0.02 * exact


def test_approx_distinct_hosts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = jobs.mart_listing_neighbourhood(spark, folder).select(*KEYS, "distinct_hosts")
    approx = jobs.approx_distinct_hosts_by_area_month(spark, folder)
    j = exact.join(approx, [exact[k].eqNullSafe(approx[k]) for k in KEYS], "full_outer")
    assert j.filter(exact["distinct_hosts"].isNull() | approx["approx_distinct_hosts"].isNull()).count() == 0
    err = F.abs(F.col("approx_distinct_hosts") - F.col("distinct_hosts"))
    bad = j.filter(
        ((F.col("distinct_hosts") < 20) & (err > 1)) | ((F.col("distinct_hosts") >= 20) & (err > 0.05 * F.col("distinct_hosts")))
    )
    assert bad.count() == 0


def test_approx_median_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    silver = jobs.silver_listings(spark, folder).withColumnRenamed("date", "month_year")
    prices = silver.filter((F.col("has_availability") == "t") & F.col("price").isNotNull())
    approx = jobs.approx_median_price_by_area_month(spark, folder)
    w = Window.partitionBy(*KEYS)
    ranked = prices.select(*KEYS, F.col("price").cast("double").alias("p"), F.count(F.lit(1)).over(w).alias("n"))
    j = ranked.join(approx, [ranked[k].eqNullSafe(approx[k]) for k in KEYS])
    per_group = j.groupBy(*[ranked[k] for k in KEYS]).agg(
        F.first("n").alias("n"),
        F.sum((F.col("p") < F.col("approx_median_price")).cast("int")).alias("below"),
        F.sum((F.col("p") <= F.col("approx_median_price")).cast("int")).alias("upto"),
    )
    # Some rank r with below < r <= upto must lie within 0.01 n + 1 of n / 2.
    tol = F.col("n") * 0.01 + 1
    ok = (F.col("below") + 1 <= F.col("n") / 2 + tol) & (F.col("upto") >= F.col("n") / 2 - tol)
    assert per_group.filter(~ok).count() == 0
    assert per_group.count() == approx.count()
