"""Reports over any span of months, from stored monthly summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.dates import label_to_month
from lodgeflow.operators.member_sets import MemberSets
from lodgeflow.operators.monthly import MonthlySummaries
from lodgeflow.plans.analyses import CORRELATED
from lodgeflow.plans.housing import area_name
from lodgeflow.schemas import ACTIVE, MISSING


def host_sets(month_latest: DataFrame, root: str) -> MemberSets:
    """The hosts of each area and month, and those with an active listing, stored at `root`."""
    sets = MemberSets(month_latest.sparkSession, root, flags=["active_hosts"])
    active = F.coalesce(F.col("has_availability") == ACTIVE, F.lit(False))
    sets.add_months(
        month_latest.select(
            area_name().alias("group"), "month", F.nullif("host_id", F.lit(MISSING)).alias("member"), active.alias("active_hosts")
        )
    )
    return sets


def hosts_over_periods(sets: MemberSets) -> DataFrame:
    """Different hosts of each area over every span of months."""
    return sets.counts_over_spans().withColumnsRenamed({"group": "area", "members": "hosts"})


def _moments(y: str, x: str, name: str) -> list[Column]:
    """Exact sums over the pairs in which neither value is null."""
    both = F.col(y).isNotNull() & F.col(x).isNotNull()
    y, x = F.col(y).cast("decimal(20,2)"), F.col(x).cast("decimal(12,2)")
    parts = {"n": F.lit(1).cast("decimal(12,0)"), "y": y, "x": x, "yy": y * y, "xx": x * x, "yx": y * x}
    return [F.coalesce(F.sum(F.when(both, v)), F.lit(0)).cast("decimal(38,4)").alias(f"{name}_{k}") for k, v in parts.items()]


def revenue_moments(mart: DataFrame, area_wide: DataFrame, path: str) -> MonthlySummaries:
    """For each month of the neighbourhood mart, what correlations of revenue and census medians are made of."""
    medians = area_wide.select("lga_name", *[c for _, c in CORRELATED])
    pairs = mart.select("listing_neighbourhood", label_to_month("month_year").alias("month"), "total_estimated_revenue").join(
        medians, F.col("listing_neighbourhood") == F.col("lga_name"), "left"
    )
    summaries = MonthlySummaries(mart.sparkSession, path)
    summaries.add(pairs.groupBy("month").agg(*[m for name, c in CORRELATED for m in _moments("total_estimated_revenue", c, name)]))
    return summaries


def correlations_over_periods(summaries: MonthlySummaries) -> DataFrame:
    """The census correlations over every span of months, from the stored sums alone."""
    stored = summaries.read()  # one row per month
    months = summaries.months()
    sums = [c for c in stored.columns if c != "month"]
    so_far = Window.partitionBy("from_month").orderBy("month")
    spans = stored.select("*", F.explode(F.filter(months, lambda m: m <= F.col("month"))).alias("from_month")).select(
        "from_month", F.col("month").alias("to_month"), *[F.sum(c).over(so_far).cast("decimal(38,4)").alias(c) for c in sums]
    )

    def spread(name: str, a: str, b: str) -> Column:
        """The count times the sum of products of deviations, exact until the end."""
        n, ab, sum_a, sum_b = (F.col(f"{name}_{k}") for k in ("n", a + b, a, b))
        return (n.cast("decimal(12,0)") * ab - sum_a.cast("decimal(24,2)") * sum_b.cast("decimal(24,2)")).cast("double")

    def correlation(name: str) -> Column:
        bottom = F.sqrt(spread(name, "y", "y")) * F.sqrt(spread(name, "x", "x"))
        return F.when(bottom > 0, spread(name, "y", "x") / bottom).alias(name)

    return spans.select("from_month", "to_month", *[correlation(name) for name, _ in CORRELATED])
