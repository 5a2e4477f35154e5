"""Monthly marts: activity, price, host and revenue measures by neighbourhood, type and host area.

The legacy mart definitions join each listing row to every row of its host, so counts
and sums repeat once per host observation. Materialising that fan-out costs
the sum over hosts of (observations)^2 rows. Here it is reproduced with
weights instead: each listing row carries w = its host's row count and s = its
host's superhost row count, counts become Σw, sums Σ(x·w), means their ratio
and the median a w-weighted percentile. The result is identical and the row
count stays that of the listing table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.dates import month_label
from lodgeflow.functions.numbers import (
    RESULT,
    exact_money_ratio,
    exact_ratio,
    pct_change_decimal,
    pct_change_truncated,
)
from lodgeflow.schemas import ACTIVE

NEIGHBOURHOOD_KEYS = ("listing_neighbourhood", "lga_code", "month_year")
PROPERTY_KEYS = ("property_type", "room_type", "accommodates", "month_year")

PROFILE = (
    "active_listing_rate",
    "min_price",
    "max_price",
    "median_price",
    "avg_price",
    "distinct_hosts",
    "superhost_rate",
    "avg_review_score",
)
VOLUME = ("total_stays", "total_estimated_revenue", "avg_estimated_revenue_per_active_listing")


def host_weights(silver_hosts: DataFrame) -> DataFrame:
    """Per host_id: w = host rows, s = host rows flagged superhost. One row per host."""
    return silver_hosts.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("w"),
        F.sum(F.when(F.col("host_is_superhost") == F.lit(ACTIVE), 1).otherwise(0)).cast("long").alias("s"),
    )


def _per_host(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Listing rows summed per group, host, activity and price.

    This comes before the join with host values, so a host with a large share of
    all rows meets it as few rows. `first` marks one row of each host in a group, so
    different hosts are counted by a sum; counting them as distinct values would copy
    every row and shuffle the copies.
    """
    dealt = rows.repartition(*keys, "host_id")
    summed = dealt.groupBy(*keys, "host_id", F.coalesce(F.col("has_availability") == F.lit(ACTIVE), F.lit(False)).alias("active"), "price").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.lit(30) - F.col("availability_30")).alias("stays"),
        F.sum("review_scores_rating").alias("rating"),
        F.count("review_scores_rating").alias("rated"),
    )
    place = F.row_number().over(Window.partitionBy(*keys, "host_id").orderBy("price"))
    return summed.withColumn("first", F.col("host_id").isNotNull() & (place == 1))


def weighted_groups(silver: DataFrame, weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summed listing rows with their host weights; a host without rows weighs 1 and 0."""
    out = _per_host(silver.withColumnRenamed("date", "month_year"), keys).join(weights, "host_id", "left")
    return out.withColumns({"w": F.coalesce("w", F.lit(1)).cast("long"), "s": F.coalesce("s", F.lit(0)).cast("long")})


def _measures(groups: DataFrame, keys: Sequence[str], superhosts: Column) -> DataFrame:
    """Measures per `keys` from rows of `_per_host` with a weight `w`."""
    active, price, w = F.col("active"), F.col("price"), F.col("w")
    rows, stays = w * F.col("n"), w * F.col("stays")
    g = groups.groupBy(*keys).agg(
        F.sum(F.when(active, rows).otherwise(0)).cast("long").alias("active_listings"),
        F.sum(rows).cast("long").alias("total_listings"),
        F.min(F.when(active, price)).alias("min_price"),
        F.max(F.when(active, price)).alias("max_price"),
        F.percentile(F.when(active, price), F.lit(0.5), rows).alias("median_price"),
        F.sum(F.when(active, price * rows)).alias("_price_sum"),
        F.sum(F.when(active & price.isNotNull(), rows)).alias("_price_n"),
        F.sum(F.when(F.col("first"), 1).otherwise(0)).alias("distinct_hosts"),
        superhosts.alias("_superhosts"),
        F.sum(F.when(active, F.col("rating") * w)).alias("_rating_sum"),
        F.sum(F.when(active & (F.col("rated") > 0), F.col("rated") * w)).alias("_rating_n"),
        F.sum(F.when(active, stays).otherwise(0)).cast("long").alias("total_stays"),
        F.sum(F.when(active, stays * price).otherwise(0)).alias("_revenue"),
    )
    return g.select(
        *keys,
        "active_listings",
        "total_listings",
        (F.try_divide(F.col("active_listings").cast("double"), F.nullif("total_listings", F.lit(0))) * 100)
        .cast("double")
        .alias("active_listing_rate"),
        F.col("min_price").cast("decimal(10,2)"),
        F.col("max_price").cast("decimal(10,2)"),
        F.col("median_price").cast("double"),
        exact_money_ratio("_price_sum", "_price_n").alias("avg_price"),
        F.col("distinct_hosts").cast("long"),
        exact_ratio("_superhosts", F.nullif("distinct_hosts", F.lit(0))).alias("superhost_rate"),
        exact_money_ratio("_rating_sum", "_rating_n").alias("avg_review_score"),
        "total_stays",
        F.col("_revenue").cast(RESULT).alias("total_estimated_revenue"),
        exact_money_ratio("_revenue", F.nullif("active_listings", F.lit(0))).alias(
            "avg_estimated_revenue_per_active_listing"
        ),
    )


def _with_previous(m: DataFrame, part: Sequence[str], order: Sequence[str], null_keys_blank: Sequence[str] = ()) -> DataFrame:
    """Adds the active and inactive counts of the previous month within `part`.

    `order` names the month, then what tells rows of one month apart, such as a second
    area code of the same name; of several rows, the last one counts. The measures
    hold one row per group and month, so these windows run over a small table.
    """
    month = order[0]
    m = m.withColumn("_place", F.dense_rank().over(Window.partitionBy(*part).orderBy(month)))
    w = Window.partitionBy(*part).orderBy("_place").rangeBetween(Window.unboundedPreceding, -1)
    inactive = F.col("total_listings") - F.col("active_listings")
    prev_a = F.max_by("active_listings", F.struct(*order)).over(w)
    prev_i = F.max_by(inactive, F.struct(*order)).over(w)
    if null_keys_blank:
        blank = F.lit(False)
        for k in null_keys_blank:
            blank = blank | F.col(k).isNull()
        prev_a = F.when(~blank, prev_a)
        prev_i = F.when(~blank, prev_i)
    return m.withColumns(
        {
            "inactive_listings": inactive,
            "prev_active_listings": prev_a.cast("long"),
            "prev_inactive_listings": prev_i.cast("long"),
        }
    ).drop("_place")


# ---------------------------------------------------------------- legacy rules


def listing_neighbourhood_mart(silver: DataFrame, silver_hosts: DataFrame) -> DataFrame:
    """Monthly measures per listing neighbourhood, area code and MM/YYYY month.

    Legacy rules: host fan-out weights, previous month in text order
    of MM/YYYY, and whole-number percent changes that are 0 without a usable
    previous value.
    """
    groups = weighted_groups(silver, host_weights(silver_hosts), NEIGHBOURHOOD_KEYS)
    m = _measures(groups, NEIGHBOURHOOD_KEYS, F.sum(F.col("s") * F.col("n")))
    m = _with_previous(m, ["listing_neighbourhood"], ["month_year", "lga_code"])
    return m.select(
        *NEIGHBOURHOOD_KEYS,
        "prev_active_listings",
        "active_listings",
        *PROFILE,
        pct_change_truncated("active_listings", "prev_active_listings").alias("pct_change_active_listings"),
        pct_change_truncated("inactive_listings", "prev_inactive_listings").alias("pct_change_inactive_listings"),
        *VOLUME,
    )


def property_type_mart(silver: DataFrame, silver_hosts: DataFrame) -> DataFrame:
    """Monthly measures per property type, room type and capacity (legacy rules).

    A group with a null key gets null previous values, and no percent change
    or active count is output.
    """
    groups = weighted_groups(silver, host_weights(silver_hosts), PROPERTY_KEYS)
    m = _measures(groups, PROPERTY_KEYS, F.sum(F.col("s") * F.col("n")))
    m = _with_previous(m, PROPERTY_KEYS[:3], ["month_year"], null_keys_blank=PROPERTY_KEYS[:3])
    return m.select(*PROPERTY_KEYS, *PROFILE, "prev_active_listings", "prev_inactive_listings", *VOLUME)


def host_neighbourhood_mart(silver_hosts: DataFrame, fact: DataFrame) -> DataFrame:
    """Monthly distinct hosts and summed nightly prices per host neighbourhood (legacy rules).

    The legacy definition joins every host row to every fact row of the host. Here the
    host rows are counted per (host, neighbourhood, code) and fact prices summed
    per (host, month) first, so the join meets two aggregated tables and the
    product c·Σprice equals the fanned-out sum.
    """
    hosts = silver_hosts.groupBy("host_id", "host_neighbourhood", "lga_code").agg(F.count(F.lit(1)).alias("c"))
    prices = fact.groupBy("host_id", "date").agg(F.sum("price").alias("p"))
    per_host = hosts.join(prices, "host_id").withColumn("host_revenue", F.col("c") * F.col("p"))
    g = per_host.groupBy("host_neighbourhood", F.col("date").alias("month_year")).agg(
        F.count_distinct("host_id").alias("num_distinct_hosts"), F.sum("host_revenue").alias("_total")
    )
    return g.select(
        "host_neighbourhood",
        "month_year",
        F.col("num_distinct_hosts").cast("long"),
        F.round(F.col("_total"), 2).cast(RESULT).alias("total_estimated_revenue"),
        exact_money_ratio("_total", "num_distinct_hosts").alias("estimated_revenue_per_host"),
    )


# ---------------------------------------------------------------- corrected


def _measures_corrected(month_latest: DataFrame, host_month: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Measures per `keys` and month: each listing once, with its host's superhost flag of that month."""
    keys = (*keys, "month")
    flags = host_month.select("host_id", "month", "host_is_superhost")
    groups = _per_host(month_latest.withColumnRenamed("date", "month_year"), keys).join(flags, ["host_id", "month"], "left")
    superhosts = F.sum(F.when(F.col("first") & (F.col("host_is_superhost") == F.lit(ACTIVE)), 1).otherwise(0))
    return _measures(groups.withColumn("w", F.lit(1).cast("long")), keys, superhosts)


def neighbourhood_measures_corrected(month_latest: DataFrame, host_month: DataFrame) -> DataFrame:
    """The per-month corrected measures before previous-month values are attached."""
    return _measures_corrected(month_latest, host_month, NEIGHBOURHOOD_KEYS)


def listing_neighbourhood_mart_corrected(month_latest: DataFrame, host_month: DataFrame) -> DataFrame:
    """Monthly neighbourhood measures: no fan-out, true month order, decimal percent changes."""
    return finish_neighbourhood_corrected(neighbourhood_measures_corrected(month_latest, host_month))


def finish_neighbourhood_corrected(m: DataFrame) -> DataFrame:
    """Previous-month values and percent changes over stored corrected measures."""
    m = _with_previous(m, ["listing_neighbourhood"], ["month", "lga_code"])
    return m.select(
        *NEIGHBOURHOOD_KEYS,
        "prev_active_listings",
        "active_listings",
        *PROFILE,
        pct_change_decimal("active_listings", "prev_active_listings").alias("pct_change_active_listings"),
        pct_change_decimal("inactive_listings", "prev_inactive_listings").alias("pct_change_inactive_listings"),
        *VOLUME,
    )


def property_type_mart_corrected(month_latest: DataFrame, host_month: DataFrame) -> DataFrame:
    """Monthly property-type measures: each listing once, true month order, decimal percent changes."""
    m = _measures_corrected(month_latest, host_month, PROPERTY_KEYS)
    m = _with_previous(m, PROPERTY_KEYS[:3], ["month"], null_keys_blank=PROPERTY_KEYS[:3])
    return m.select(
        *PROPERTY_KEYS,
        *PROFILE,
        "prev_active_listings",
        "prev_inactive_listings",
        *VOLUME,
        pct_change_decimal("active_listings", "prev_active_listings").alias("pct_change_active_listings"),
        pct_change_decimal("inactive_listings", "prev_inactive_listings").alias("pct_change_inactive_listings"),
    )


def host_neighbourhood_mart_corrected(month_latest: DataFrame, host_month: DataFrame) -> DataFrame:
    """Monthly hosts and stay-based revenue per host neighbourhood, one host row per month."""
    active = F.col("has_availability") == F.lit(ACTIVE)
    revenue = month_latest.groupBy("host_id", "month").agg(
        F.sum(F.when(active, (F.lit(30) - F.col("availability_30")) * F.col("price"))).alias("r")
    )
    hosts = host_month.select("host_id", "month", "host_neighbourhood").join(revenue, ["host_id", "month"], "left")
    hosts = hosts.withColumn("r", F.coalesce("r", F.lit(0)))
    g = hosts.groupBy("host_neighbourhood", month_label("month").alias("month_year")).agg(
        F.count_distinct("host_id").alias("num_distinct_hosts"), F.sum("r").alias("_total")
    )
    return g.select(
        "host_neighbourhood",
        "month_year",
        F.col("num_distinct_hosts").cast("long"),
        F.round(F.col("_total"), 2).cast(RESULT).alias("total_estimated_revenue"),
        exact_money_ratio("_total", "num_distinct_hosts").alias("estimated_revenue_per_host"),
    )
