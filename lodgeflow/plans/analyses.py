"""Business questions over the marts: best and worst areas, census correlations,
stays in the top areas, host concentration and mortgage coverage.

Every ranking here runs over one row per area after aggregation, so the global
windows and top-k sorts touch a table the size of the area list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.dates import label_to_month
from lodgeflow.functions.numbers import RESULT, exact_money_ratio, exact_ratio
from lodgeflow.functions.stats import pearson
from lodgeflow.schemas import ACTIVE

SINCE_LABEL = "04/2020"
CORRELATED = (
    ("age_revenue_correlation", "median_age_persons"),
    ("mortgage_revenue_correlation", "median_mortgage_repay_monthly"),
    ("hhd_inc_revenue_correlation", "median_tot_hhd_inc_weekly"),
    ("rent_revenue_correlation", "median_rent_weekly"),
)


# ---------------------------------------------------------------- revenue ranks


def area_revenue_ranks(mart: DataFrame, corrected: bool = False, since: str = SINCE_LABEL) -> DataFrame:
    """Total revenue per neighbourhood since a month, ranked from both ends.

    Under the legacy rules, months compare as MM/YYYY text (so '01/2021' < '04/2020' is
    dropped) and a null total ranks first descending. Corrected: months
    compare as dates and a null total ranks last both ways.
    """
    if corrected:
        kept = mart.filter(label_to_month("month_year") >= label_to_month(F.lit(since)))
    else:
        kept = mart.filter(F.col("month_year") >= F.lit(since))
    totals = kept.groupBy("listing_neighbourhood").agg(F.sum("total_estimated_revenue").cast(RESULT).alias("total_revenue"))
    desc = F.col("total_revenue").desc_nulls_last() if corrected else F.col("total_revenue").desc_nulls_first()
    # One row per area: a single ordered window over this small table.
    return totals.select(
        "listing_neighbourhood",
        "total_revenue",
        F.rank().over(Window.orderBy(desc)).cast("int").alias("rank_desc"),
        F.rank().over(Window.orderBy(F.col("total_revenue").asc_nulls_last())).cast("int").alias("rank_asc"),
    )


def best_worst_areas(ranks: DataFrame, area_long: DataFrame, k: int = 3) -> DataFrame:
    """Census profile (one row per field) of the top and bottom k areas by revenue."""
    ends = ranks.filter(((F.col("rank_desc") <= k) | (F.col("rank_asc") <= k)) & F.col("total_revenue").isNotNull())
    ends = F.broadcast(ends.select("listing_neighbourhood", "total_revenue"))
    out = area_long.join(ends, area_long["lga_name"] == ends["listing_neighbourhood"])
    return out.select("lga_code", "lga_name", "total_revenue", "field", "value").orderBy(
        F.col("total_revenue").desc(), "lga_code", "field"
    )


# ---------------------------------------------------------------- correlations


def census_correlations(mart: DataFrame, area_wide: DataFrame, which=CORRELATED) -> DataFrame:
    """Pearson correlation of monthly neighbourhood revenue with census medians.

    Each pair set skips nulls on either side. One row, or none for an empty mart.
    """
    medians = area_wide.select("lga_name", *[c for _, c in which])
    pairs = mart.select("listing_neighbourhood", "total_estimated_revenue").join(
        medians, mart["listing_neighbourhood"] == medians["lga_name"], "left"
    )
    g = pairs.agg(F.count(F.lit(1)).alias("_n"), *[pearson("total_estimated_revenue", c).alias(name) for name, c in which])
    return g.filter(F.col("_n") > 0).select(*[name for name, _ in which])


# ---------------------------------------------------------------- top areas and stays


def top_areas_by_revenue_per_listing(mart: DataFrame, k: int = 5, nulls_first: bool = True) -> DataFrame:
    """The k neighbourhoods with most revenue per active listing over all months.

    Under the legacy rules, a null ratio ranks above every number; ties break by name.
    """
    g = mart.groupBy("listing_neighbourhood").agg(
        F.sum("total_estimated_revenue").cast(RESULT).alias("total_revenue"),
        F.sum("active_listings").cast("long").alias("total_active_listings"),
    )
    g = g.withColumn(
        "revenue_per_active_listing",
        F.try_divide(F.col("total_revenue"), F.nullif("total_active_listings", F.lit(0)).cast("decimal(20,0)")).cast("double"),
    )
    ratio = F.col("revenue_per_active_listing")
    order = [ratio.desc_nulls_first() if nulls_first else ratio.desc_nulls_last(), F.col("listing_neighbourhood").asc()]
    top = g.orderBy(*order).limit(k)
    return top.select(
        "listing_neighbourhood",
        "total_revenue",
        "total_active_listings",
        "revenue_per_active_listing",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
    )


def stays_in_areas(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Total stays per (area, property type, room type, capacity) within the given areas.

    `areas` holds at most k names, so it is broadcast for a semi join.
    """
    active = F.col("has_availability") == F.lit(ACTIVE)
    inside = rows.join(F.broadcast(areas.select("listing_neighbourhood")), "listing_neighbourhood", "left_semi")
    g = inside.groupBy("listing_neighbourhood", "property_type", "room_type", "accommodates").agg(
        F.sum(F.when(active, F.lit(30) - F.col("availability_30")).otherwise(0)).cast("long").alias("total_stays")
    )
    return g.orderBy(F.col("listing_neighbourhood").asc(), F.col("total_stays").desc_nulls_first())


# ---------------------------------------------------------------- hosts


CONCENTRATED = "Concentrated in one LGA"
DISTRIBUTED = "Distributed across multiple LGAs"
UNKNOWN = "Unknown"


def host_concentration(silver: DataFrame) -> DataFrame:
    """Hosts with more than one listing, by whether their listings sit in one area.

    Under the legacy rules, listings are counted per area code (a null code is a group), so
    a listing seen under two codes counts twice, and a host with no code at all
    is 'Distributed'.
    """
    per_code = silver.groupBy("host_id", "lga_code").agg(F.count_distinct("listing_id").alias("_n"))
    per_host = per_code.groupBy("host_id").agg(F.sum("_n").alias("listings"), F.count("lga_code").alias("lgas"))
    label = F.when(F.col("lgas") == 1, F.lit(CONCENTRATED)).otherwise(F.lit(DISTRIBUTED))
    return _concentration(per_host, label)


def host_concentration_corrected(rows: DataFrame) -> DataFrame:
    """As host_concentration, counting each listing once and labelling hosts without an area."""
    per_host = rows.groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("listings"), F.count_distinct("lga_code").alias("lgas")
    )
    label = (
        F.when(F.col("lgas") == 0, F.lit(UNKNOWN))
        .when(F.col("lgas") == 1, F.lit(CONCENTRATED))
        .otherwise(F.lit(DISTRIBUTED))
    )
    return _concentration(per_host, label)


def _concentration(per_host: DataFrame, label) -> DataFrame:
    g = per_host.filter(F.col("listings") > 1).groupBy(label.alias("lga_concentration")).agg(
        F.count(F.lit(1)).alias("host_count"), F.sum("listings").alias("_listings")
    )
    return g.select("lga_concentration", F.col("host_count").cast("long"), exact_ratio("_listings", "host_count").alias("avg_listings_per_host"))


def host_total(silver: DataFrame) -> DataFrame:
    return silver.agg(F.count_distinct("host_id").cast("long").alias("distinct_hosts"))


def host_portfolio(silver: DataFrame) -> DataFrame:
    """Per host: distinct listings, areas and months, rows and active rows."""
    active = F.col("has_availability") == F.lit(ACTIVE)
    return silver.groupBy("host_id").agg(
        F.count_distinct("listing_id").cast("long").alias("listings"),
        F.count_distinct("lga_code").cast("long").alias("lgas"),
        F.count_distinct("date").cast("long").alias("months"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum(F.when(active, 1).otherwise(0)).cast("long").alias("active_rows"),
    )


# ---------------------------------------------------------------- mortgage coverage


def _coverage(per_host: DataFrame, area_wide: DataFrame) -> DataFrame:
    """per_host: (listing_neighbourhood, lga_code, revenue) -> the best covered area."""
    mortgage = area_wide.select(F.col("lga_code").alias("_code"), "median_mortgage_repay_monthly")
    j = per_host.join(mortgage, per_host["lga_code"] == mortgage["_code"], "left")
    covered = F.when(
        F.col("revenue") >= F.col("median_mortgage_repay_monthly").cast("decimal(20,0)") * 12, 1
    ).otherwise(0)
    g = j.groupBy("listing_neighbourhood", "lga_code").agg(
        F.count(F.lit(1)).alias("total_single_listing_hosts"), F.sum(covered).alias("hosts_covering_mortgage")
    )
    g = g.select(
        "listing_neighbourhood",
        "lga_code",
        F.col("total_single_listing_hosts").cast("long"),
        F.col("hosts_covering_mortgage").cast("long"),
        exact_ratio(F.col("hosts_covering_mortgage") * 100, "total_single_listing_hosts").alias("pct_hosts_covering_mortgage"),
    )
    return g.orderBy(
        F.col("pct_hosts_covering_mortgage").desc_nulls_last(),
        F.col("listing_neighbourhood").asc_nulls_last(),
        F.col("lga_code").asc_nulls_last(),
    ).limit(1)


def mortgage_coverage(silver: DataFrame, area_wide: DataFrame, since: str = SINCE_LABEL) -> DataFrame:
    """Area with the highest share of once-observed listings whose revenue covers a year of mortgage (legacy rules)."""
    rows = silver.filter(F.col("date") >= F.lit(since))
    g = rows.groupBy("host_id", "listing_id", "listing_neighbourhood", "lga_code").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min((F.lit(30) - F.col("availability_30")) * F.col("price")).alias("_rev"),
    )
    single = g.filter(F.col("_rows") == 1).select(
        "listing_neighbourhood", "lga_code", F.round("_rev", 2).alias("revenue")
    )
    return _coverage(single, area_wide)


def mortgage_coverage_corrected(month_latest: DataFrame, area_wide: DataFrame) -> DataFrame:
    """Area with the highest share of single-listing hosts whose last-12-month active revenue covers the mortgage."""
    last = month_latest.select(F.max("month")).scalar()
    in_window = F.col("month") > F.add_months(last, -12)
    active = F.col("has_availability") == F.lit(ACTIVE)
    hosts = month_latest.where("host_id is not null").groupBy("host_id").agg(
        F.min("listing_id").alias("_first"),
        F.max("listing_id").alias("_last"),
        F.sum(F.when(in_window & active, (F.lit(30) - F.col("availability_30")) * F.col("price"))).alias("revenue"),
        F.max_by(F.struct("listing_neighbourhood", "lga_code"), F.col("scraped_date")).alias("_home"),
    )
    per_host = hosts.where("_first = _last")
    per_host = per_host.select("_home.listing_neighbourhood", "_home.lga_code", "revenue")
    return _coverage(per_host, area_wide)


# ---------------------------------------------------------------- review scores

SCORE_NAMES = (
    ("review_scores_rating", "avg_rating"),
    ("review_scores_accuracy", "avg_accuracy"),
    ("review_scores_cleanliness", "avg_cleanliness"),
    ("review_scores_checkin", "avg_checkin"),
    ("review_scores_communication", "avg_communication"),
    ("review_scores_value", "avg_value"),
)


def review_score_trends(month_latest: DataFrame) -> DataFrame:
    """Monthly mean review scores per neighbourhood (missing scores skipped), with the
    rating's change from the neighbourhood's previous month present.

    Reads one row per listing and month; the window runs over one row per
    neighbourhood and month.
    """
    g = month_latest.groupBy("listing_neighbourhood", "lga_code", "month", F.col("date").alias("month_year")).agg(
        F.count("review_scores_rating").alias("rated_listings"),
        *[F.sum(c).alias(f"_s_{c}") for c, _ in SCORE_NAMES],
        *[F.count(c).alias(f"_n_{c}") for c, _ in SCORE_NAMES],
    )
    g = g.select(
        "listing_neighbourhood",
        "lga_code",
        "month",
        "month_year",
        F.col("rated_listings").cast("long"),
        *[exact_money_ratio(f"_s_{c}", f"_n_{c}").alias(name) for c, name in SCORE_NAMES],
    )
    w = Window.partitionBy("listing_neighbourhood").orderBy("month", "lga_code")
    prev = F.lag("avg_rating").over(w)
    return g.select(
        "listing_neighbourhood",
        "lga_code",
        "month_year",
        "rated_listings",
        *[name for _, name in SCORE_NAMES],
        prev.alias("prev_avg_rating"),
        (F.col("avg_rating") - prev).cast(RESULT).alias("avg_rating_change"),
    )


# ---------------------------------------------------------------- one report of all answers

ANSWER_LABELS = {"lga_code": "string", "property_type": "string", "room_type": "string", "accommodates": "int"}


def as_answers(question: str, result: DataFrame, subject: str | None = None) -> DataFrame:
    """A result with one row per number in it: (question, subject, labels..., measure, value)."""
    measures = [c for c in result.columns if c != subject and c not in ANSWER_LABELS]
    numbers = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures]))
    labels = [(F.col(c) if c in result.columns else F.lit(None)).cast(kind).alias(c) for c, kind in ANSWER_LABELS.items()]
    name = F.col(subject) if subject else F.lit(None).cast("string")
    return result.select(F.lit(question).alias("question"), name.alias("subject"), *labels, numbers.alias("number")).select(
        "question", "subject", *ANSWER_LABELS, "number.*"
    )


def area_profile_answers(question: str, profile: DataFrame) -> DataFrame:
    """The rows of `best_worst_areas` as answers: each census field, and each area's revenue once."""
    revenue = as_answers(question, profile.select("lga_code", "lga_name", "total_revenue").distinct(), "lga_name")
    fields = profile.select(
        F.lit(question).alias("question"), F.col("lga_name").alias("subject"), "lga_code",
        *[F.lit(None).cast(kind).alias(c) for c, kind in ANSWER_LABELS.items() if c != "lga_code"],
        F.col("field").alias("measure"), F.col("value").cast("double").alias("value"),
    )
    return revenue.unionByName(fields)
