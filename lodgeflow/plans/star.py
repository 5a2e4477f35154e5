"""Gold star schema: area, type and suburb dimensions, latest-row dimensions, facts and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.dates import month_start
from lodgeflow.functions.text import code_suffix
from lodgeflow.operators.lookups import area_codes_by_name, attach_area_code
from lodgeflow.plans.layers import SILVER_LISTING_COLUMNS, clean_hosts_resolved
from lodgeflow.plans.raw import long_fields
from lodgeflow.schemas import CENSUS_AVERAGE_COLUMNS, CENSUS_COUNT_COLUMNS, CENSUS_KEY, CENSUS_MEDIAN_COLUMNS, LISTING_COLUMNS

AREA_FIELDS = (*CENSUS_COUNT_COLUMNS, *CENSUS_MEDIAN_COLUMNS)


# ---------------------------------------------------------------- area dimension


def dim_area_wide(counts_raw: DataFrame, medians: DataFrame, area_codes: DataFrame, corrected: bool = False) -> DataFrame:
    """One record per census count row: code, lower-cased name, 108 counts, 8 medians.

    `counts_raw` is the raw count table. `medians` is the raw median table
    (averages rounded to int) or, when corrected, the source medians whose
    averages keep two decimal places. A code missing from the code list keeps
    its row with a null name.
    """
    if corrected:
        med = medians.select(
            F.col(CENSUS_KEY).cast("string"),
            *[
                (F.round(F.col(c).cast("decimal(20,6)"), 2) if c in CENSUS_AVERAGE_COLUMNS else F.col(c))
                .cast("decimal(12,2)")
                .alias(c)
                for c in CENSUS_MEDIAN_COLUMNS
            ],
        )
    else:
        med = medians
    names = area_codes.select(F.col("lga_code").alias("_code"), F.lower("lga_name").alias("lga_name"))
    base = counts_raw.withColumn("lga_code", code_suffix(CENSUS_KEY))
    base = base.join(med, CENSUS_KEY, "left")
    base = base.join(names, base["lga_code"] == names["_code"], "left")
    value_type = "decimal(12,2)" if corrected else "int"
    return base.select(
        "lga_code", "lga_name", *[F.col(c).cast(value_type).alias(c) for c in AREA_FIELDS]
    )


def dim_area_long(wide: DataFrame, corrected: bool = False) -> DataFrame:
    """The area dimension as one row per area and field."""
    return long_fields(wide, ("lga_code", "lga_name"), AREA_FIELDS, "decimal(12,2)" if corrected else "int")


# ---------------------------------------------------------------- type dimensions


def type_dimension(bronze: DataFrame, column: str, id_name: str, corrected: bool = False) -> DataFrame:
    """Dense ids over the distinct values of a type column, in binary order.

    Under the legacy rules, ids are given to each distinct spelling before lower-casing,
    so 'House' and 'house' get two ids with the same lower-cased label.
    Corrected: one id per lower-cased value.
    """
    values = bronze.select(F.lower(column).alias("_v") if corrected else F.col(column).alias("_v")).distinct()
    # Distinct categories form a small table; ranking them in one partition is cheap.
    w = Window.orderBy(F.col("_v").asc_nulls_last())
    return values.select(F.dense_rank().over(w).cast("long").alias(id_name), F.lower("_v").alias(column))


# ---------------------------------------------------------------- suburb dimension


def dim_suburb(bronze_suburbs: DataFrame, area_codes: DataFrame) -> DataFrame:
    codes = area_codes_by_name(area_codes)
    joined = attach_area_code(bronze_suburbs, "lga_name", codes)
    return joined.select("suburb_id", "lga_code", F.lower("lga_name").alias("lga_name"), F.lower("suburb_name").alias("suburb_name"))


# ---------------------------------------------------------------- latest rows


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the first in `order` (give newest-first orders).

    Planned as a top-1 window, which Spark pre-filters per partition before the
    shuffle, so a very large key moves as one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def listing_month_latest(silver_corrected_dated: DataFrame) -> DataFrame:
    """One row per listing and month: its newest scrape that month."""
    df = latest_per_key(silver_corrected_dated, ["listing_id", "date"], [F.col("updated_at").desc()])
    return df.select(*SILVER_LISTING_COLUMNS, "scraped_date", month_start("updated_at").alias("month"))


def dim_listing_latest(silver_corrected_dated: DataFrame) -> DataFrame:
    """One row per listing: its newest observation."""
    df = latest_per_key(silver_corrected_dated, ["listing_id"], [F.col("updated_at").desc()])
    return df.select(*SILVER_LISTING_COLUMNS, "scraped_date")


def host_order() -> list:
    """Newest scrape first; ties go to the smallest listing id in binary order."""
    return [F.col("updated_at").desc(), F.col("listing_id").asc()]


def dim_host_latest(bronze: DataFrame, suburbs: DataFrame, area_codes: DataFrame) -> DataFrame:
    """One row per host: its newest observation (ties: smallest listing id), cleaned."""
    rows = bronze.select(
        "host_id", "host_name", "host_since", "host_is_superhost", "host_neighbourhood", "listing_id", "scraped_date", "updated_at"
    )
    latest = latest_per_key(rows, ["host_id"], host_order())
    cleaned = clean_hosts_resolved(latest, suburbs, area_codes)
    return cleaned.select(
        "host_id", "host_name", "host_since", "host_is_superhost", "lga_code", "host_neighbourhood", "listing_id", "scraped_date"
    )


def host_month_latest(bronze: DataFrame, suburbs: DataFrame, area_codes: DataFrame) -> DataFrame:
    """One row per host and month: the host's newest observation that month, cleaned."""
    rows = bronze.select(
        "host_id", "host_name", "host_since", "host_is_superhost", "host_neighbourhood", "listing_id", "updated_at",
        month_start("updated_at").alias("month"),
    )
    latest = latest_per_key(rows, ["host_id", "month"], host_order())
    cleaned = clean_hosts_resolved(latest, suburbs, area_codes)
    return cleaned.select(
        "host_id", "month", "host_name", "host_since", "host_is_superhost", "lga_code", "host_neighbourhood"
    )


# ---------------------------------------------------------------- facts

FACT_COLUMNS = ("listing_id", "date", "host_id", "accommodates", "price", "lga_code", "property_id", "room_id")


def fact_listing(silver: DataFrame, property_dim: DataFrame, room_dim: DataFrame) -> DataFrame:
    """Distinct monthly listing facts with type ids.

    Under the legacy rules, a type with case variants matches several dimension rows and
    yields one fact row per id; rows equal in all eight columns collapse.
    """
    # Equal rows collapse before the ids of a type's variants multiply them.
    p = _ids_by_type(property_dim, "property_type", "property_id")
    r = _ids_by_type(room_dim, "room_type", "room_id")
    out = silver.join(p, "property_type", "left").join(r, "room_type", "left").select(*FACT_COLUMNS).distinct()
    out = out.withColumn("property_id", F.explode_outer("property_id"))
    return out.withColumn("room_id", F.explode_outer("room_id")).select(*FACT_COLUMNS)


def _ids_by_type(dim: DataFrame, column: str, id_name: str) -> DataFrame:
    """All ids of each type in one array, for broadcast: types are few enough to be ranked in one task."""
    return F.broadcast(dim.coalesce(1).groupBy(column).agg(F.array_sort(F.collect_set(id_name)).alias(id_name)))


def fact_listing_corrected(month_latest: DataFrame, property_dim: DataFrame, room_dim: DataFrame) -> DataFrame:
    """One fact per listing and month (its newest scrape), one id per lower-cased type."""
    p = F.broadcast(property_dim.withColumnRenamed("property_type", "_pt"))
    r = F.broadcast(room_dim.withColumnRenamed("room_type", "_rt"))
    out = month_latest.join(p, F.lower(month_latest["property_type"]) == p["_pt"], "left")
    out = out.join(r, F.lower(out["room_type"]) == r["_rt"], "left")
    return out.select(*FACT_COLUMNS)


# ---------------------------------------------------------------- listing history

HISTORY_COLUMNS = ("scd_id", "transaction_id", *LISTING_COLUMNS, "updated_at", "valid_from", "valid_to")


def history_from_versions(bronze: DataFrame) -> DataFrame:
    """Type-2 history: one version per listing and scrape date, the newest one open.

    valid_to is the next version's date; windows are per listing, whose
    versions number at most one per scrape date.
    """
    w = Window.partitionBy("listing_id").orderBy("updated_at")
    return history_rows(bronze.withColumn("valid_to", F.lead("updated_at").over(w)))


def history_rows(versions: DataFrame) -> DataFrame:
    """Bronze rows that have a `valid_to`, with the columns of the history."""
    return versions.select(
        F.md5(F.concat_ws("|", "listing_id", F.date_format("updated_at", "yyyy-MM-dd"))).alias("scd_id"),
        "transaction_id",
        *LISTING_COLUMNS,
        "updated_at",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
    )
