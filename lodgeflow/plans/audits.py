"""Data-quality reports that explain where the warehouse's joins can go wrong."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.dates import month_label
from lodgeflow.functions.text import code_suffix, match_key
from lodgeflow.operators.lookups import area_codes_by_name
from lodgeflow.operators.near_names import nearest_names
from lodgeflow.plans.layers import resolve_host_area
from lodgeflow.schemas import MISSING


def host_area_resolution(kept: DataFrame, suburbs: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Each distinct host neighbourhood text with its row count and the area it resolves to.

    Rows are counted per text first, so only one row per distinct text meets
    the (broadcast) suburb and area lookups.
    """
    texts = kept.groupBy("host_neighbourhood").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    out = resolve_host_area(texts, suburbs, area_codes)
    return out.select("host_neighbourhood", "rows", "via", "resolved_area", "lga_code")


def suggested_suburb_names(resolution: DataFrame, suburbs: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Known suburb or area names for host neighbourhoods that match none, with the area code each would give."""
    unknown = resolution.where((F.col("via") == "none") & (F.col("host_neighbourhood") != MISSING))
    texts = unknown.select("host_neighbourhood", "rows", match_key("host_neighbourhood").alias("text"))
    names = suburbs.select(match_key("suburb_name").alias("name")).unionByName(area_codes.select(match_key("lga_name").alias("name")))
    near = nearest_names(texts, names).where("distance > 0")
    codes = resolve_host_area(near.select(F.col("name").alias("host_neighbourhood")).distinct(), suburbs, area_codes)
    return (
        texts.join(near, "text")
        .join(codes.select(F.col("host_neighbourhood").alias("name"), "lga_code"), "name")
        .select("host_neighbourhood", "rows", F.col("name").alias("suggestion"), "distance", "lga_code")
    )


def listing_area_match(kept: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Each distinct listing neighbourhood text with its rows, listings and area code, if any."""
    texts = kept.groupBy("listing_neighbourhood").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.count_distinct("listing_id").cast("long").alias("listings")
    )
    codes = area_codes_by_name(area_codes, one_per_name=True)
    out = texts.join(codes, match_key("listing_neighbourhood") == codes["name_key"], "left")
    return out.select("listing_neighbourhood", "rows", "listings", "lga_code", F.col("lga_code").isNotNull().alias("matched"))


def _flagged_codes(df: DataFrame, flag: str) -> DataFrame:
    return df.select(F.col("x").alias("lga_code")).filter(F.col("lga_code").isNotNull()).withColumn(flag, F.lit(1))


def census_code_coverage(area_codes: DataFrame, census_counts: DataFrame, census_medians: DataFrame) -> DataFrame:
    """Every area code found in the code list or either census table, with where it occurs."""
    codes = _flagged_codes(area_codes.select(F.col("lga_code").cast("string").alias("x")), "_c")
    counts = _flagged_codes(census_counts.select(code_suffix("lga_code_2016").alias("x")), "_n")
    medians = _flagged_codes(census_medians.select(code_suffix("lga_code_2016").alias("x")), "_m")
    allc = codes.unionByName(counts, allowMissingColumns=True).unionByName(medians, allowMissingColumns=True)
    flags = allc.groupBy("lga_code").agg(
        (F.max("_c") == 1).alias("in_codes"), (F.max("_n") == 1).alias("in_counts"), (F.max("_m") == 1).alias("in_medians")
    )
    names = area_codes.select(F.col("lga_code").cast("string").alias("lga_code"), "lga_name")
    out = flags.join(names, "lga_code", "left")
    return out.select(
        "lga_code",
        "lga_name",
        F.coalesce("in_codes", F.lit(False)).alias("in_codes"),
        F.coalesce("in_counts", F.lit(False)).alias("in_counts"),
        F.coalesce("in_medians", F.lit(False)).alias("in_medians"),
    )


def category_case_variants(kept: DataFrame) -> DataFrame:
    """Type values spelt differently only in letter case, with spelling and row counts."""
    parts = []
    for c in ("property_type", "room_type"):
        per_spelling = kept.groupBy(F.col(c).alias("spelling")).agg(F.count(F.lit(1)).alias("_rows"))
        g = per_spelling.groupBy(F.lower("spelling").alias("value_lower")).agg(
            F.count(F.lit(1)).cast("long").alias("spellings"), F.sum("_rows").cast("long").alias("rows")
        )
        parts.append(g.filter(F.col("spellings") >= 2).select(F.lit(c).alias("column_name"), "value_lower", "spellings", "rows"))
    return parts[0].unionByName(parts[1])


def listings_changing_area(silver: DataFrame) -> DataFrame:
    """Listings observed under two or more area codes (a null code counts as one)."""
    month = F.to_date(F.concat(F.lit("01/"), F.col("date")), "dd/MM/yyyy")
    g = silver.groupBy("listing_id").agg(
        (F.count_distinct("lga_code") + F.max(F.when(F.col("lga_code").isNull(), 1).otherwise(0))).alias("codes"),
        F.min(month).alias("_first"),
        F.max(month).alias("_last"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.filter(F.col("codes") >= 2).select(
        "listing_id",
        F.col("codes").cast("long"),
        month_label("_first").alias("first_date"),
        month_label("_last").alias("last_date"),
        F.col("rows").cast("long"),
    )


def suburbs_in_several_areas(suburbs: DataFrame) -> DataFrame:
    """Suburb names listed under two or more areas, and the area a host resolves to."""
    named = suburbs.filter(F.col("suburb_name").isNotNull())
    g = named.groupBy(F.upper("suburb_name").alias("suburb_name")).agg(
        F.count_distinct(F.upper("lga_name")).cast("long").alias("areas"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("lga_name").alias("chosen_area"),
    )
    return g.filter(F.col("areas") >= 2)


HOST_ATTRIBUTES = ("host_name", "host_is_superhost", "host_neighbourhood")


def host_attribute_changes(host_month: DataFrame) -> DataFrame:
    """One row per host, month and attribute whose cleaned value differs from the host's previous month present.

    Reads one row per host and month, so each window holds one host's months.
    """
    w = Window.partitionBy("host_id").orderBy("month")
    prev = host_month.select(
        "host_id",
        "month",
        *HOST_ATTRIBUTES,
        *[F.lag(a).over(w).alias(f"_prev_{a}") for a in HOST_ATTRIBUTES],
        F.lag("month").over(w).alias("previous_month"),
    ).filter(F.col("previous_month").isNotNull())
    changes = prev.select(
        "host_id",
        "month",
        "previous_month",
        F.explode(
            F.array(
                *[
                    F.when(
                        ~F.col(a).eqNullSafe(F.col(f"_prev_{a}")),
                        F.struct(F.lit(a).alias("attribute"), F.col(f"_prev_{a}").alias("previous_value"), F.col(a).alias("value")),
                    )
                    for a in HOST_ATTRIBUTES
                ]
            )
        ).alias("_c"),
    ).filter(F.col("_c").isNotNull())
    return changes.select("host_id", "month", "previous_month", "_c.attribute", "_c.previous_value", "_c.value")


PLACEHOLDER_PRICE = 9999


def placeholder_prices(kept: DataFrame, placeholder: int = PLACEHOLDER_PRICE) -> DataFrame:
    """Kept rows whose nightly price reads as the placeholder value, per drop and lower-cased area."""
    price = F.col("price").try_cast("decimal(20,2)")
    hits = kept.filter(price == F.lit(placeholder))
    return hits.groupBy("source_file", F.lower("listing_neighbourhood").alias("listing_neighbourhood")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.count_distinct("listing_id").cast("long").alias("listings")
    )


#: The column that should identify a row of each stored table.
TABLE_KEYS = {
    "bronze/area_codes": "lga_code",
    "bronze/census_counts": "lga_code_2016",
    "bronze/census_medians": "lga_code_2016",
    "bronze/suburbs": "suburb_id",
    "bronze/listing": "transaction_id",
    "silver/listing": "transaction_id",
    "silver/host": "host_id",
    "gold/dim_host": "host_id",
    "gold/dim_listing": "listing_id",
    "gold/fact_listing": "listing_id",
    "gold/dim_area": "lga_code",
    "gold/dim_suburb": "suburb_id",
    "gold/dim_property_type": "property_id",
    "gold/dim_room_type": "room_id",
}


def table_label(path: str) -> str:
    """'bronze/listing' -> 'bronze_listings', 'gold/dim_host' -> 'dim_host'."""
    layer, name = path.split("/")
    plural = {"listing": "listings", "host": "hosts"}.get(name, name)
    return name if layer == "gold" else f"{layer}_{plural}"


def key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, whether the first column given for it is a key: its rows, null keys and repeated keys.

    `tables` holds one-column DataFrames by table name.
    """
    checks = []
    for name, df in tables.items():
        key = F.col(df.columns[0])
        counts = df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
        found = counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.count(F.when(F.col("key").isNotNull() & (F.col("n") > 1), 1)).alias("repeated_keys"),
        )
        is_key = (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)
        checks.append(found.select(F.lit(name).alias("table_name"), F.lit(df.columns[0]).alias("key_column"), "*", is_key.alias("is_key")))
    return reduce(DataFrame.unionByName, checks)


def stored_values(tables: dict[str, DataFrame]) -> DataFrame:
    """What some reference tables hold: per table, record (by its first column), field and value, the number of rows."""
    parts = []
    for name, df in tables.items():
        record, *fields = df.columns
        text = df.select(F.col(record).alias("record"), *[F.col(c).cast("string") for c in fields])
        counted = text.unpivot("record", fields, "field", "value").groupBy("record", "field", "value").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
