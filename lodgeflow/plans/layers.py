"""Bronze and silver layers: surrogate ids, typed and cleaned listing and host rows.

Two rule sets exist where the legacy report definitions differ from what their
names promise. The default keeps the legacy results; `corrected=True` applies
the rule the names promise (noted on each function).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.dates import dmy_date_or_null, dmy_normalized, iso_date, month_label
from lodgeflow.functions.numbers import text_to_int, text_to_money, valid_decimal_text
from lodgeflow.functions.text import fill_missing, match_key, pad_with_ones, pad_with_zeros, surrogate_key
from lodgeflow.operators.lookups import area_codes_by_name, attach_area_code, suburbs_by_name
from lodgeflow.schemas import LISTING_COLUMNS, MISSING, REVIEW_SCORE_COLUMNS

SILVER_LISTING_COLUMNS = (
    "transaction_id",
    "listing_id",
    "date",
    "host_id",
    "lga_code",
    "listing_neighbourhood",
    "property_type",
    "room_type",
    "accommodates",
    "price",
    "has_availability",
    "availability_30",
    "number_of_reviews",
    *REVIEW_SCORE_COLUMNS,
)

# ---------------------------------------------------------------- bronze


def bronze_listings(kept: DataFrame) -> DataFrame:
    """Kept raw rows with a surrogate transaction id and the scrape date as a date."""
    return kept.select(
        surrogate_key("listing_id", "scraped_date", "host_id").alias("transaction_id"),
        *LISTING_COLUMNS,
        iso_date("scraped_date").alias("updated_at"),
    )


def bronze_suburbs(suburbs: DataFrame, corrected: bool = False) -> DataFrame:
    """The suburb map numbered by suburb name, then area name (binary order, nulls last).

    Under the legacy rules, ids are padded with the digit 1 and cut to five characters, so
    they collide; corrected ids are padded with zeros and unique.
    """
    # The suburb map is a bounded reference table, so one ordered window is cheap.
    w = Window.orderBy(F.col("suburb_name").asc_nulls_last(), F.col("lga_name").asc_nulls_last())
    n = F.row_number().over(w)
    suburb_id = pad_with_zeros(n) if corrected else pad_with_ones(n)
    return suburbs.select(suburb_id.alias("suburb_id"), "suburb_name", "lga_name")


# ---------------------------------------------------------------- silver listings


def _scores(corrected: bool) -> list:
    if corrected:
        return [text_to_money(c, c).alias(c) for c in REVIEW_SCORE_COLUMNS]
    zero = F.lit(0)
    out = [text_to_money(c, c, missing_as=zero).alias(c) for c in REVIEW_SCORE_COLUMNS[:-1]]
    # Under the legacy rules, the value score is 0 when missing, else the communication score.
    own = F.col("review_scores_value")
    bad_own = F.raise_error(F.concat(F.lit("invalid review_scores_value: "), own)).cast("string")
    score = F.when(own == F.lit(MISSING), F.lit("0")).when(~valid_decimal_text(own), bad_own).otherwise(F.col("review_scores_communication"))
    out.append(text_to_money(score, "review_scores_communication").alias("review_scores_value"))
    return out


def silver_listings(bronze: DataFrame, area_codes: DataFrame, corrected: bool = False, keep_date: bool = False, by_listing: bool = False) -> DataFrame:
    """Typed, lower-cased listing observations with the area code of their neighbourhood.

    The area code matches the neighbourhood name ignoring case, without
    trimming. Under the legacy rules, every matching code repeats the row and missing
    review scores read 0, with the value score taken from the communication
    score. Corrected: one (smallest) code per name, each score from its own
    column, and missing scores stay null. With `keep_date` or `by_listing`, listing ids
    pass unchanged, so rows that lie together by listing can be grouped by it in place.
    """
    codes = area_codes_by_name(area_codes, one_per_name=corrected)
    joined = attach_area_code(bronze, "listing_neighbourhood", codes)
    # host_since is not carried, but an unreadable one still fails the build here.
    since = F.col("host_since")
    bad_since = since.isNotNull() & (since != F.lit(MISSING)) & dmy_date_or_null(since).isNull()
    fail = F.raise_error(F.concat(F.lit("invalid host_since: "), since))
    if keep_date or by_listing:
        joined = joined.where(F.when(bad_since, fail.cast("boolean")).otherwise(F.lit(True)))
        listing_id = F.col("listing_id")
    else:
        listing_id = F.when(bad_since, fail.cast("string")).otherwise(F.col("listing_id"))
    cols = [
        "transaction_id",
        listing_id.alias("listing_id"),
        month_label("updated_at").alias("date"),
        "host_id",
        "lga_code",
        F.lower("listing_neighbourhood").alias("listing_neighbourhood"),
        F.lower("property_type").alias("property_type"),
        F.lower("room_type").alias("room_type"),
        text_to_int("accommodates", "accommodates").alias("accommodates"),
        text_to_money("price", "price").alias("price"),
        "has_availability",
        text_to_int("availability_30", "availability_30").alias("availability_30"),
        text_to_int("number_of_reviews", "number_of_reviews").alias("number_of_reviews"),
        *_scores(corrected),
    ]
    if keep_date:
        cols += ["scraped_date", "updated_at"]
    return joined.select(*cols)


# ---------------------------------------------------------------- silver hosts


def clean_host_fields() -> list:
    return [
        fill_missing("host_name", "unknown").alias("host_name"),
        dmy_normalized(fill_missing("host_since", "01/01/2000")).alias("host_since"),
        fill_missing("host_is_superhost", "f").alias("host_is_superhost"),
    ]


def _neighbourhood_label(resolved: F.Column) -> F.Column:
    return F.when(resolved == F.lit(MISSING), F.lit("unknown")).otherwise(F.lower(resolved))


def silver_hosts(bronze: DataFrame, suburbs: DataFrame, area_codes: DataFrame) -> DataFrame:
    """One host row per kept listing row, with the host's neighbourhood resolved to an area.

    Under the legacy rules, a suburb listed in several areas repeats the row once per
    listing, and so does an area name under several codes.
    """
    sub = suburbs_by_name(suburbs)
    rows = bronze.select("host_id", "host_name", "host_since", "host_is_superhost", "host_neighbourhood")
    rows = rows.join(sub, match_key("host_neighbourhood") == sub["suburb_key"], "left")
    rows = rows.withColumn(
        "_resolved",
        F.when(F.col("suburb_key").isNotNull(), F.col("suburb_lga_name")).otherwise(F.col("host_neighbourhood")),
    )
    rows = attach_area_code(rows, "_resolved", area_codes_by_name(area_codes))
    return rows.select(
        "host_id",
        *clean_host_fields(),
        "lga_code",
        _neighbourhood_label(F.col("_resolved")).alias("host_neighbourhood"),
    )


def resolve_host_area(rows: DataFrame, suburbs: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Adds `via`, `resolved_area` and `lga_code` from `host_neighbourhood`, one area per suburb.

    A suburb name (ignoring case) resolves to its smallest area name; failing
    that the text itself is the area. The code is the smallest code of that
    area name. Both lookups are small broadcast tables, so rows never shuffle.
    """
    sub = suburbs_by_name(suburbs, one_per_suburb=True)
    codes = area_codes_by_name(area_codes, one_per_name=True)
    out = rows.join(sub, match_key("host_neighbourhood") == sub["suburb_key"], "left")
    area = F.when(F.col("suburb_key").isNotNull(), F.col("suburb_lga_name")).otherwise(F.col("host_neighbourhood"))
    out = out.withColumn("_area", area)
    out = out.join(codes, match_key("_area") == codes["name_key"], "left")
    via = (
        F.when(F.col("suburb_key").isNotNull(), F.lit("suburb"))
        .when(F.col("lga_code").isNotNull(), F.lit("area"))
        .otherwise(F.lit("none"))
    )
    resolved = F.when(F.col("host_neighbourhood") == F.lit(MISSING), F.lit("unknown")).otherwise(F.lower("_area"))
    return out.withColumns({"via": via, "resolved_area": resolved}).drop(
        "suburb_key", "suburb_lga_name", "_area", "name_key"
    )


def clean_hosts_resolved(rows: DataFrame, suburbs: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Host fields cleaned as in the silver host table, the neighbourhood resolved once."""
    out = resolve_host_area(rows, suburbs, area_codes)
    return out.withColumns(
        {
            "host_name": fill_missing("host_name", "unknown"),
            "host_since": dmy_normalized(fill_missing("host_since", "01/01/2000")),
            "host_is_superhost": fill_missing("host_is_superhost", "f"),
            "host_neighbourhood": F.col("resolved_area"),
        }
    ).drop("via", "resolved_area")