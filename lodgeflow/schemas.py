"""Column lists, keys and schemas of the raw tables.

Every raw listing value is text, exactly as a monthly CSV drop holds it. The
census tables carry an area code and integer measures.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 columns of a monthly listing drop, in drop order.
LISTING_COLUMNS: tuple[str, ...] = (
    "listing_id",
    "scrape_id",
    "scraped_date",
    "host_id",
    "host_name",
    "host_since",
    "host_is_superhost",
    "host_neighbourhood",
    "listing_neighbourhood",
    "property_type",
    "room_type",
    "accommodates",
    "price",
    "has_availability",
    "availability_30",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
)

LISTING_KEY: tuple[str, str] = ("listing_id", "scraped_date")

# Where a line came from: the drop file and its 1-based data line.
LINE_COLUMNS: tuple[str, str] = ("source_file", "line_no")

REVIEW_SCORE_COLUMNS: tuple[str, ...] = (
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
)

INTEGER_COLUMNS: tuple[str, ...] = ("accommodates", "availability_30", "number_of_reviews")

# Text that a CSV reader leaves for a gap; staging turns each into MISSING.
MISSING = "NaN"
MISSING_TOKENS: tuple[str, ...] = ("", "N/A", "NA", "nan", "null")

# The 36 measures of the census count table, in census form order. Each has
# a male, female and persons column: <stem>_m, <stem>_f, <stem>_p.
CENSUS_STEMS: tuple[str, ...] = (
    "tot_p",
    "age_0_4_yr",
    "age_5_14_yr",
    "age_15_19_yr",
    "age_20_24_yr",
    "age_25_34_yr",
    "age_35_44_yr",
    "age_45_54_yr",
    "age_55_64_yr",
    "age_65_74_yr",
    "age_75_84_yr",
    "age_85ov",
    "counted_census_night_home",
    "count_census_nt_ewhere_aust",
    "indigenous_psns_aboriginal",
    "indig_psns_torres_strait_is",
    "indig_bth_abor_torres_st_is",
    "indigenous_p_tot",
    "birthplace_australia",
    "birthplace_elsewhere",
    "lang_spoken_home_eng_only",
    "lang_spoken_home_oth_lang",
    "australian_citizen",
    "age_psns_att_educ_inst_0_4",
    "age_psns_att_educ_inst_5_14",
    "age_psns_att_edu_inst_15_19",
    "age_psns_att_edu_inst_20_24",
    "age_psns_att_edu_inst_25_ov",
    "high_yr_schl_comp_yr_12_eq",
    "high_yr_schl_comp_yr_11_eq",
    "high_yr_schl_comp_yr_10_eq",
    "high_yr_schl_comp_yr_9_eq",
    "high_yr_schl_comp_yr_8_belw",
    "high_yr_schl_comp_d_n_g_sch",
    "count_psns_occ_priv_dwgs",
    "count_persons_other_dwgs",
)

CENSUS_COUNT_COLUMNS: tuple[str, ...] = tuple(
    f"{stem}_{sex}" for stem in CENSUS_STEMS for sex in ("m", "f", "p")
)

# The eight census medians and averages, in table order.
CENSUS_MEDIAN_COLUMNS: tuple[str, ...] = (
    "median_age_persons",
    "median_mortgage_repay_monthly",
    "median_tot_prsnl_inc_weekly",
    "median_rent_weekly",
    "median_tot_fam_inc_weekly",
    "average_num_psns_per_bedroom",
    "median_tot_hhd_inc_weekly",
    "average_household_size",
)

# The two averages that are fractional in the source.
CENSUS_AVERAGE_COLUMNS: tuple[str, ...] = ("average_num_psns_per_bedroom", "average_household_size")

CENSUS_KEY = "lga_code_2016"
AREA_CODE_COLUMNS: tuple[str, str] = ("lga_code", "lga_name")
SUBURB_COLUMNS: tuple[str, str] = ("lga_name", "suburb_name")

ACTIVE = "t"


def listing_text_schema() -> T.StructType:
    """The fixed 22-column text schema of a listing drop."""
    return T.StructType([T.StructField(c, T.StringType()) for c in LISTING_COLUMNS])


def bronze_schema() -> T.StructType:
    """A kept listing row with its surrogate id and its scrape date as a date."""
    dated = T.StructField("updated_at", T.DateType())
    return T.StructType([T.StructField("transaction_id", T.StringType()), *listing_text_schema().fields, dated])


def scrape_line_schema() -> T.StructType:
    """A listing drop line with its file, line number and landing time."""
    return T.StructType(
        listing_text_schema().fields
        + [
            T.StructField("source_file", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("arrived_at", T.TimestampNTZType()),
        ]
    )
