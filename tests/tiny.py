"""Builds small input folders from rows written in the tests.

All listing rows, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from lodgeflow.schemas import CENSUS_COUNT_COLUMNS, CENSUS_MEDIAN_COLUMNS, LISTING_COLUMNS, scrape_line_schema

# Values for listing columns a test row does not set.
DEFAULTS = {
    "scrape_id": "20200000000000",
    "host_name": "Helen",
    "host_since": "21/2/2011",
    "host_is_superhost": "t",
    "host_neighbourhood": "Malabar",
    "listing_neighbourhood": "Randwick",
    "property_type": "Apartment",
    "room_type": "Entire home/apt",
    "accommodates": "3",
    "price": "117",
    "has_availability": "t",
    "availability_30": "7",
    "number_of_reviews": "260",
    "review_scores_rating": "99.0",
    "review_scores_accuracy": "10.0",
    "review_scores_cleanliness": "10.0",
    "review_scores_checkin": "10.0",
    "review_scores_communication": "10.0",
    "review_scores_value": "10.0",
}


def drop_name(scraped_date: str) -> str:
    y, m, _ = scraped_date.split("-")
    return f"{m}_{y}.csv"


def listing_rows(rows: list[dict]) -> list[tuple]:
    """Full scrape lines from partial dicts: file from the scrape month, line numbers per file."""
    out, counters = [], {}
    for r in rows:
        full = {**DEFAULTS, **r}
        f = full.get("source_file") or drop_name(full["scraped_date"])
        counters[f] = counters.get(f, 0) + 1
        line = full.get("line_no", counters[f])
        arrived = full.get("arrived_at") or datetime.datetime(2021, 6, 1) + datetime.timedelta(days=len(counters))
        out.append(tuple(full.get(c) for c in LISTING_COLUMNS) + (f, line, arrived))
    return out


def write_folder(
    spark: SparkSession,
    folder: str,
    listings: list[dict],
    codes: list[tuple[str, str]],
    suburbs: list[tuple[str | None, str | None]],
    census_codes: list[str] | None = None,
) -> str:
    spark.createDataFrame(listing_rows(listings), scrape_line_schema()).write.parquet(f"{folder}/listing_scrapes.parquet")
    spark.createDataFrame(codes, "lga_code string, lga_name string").write.parquet(f"{folder}/area_codes.parquet")
    spark.createDataFrame(suburbs, "lga_name string, suburb_name string").write.parquet(f"{folder}/suburb_areas.parquet")
    census_codes = census_codes if census_codes is not None else [f"LGA{c}" for c, _ in codes]
    count_schema = T.StructType(
        [T.StructField("lga_code_2016", T.StringType())] + [T.StructField(c, T.IntegerType()) for c in CENSUS_COUNT_COLUMNS]
    )
    counts = [(code, *[100 + i + j for j in range(len(CENSUS_COUNT_COLUMNS))]) for i, code in enumerate(census_codes)]
    spark.createDataFrame(counts, count_schema).write.parquet(f"{folder}/census_counts.parquet")
    med_fields = [T.StructField("lga_code_2016", T.StringType())] + [
        T.StructField(c, T.DoubleType() if c.startswith("average") else T.IntegerType()) for c in CENSUS_MEDIAN_COLUMNS
    ]
    medians = [
        (code, 30 + i, 1000 + 10 * i, 500, 200 + i, 1200, 0.8 + i / 10, 900, 2.5 + i / 10)
        for i, code in enumerate(census_codes)
    ]
    spark.createDataFrame(medians, T.StructType(med_fields)).write.parquet(f"{folder}/census_medians.parquet")
    return folder
