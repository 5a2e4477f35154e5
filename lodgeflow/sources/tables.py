"""Readers for the stored input tables and scratch locations.

Each input table is one Parquet dataset named after the table inside a
folder: `<folder>/listing_scrapes.parquet` and so on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SCRAPES = "listing_scrapes"
CENSUS_COUNTS = "census_counts"
CENSUS_MEDIANS = "census_medians"
AREA_CODES = "area_codes"
SUBURB_AREAS = "suburb_areas"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def scrapes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCRAPES)


def census_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CENSUS_COUNTS)


def census_medians(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CENSUS_MEDIANS)


def area_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AREA_CODES)


def suburb_areas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SUBURB_AREAS)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs that write intermediate tables, stream checkpoints or versioned
    outputs put them under this folder so that any executor can read them.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or SparkContext.setCheckpointDir first"
        )
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused location under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
