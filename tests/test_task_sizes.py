"""Tasks keep their size when tables grow, and marts count hosts without copying rows."""

import re

import pytest

from lodgeflow import jobs
from lodgeflow.operators import arrivals
from lodgeflow.plans import layers, loads, raw
from lodgeflow.schemas import scrape_line_schema
from tiny import listing_rows, write_folder

#: Made-up listings, each scraped on two dates, the first one twice.
LISTINGS = [{"listing_id": str(i), "host_id": str(i % 3), "scraped_date": d, "price": str(50 + i)} for i in range(20) for d in ("2020-05-12", "2020-06-12")]
LISTINGS.append({**LISTINGS[0], "price": "999"})


@pytest.fixture()
def small_tasks(monkeypatch):
    """As if a task took two lines only."""
    monkeypatch.setattr(arrivals, "TASK_LINES", 2)


def test_share_of_a_task_is_bounded():
    assert [arrivals.partitions_for(n) for n in (0, 1, 250_001, 42_000_000, 240_000_000, 1_000_000_000)] == [1, 1, 2, 168, 200, 800]


def test_more_lines_are_dealt_into_more_tasks(spark, small_tasks):
    lines = spark.createDataFrame(listing_rows(LISTINGS), scrape_line_schema())
    kept = raw.kept_listings(lines)
    assert kept.rdd.getNumPartitions() == 21
    assert kept.count() == 40 and kept.where("price = '999'").isEmpty()


def test_repeated_keys_are_dealt_once_into_more_tasks(spark, small_tasks, capsys):
    found = raw.duplicate_keys(spark.createDataFrame(listing_rows(LISTINGS), scrape_line_schema()))
    assert [tuple(r) for r in found.collect()] == [("0", "2020-05-12", 2, 2, 1, "05_2020.csv")]
    found.explain()
    assert "hashpartitioning(listing_id" in (plan := capsys.readouterr().out) and ", 21), REPARTITION_BY_NUM" in plan


def test_large_warehouse_has_more_buckets(spark, scratch, small_tasks):
    folder = write_folder(spark, f"{scratch}/in", LISTINGS, [("16550", "Randwick")], [("Randwick", "Malabar")])
    loads.refresh_warehouse(spark, jobs.Warehouse(spark, folder), f"{scratch}/out")
    assert {r.buckets for r in spark.read.parquet(f"{scratch}/out/{loads.LAYOUT}").collect()} == {20}


@pytest.mark.parametrize("mart", [jobs.mart_listing_neighbourhood, jobs.mart_listing_neighbourhood_corrected])
def test_hosts_are_counted_without_copying_rows(spark, scratch, capsys, mart):
    folder = write_folder(spark, f"{scratch}/in", LISTINGS, [("16550", "Randwick")], [("Randwick", "Malabar")])
    found = mart(spark, folder)
    assert {r.distinct_hosts for r in found.collect()} == {3}
    found.explain()
    assert "Expand" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        jobs.fact_listing_corrected,
        jobs.incremental_load_listings,
        jobs.dim_listing_latest,
        jobs.dim_listing,
        jobs.silver_listings,
        jobs.silver_listings_corrected,
        jobs.stays_in_top_areas_corrected,
        jobs.mart_property_type,
        jobs.validate_listing_values,
        jobs.mart_host_neighbourhood,
    ],
)
def test_tasks_of_lines_are_not_merged(spark, scratch, small_tasks, capsys, query):
    """Even if the session has more shuffle partitions than the lines need."""
    query(spark, write_folder(spark, f"{scratch}/in", LISTINGS[:5], [("16550", "Randwick")], [("Randwick", "Malabar")])).explain()
    assert set(re.findall(r"Exchange hashpartitioning\(listing_id#\d+, \d+\), (\w+)", capsys.readouterr().out)) == {"REPARTITION_BY_NUM"}


def test_subtotals_shuffle_no_copies_of_rows(spark, scratch, capsys):
    folder = write_folder(spark, f"{scratch}/in", LISTINGS, [("16550", "Randwick")], [("Randwick", "Malabar")])
    found = jobs.stays_with_subtotals(spark, folder)
    assert {r.distinct_hosts for r in found.where("grouped_by in ('', 'room_type')").collect()} == {3}
    found.explain()
    after_copies = capsys.readouterr().out.split("Generate explode")[0]
    assert "Exchange hashpartitioning(level" in after_copies and "Exchange hashpartitioning(host_id" not in after_copies


@pytest.mark.parametrize("corrected", [False, True])
def test_java_compiles_the_code_that_types_listings(spark, scratch, capsys, corrected):
    """Java never compiles a method of more than 8000 bytes."""
    codes = spark.createDataFrame([("16550", "Randwick")], "lga_code string, lga_name string")
    layers.bronze_listings(raw.kept_listings(spark.createDataFrame(listing_rows(LISTINGS), scrape_line_schema()))).write.parquet(f"{scratch}/bronze")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows no code before it runs
    try:
        layers.silver_listings(spark.read.parquet(f"{scratch}/bronze"), codes, corrected=corrected, keep_date=corrected).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert 0 < max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)) < 8000
