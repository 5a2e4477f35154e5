"""Landing-folder loads: header order, empty and missing drops, reloads, line numbers, first load."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from lodgeflow.plans import loads, raw
from lodgeflow.schemas import LISTING_COLUMNS
from tiny import DEFAULTS


def _write_csv(path, rows, header=None):
    header = header or [c.upper() for c in LISTING_COLUMNS]
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            full = {**DEFAULTS, **r}
            w.writerow([full.get(h.lower(), "") for h in header])


def test_incremental_load_is_idempotent(spark, scratch):
    land, target = f"{scratch}/landing", f"{scratch}/raw"
    os.makedirs(land)
    # Made-up rows: key 1 repeats within the first drop and again in the second.
    _write_csv(f"{land}/05_2020.csv", [
        {"listing_id": "1", "scraped_date": "2020-05-12", "price": "100"},
        {"listing_id": "1", "scraped_date": "2020-05-12", "price": "999"},
        {"listing_id": "2", "scraped_date": "2020-05-12"},
    ])
    _write_csv(f"{land}/06_2020.csv", [
        {"listing_id": "1", "scraped_date": "2020-05-12", "price": "555"},
        {"listing_id": "1", "scraped_date": "2020-06-12", "price": "120"},
    ])
    _write_csv(f"{land}/07_2020.csv", [])
    assert loads.load_listing_drops(spark, land, target) == ["05_2020.csv", "06_2020.csv"]
    stored = {(r.listing_id, r.scraped_date): r for r in spark.read.parquet(target).collect()}
    assert set(stored) == {("1", "2020-05-12"), ("2", "2020-05-12"), ("1", "2020-06-12")}
    assert stored[("1", "2020-05-12")].price == "100" and stored[("1", "2020-05-12")].line_no == 1
    assert loads.load_listing_drops(spark, land, target) == []
    assert spark.read.parquet(target).count() == 3
    assert loads.load_listing_drops(spark, f"{scratch}/missing", target) == []


def test_first_load_rejects_repeated_keys(spark, scratch, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/listing_scrapes.parquet")
    bad = raw.first_load_violations(lines)
    target = f"{scratch}/first"
    if bad.count():
        with pytest.raises(ValueError):
            loads.first_load(spark, lines.filter(F.col("source_file") == "05_2020.csv"), target)
        assert not os.path.exists(target)
    clean = lines.filter(F.col("source_file") == "05_2020.csv").dropDuplicates(["listing_id", "scraped_date"])
    loads.first_load(spark, clean, target)
    assert spark.read.parquet(target).count() == clean.count()
    with pytest.raises(ValueError):
        loads.first_load(spark, clean, target)


def test_missing_key_fails_the_load(spark):
    df = spark.createDataFrame([("NaN", "2020-05-12", "a.csv", 1)], "listing_id string, scraped_date string, source_file string, line_no int")
    for c in LISTING_COLUMNS[2:]:
        if c != "scraped_date":
            df = df.withColumn(c, F.lit("x"))
    with pytest.raises(Exception):
        raw.kept_listings(df).collect()


def test_reference_loads_reject_repeated_keys(spark, scratch):
    codes = spark.createDataFrame([("10050", "Albury"), ("10050", "Other")], "lga_code string, lga_name string")
    with pytest.raises(ValueError):
        loads.load_keyed_table(spark, codes, "lga_code", f"{scratch}/codes", "area codes")
    good = spark.createDataFrame([("10050", "Albury")], "lga_code string, lga_name string")
    loads.load_keyed_table(spark, good, "lga_code", f"{scratch}/codes", "area codes")
    with pytest.raises(ValueError):
        loads.load_keyed_table(spark, good, "lga_code", f"{scratch}/codes", "area codes")


def test_raw_tables_and_views(spark, scratch, data_dir):
    made = loads.create_raw_tables(spark, f"{scratch}/wh")
    assert len(made) == 5
    assert loads.create_raw_tables(spark, f"{scratch}/wh") == []
    schemas = loads.raw_table_schemas()
    assert spark.read.schema(schemas["raw/listing"]).parquet(f"{scratch}/wh/raw/listing").count() == 0
    clean = spark.read.parquet(f"{data_dir}/sf0.001/listing_scrapes.parquet").filter(F.col("source_file") == "05_2020.csv")
    loads.first_load(spark, clean.dropDuplicates(["listing_id", "scraped_date"]), f"{scratch}/wh/raw/listing")
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    loads.publish_views(spark, {"example_mart": df})
    assert spark.sql("SELECT sum(v) FROM example_mart").first()[0] == 1


def test_resent_drop_loads_its_new_keys(spark, scratch):
    land, target = f"{scratch}/landing", f"{scratch}/raw"
    os.makedirs(land)
    # Made-up rows; the corrected drop arrives under the name of the first one.
    _write_csv(f"{land}/05_2020.csv", [{"listing_id": "1", "scraped_date": "2020-05-12", "price": "100"}])
    assert loads.load_listing_drops(spark, land, target) == ["05_2020.csv"]
    _write_csv(f"{land}/05_2020.csv", [{"listing_id": i, "scraped_date": "2020-05-12", "price": "7"} for i in ("1", "2")])
    assert loads.load_listing_drops(spark, land, target) == ["05_2020.csv"]
    assert {(r.listing_id, r.price) for r in spark.read.parquet(target).collect()} == {("1", "100"), ("2", "7")}
    assert loads.load_listing_drops(spark, land, target) == []


def test_line_breaks_inside_free_text(spark, scratch):
    land, target = f"{scratch}/landing", f"{scratch}/raw"
    os.makedirs(land)
    # Made-up rows.
    _write_csv(f"{land}/05_2020.csv", [
        {"listing_id": "1", "scraped_date": "2020-05-12", "host_name": "Ann\nand Lee"},
        {"listing_id": "2", "scraped_date": "2020-05-12"},
    ])
    loads.load_listing_drops(spark, land, target)
    assert {(r.listing_id, r.line_no) for r in spark.read.parquet(target).collect()} == {("1", 1), ("2", 2)}
    assert spark.read.parquet(target).where("listing_id = 1").first()["host_name"] == "Ann\nand Lee"
