"""Restated revenue, revenue by host tenure, expected prices and area files, on cases worked out by hand."""

import datetime
from decimal import Decimal

import pytest

from lodgeflow import jobs
from lodgeflow.plans import audits, loads
from tiny import write_folder

CODES = [("16550", "Randwick")]
D = datetime.date


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def row(listing, scraped, arrived, **more):
        return {"listing_id": listing, "host_id": "10", "scraped_date": scraped, "arrived_at": datetime.datetime(2020, *arrived), **more}

    rows = [  # made up for the test
        row("1", "2020-05-12", (5, 20, 9), price="100", availability_30="20"),
        row("1", "2020-05-14", (6, 20, 9), price="200", availability_30="20"),  # a newer scrape of May arrives in June
        row("2", "2020-05-12", (6, 20, 9), price="50", availability_30="0", host_id="20", host_since="NaN"),
        row("1", "2020-06-12", (6, 20, 9), price="300", availability_30="29"),
        row("3", "2020-06-12", (6, 20, 9), price="NaN", host_id="20", host_since="13/6/2015"),
        row("1", "2020-05-13", (7, 20, 9), price="9", availability_30="0"),  # older than what is known: changes nothing
    ]
    return write_folder(spark, str(tmp_path_factory.mktemp("revenue")), rows, CODES, [("RANDWICK", "MALABAR"), ("RANDWICK", None)])


def test_revenue_restatements(spark, folder):
    got = {(r.known_on, r.month): tuple(r)[2:] for r in jobs.revenue_restatements(spark, folder).collect()}
    may, june = D(2020, 5, 1), D(2020, 6, 1)
    assert got == {
        (D(2020, 5, 20), may): (1, 1, Decimal(1000), None),
        (D(2020, 6, 20), may): (2, 2, Decimal(3500), Decimal(2500)),
        (D(2020, 6, 20), june): (2, 2, Decimal(300), None),
        (D(2020, 7, 20), may): (2, 2, Decimal(3500), Decimal(0)),
        (D(2020, 7, 20), june): (2, 2, Decimal(300), Decimal(0)),
    }


def test_host_tenure_revenue(spark, folder):
    got = {(r.month, r.tenure_years): tuple(r)[2:] for r in jobs.host_tenure_revenue(spark, folder).collect()}
    assert got == {
        (D(2020, 5, 1), 9): (1, 1, Decimal(2000), Decimal(2000), Decimal(2000)),
        (D(2020, 5, 1), None): (1, 1, Decimal(1500), Decimal(1500), Decimal(1500)),
        (D(2020, 6, 1), 9): (1, 1, Decimal(300), Decimal(300), Decimal(300)),
        (D(2020, 6, 1), 4): (1, 1, Decimal(0), Decimal(0), Decimal(0)),  # one day short of five years
    }


def test_predicted_prices(spark, folder):
    got = {r.listing_id: (r.price, r.predicted_price) for r in jobs.predict_listing_prices(spark, folder).collect()}
    assert got == {"1": (Decimal(300), 200.0), "3": (None, 125.0)}  # its own last price; the median of 200 and 50


def test_answers_name_every_number(spark, folder):
    got = {(r.question, r.subject, r.room_type, r.accommodates, r.measure): r.value for r in jobs.answers(spark, folder).collect()}
    assert got["host_total", None, None, None, "distinct_hosts"] == 2
    assert got["best_worst_areas", "randwick", None, None, "median_age_persons"] == 30
    assert got["stays_in_top_areas", "randwick", "entire home/apt", 3, "total_stays"] == 10 + 10 + 30 + 1 + 23 + 30


def test_area_files(spark, folder, scratch):
    for name in ("census_medians", "area_codes", "suburb_areas"):  # no file of census counts
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        df.select(*[df[c].alias(c.upper()) for c in reversed(df.columns)]).write.csv(f"{scratch}/in/{name}.csv", header=True)
    target = f"{scratch}/out"
    assert loads.load_area_files(spark, f"{scratch}/in", target, f"{scratch}/done") == ["census_medians", "area_codes", "suburb_areas"]
    assert [tuple(r) for r in spark.read.parquet(f"{target}/raw/area_codes").collect()] == CODES
    assert {tuple(r) for r in spark.read.parquet(f"{target}/raw/suburbs").collect()} == {("RANDWICK", "MALABAR"), ("RANDWICK", None)}
    assert spark.read.parquet(f"{target}/raw/census_medians").first()["average_household_size"] == 3
    with pytest.raises(ValueError):
        loads.load_area_files(spark, f"{scratch}/in", target)


def test_key_checks(spark):
    keys = {"good": ["a", "b"], "bad": ["a", "a", "a", None, "b"], "none": []}
    tables = {n: spark.createDataFrame([(k,) for k in v], "id string") for n, v in keys.items()}
    got = {tuple(r) for r in audits.key_checks(tables).collect()}
    assert got == {("good", "id", 2, 0, 0, True), ("bad", "id", 5, 1, 1, False), ("none", "id", 0, 0, 0, True)}
