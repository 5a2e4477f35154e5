"""Unreadable lines are set aside, and a later readable line takes their key."""

from lodgeflow.plans.layers import bronze_listings, silver_listings
from lodgeflow.plans.quarantine import key_outcomes, load_with_quarantine
from lodgeflow.schemas import scrape_line_schema
from tiny import listing_rows


def test_every_line_has_one_fate(spark, scratch):
    may = {"host_id": "10", "scraped_date": "2020-05-12"}
    rows = [  # made up for the test, with deliberately corrupted values
        {**may, "listing_id": "1", "price": "$117"}, {**may, "listing_id": "1"}, {**may, "listing_id": "1", "price": "5"},
        {**may, "listing_id": "1", "accommodates": "two", "price": "$5"}, {**may, "listing_id": "2", "host_since": "31/2/2011"},
        {**may, "listing_id": None}, {**may, "listing_id": "3", "price": None},
        {"host_id": "10", "listing_id": "4", "scraped_date": "May", "source_file": "05_2020.csv"},
    ]
    lines = spark.createDataFrame(listing_rows(rows), scrape_line_schema())
    loaded, aside = f"{scratch}/listing", f"{scratch}/unreadable"
    for _ in range(2):  # the second load adds nothing
        load_with_quarantine(spark, lines, loaded, aside)
        found = spark.read.parquet(aside)
        assert {r.line_no: r.unreadable for r in found.collect()} == {
            1: ["price"], 4: ["accommodates", "price"], 5: ["host_since"], 6: ["listing_id"], 8: ["scraped_date"],
        }
        assert found.count() == 5
        got = sorted(tuple(r) for r in key_outcomes(spark.read.parquet(loaded), found).select("listing_id", "line_no", "quarantined_lines").collect())
    assert got == [("1", 2, 2), ("2", None, 1), ("3", 7, 0), ("4", None, 1), ("NaN", None, 1)]
    corrected = spark.createDataFrame(listing_rows([{**may, "listing_id": "2", "source_file": "06_2020.csv"}]), scrape_line_schema())
    load_with_quarantine(spark, corrected, loaded, aside)
    raw = spark.read.parquet(loaded)
    assert {r.listing_id: r.source_file for r in raw.collect()} == {"1": "05_2020.csv", "2": "06_2020.csv", "3": "05_2020.csv"}
    codes = spark.createDataFrame([("16550", "Randwick")], "lga_code string, lga_name string")
    assert len(silver_listings(bronze_listings(raw), codes).collect()) == 3
