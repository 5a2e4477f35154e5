"""One small case per rule where the legacy definitions and the corrected ones differ.

All rows are made up for the tests.
"""

from decimal import Decimal

import pytest

from lodgeflow import jobs
from tiny import write_folder

CODES = [("10050", "Alpha"), ("10100", "Beta")]
SUBURBS = [("ALPHA", "NORTH"), ("BETA", "NORTH"), ("ALPHA", "WEST")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        # Listing 1 (host 10, superhost) in Alpha across a year end.
        {"listing_id": "1", "scraped_date": "2020-12-12", "host_id": "10", "host_neighbourhood": "North",
         "listing_neighbourhood": "Alpha", "price": "100", "availability_30": "10",
         "review_scores_value": "NaN", "review_scores_communication": "8.0"},
        {"listing_id": "1", "scraped_date": "2021-01-12", "host_id": "10", "host_neighbourhood": "North",
         "listing_neighbourhood": "Alpha", "price": "100", "availability_30": "10"},
        {"listing_id": "2", "scraped_date": "2020-12-12", "host_id": "10", "host_neighbourhood": "North",
         "listing_neighbourhood": "Alpha", "price": "200", "availability_30": "20", "review_scores_value": "6.0"},
        # Host 20 only lists in areas without a code.
        {"listing_id": "3", "scraped_date": "2020-12-12", "host_id": "20", "host_neighbourhood": "West",
         "listing_neighbourhood": "Nowhere", "price": "50", "has_availability": "f"},
        {"listing_id": "4", "scraped_date": "2020-12-12", "host_id": "20", "host_neighbourhood": "West",
         "listing_neighbourhood": "Elsewhere", "price": "60", "has_availability": "f"},
    ]
    return write_folder(spark, str(tmp_path_factory.mktemp("rules")), rows, CODES, SUBURBS)


def _rows(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_months_in_text_or_date_order(spark, folder):
    legacy = _rows(jobs.mart_listing_neighbourhood(spark, folder), "listing_neighbourhood", "month_year")
    fixed = _rows(jobs.mart_listing_neighbourhood_corrected(spark, folder), "listing_neighbourhood", "month_year")
    # '01/2021' sorts before '12/2020' as text, so the legacy December row looks back at January.
    assert legacy[("alpha", "01/2021")].prev_active_listings is None
    assert legacy[("alpha", "12/2020")].prev_active_listings is not None
    assert fixed[("alpha", "12/2020")].prev_active_listings is None
    assert fixed[("alpha", "01/2021")].prev_active_listings == 2


def test_superhost_rate_counts_rows_or_hosts(spark, folder):
    legacy = _rows(jobs.mart_listing_neighbourhood(spark, folder), "listing_neighbourhood", "month_year")
    fixed = _rows(jobs.mart_listing_neighbourhood_corrected(spark, folder), "listing_neighbourhood", "month_year")
    # Host 10 has 3 rows, each repeated once per suburb match of North (2): the legacy rate exceeds 1.
    assert legacy[("alpha", "12/2020")].superhost_rate > Decimal("1.00")
    assert fixed[("alpha", "12/2020")].superhost_rate == Decimal("1.00")


def test_value_score_source(spark, folder):
    legacy = _rows(jobs.silver_listings(spark, folder), "listing_id", "date")
    fixed = _rows(jobs.silver_listings_corrected(spark, folder), "listing_id", "date")
    assert legacy[("1", "12/2020")].review_scores_value == Decimal("0.00")
    assert legacy[("2", "12/2020")].review_scores_value == Decimal("10.00")
    assert fixed[("1", "12/2020")].review_scores_value is None
    assert fixed[("2", "12/2020")].review_scores_value == Decimal("6.00")


def test_census_averages_rounded_or_kept(spark, folder):
    legacy = _rows(jobs.dim_area(spark, folder), "lga_code", "field")
    fixed = _rows(jobs.dim_area_corrected(spark, folder), "lga_code", "field")
    assert legacy[("10050", "average_num_psns_per_bedroom")].value == 1
    assert fixed[("10050", "average_num_psns_per_bedroom")].value == Decimal("0.80")
    assert legacy[("10050", "average_household_size")].value == 3
    assert fixed[("10050", "average_household_size")].value == Decimal("2.50")


def test_suburb_in_two_areas(spark, folder):
    hosts = [r for r in jobs.silver_hosts(spark, folder).collect() if r.host_id == "10"]
    assert len(hosts) == 6 and {r.host_neighbourhood for r in hosts} == {"alpha", "beta"}
    latest = _rows(jobs.dim_host_latest(spark, folder), "host_id")
    assert latest[("10",)].host_neighbourhood == "alpha" and latest[("10",)].lga_code == "10050"


def test_host_without_any_area(spark, folder):
    legacy = {r.lga_concentration: r.host_count for r in jobs.host_concentration(spark, folder).collect()}
    fixed = {r.lga_concentration: r.host_count for r in jobs.host_concentration_corrected(spark, folder).collect()}
    assert legacy == {"Concentrated in one LGA": 1, "Distributed across multiple LGAs": 1}
    assert fixed == {"Concentrated in one LGA": 1, "Unknown": 1}


def test_null_ratio_ranks_first_or_last(spark, folder):
    legacy = [r.listing_neighbourhood for r in jobs.top_areas_by_revenue_per_listing(spark, folder).orderBy("position").collect()]
    # Areas with no active listing have no ratio; the legacy order puts them first.
    assert legacy[:2] == ["elsewhere", "nowhere"] and legacy[2] == "alpha"
