"""A six-row case worked out by hand, under the legacy and the corrected rules."""

from decimal import Decimal

import pytest

from lodgeflow import jobs
from tiny import write_folder

CODES = [("16550", "Randwick"), ("18050", "Waverley")]
SUBURBS = [("RANDWICK", "MALABAR"), ("WAVERLEY", "BONDI")]

# listing, scraped, host, superhost, host area, listing area, price, available, availability_30, rating
ROWS = [
    ("1", "2020-11-12", "10", "t", "Malabar", "Randwick", "100", "t", "20", "90.0"),
    ("1", "2020-12-12", "10", "t", "Malabar", "Randwick", "120", "t", "10", "90.0"),
    ("1", "2021-01-12", "10", "t", "Malabar", "Randwick", "150", "f", "30", "90.0"),
    ("2", "2020-12-12", "20", "f", "NaN", "Randwick", "200", "t", "0", "NaN"),
    ("3", "2020-12-12", "30", "NaN", "Bondi", "Waverley", "300", "t", "15", "80.0"),
    ("4", "2020-12-12", "30", "NaN", "Bondi", "Randwick", "50", "t", "25", "100.0"),
]
KEYS = (
    "listing_id", "scraped_date", "host_id", "host_is_superhost", "host_neighbourhood", "listing_neighbourhood",
    "price", "has_availability", "availability_30", "review_scores_rating",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("golden"))
    return write_folder(spark, path, [dict(zip(KEYS, r)) for r in ROWS], CODES, SUBURBS)


def _by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_neighbourhood_mart_legacy(spark, folder):
    m = _by_key(jobs.mart_listing_neighbourhood(spark, folder), "listing_neighbourhood", "month_year")
    assert set(m) == {("randwick", "01/2021"), ("randwick", "11/2020"), ("randwick", "12/2020"), ("waverley", "12/2020")}
    r = m[("randwick", "01/2021")]
    assert (r.active_listings, r.prev_active_listings, r.pct_change_active_listings) == (0, None, 0)
    assert r.median_price is None and r.avg_price is None and r.avg_review_score is None
    assert r.superhost_rate == Decimal("3.00") and r.total_stays == 0 and r.total_estimated_revenue == 0
    r = m[("randwick", "11/2020")]
    assert (r.active_listings, r.prev_active_listings, r.pct_change_active_listings) == (3, 0, 0)
    assert (r.median_price, r.avg_price, r.superhost_rate, r.avg_review_score) == (100.0, Decimal("100.00"), Decimal("3.00"), Decimal("90.00"))
    assert (r.total_stays, r.total_estimated_revenue) == (30, Decimal("3000.00"))
    r = m[("randwick", "12/2020")]
    assert (r.active_listings, r.prev_active_listings, r.pct_change_active_listings) == (6, 3, 100)
    assert (r.median_price, r.avg_price, r.superhost_rate, r.avg_review_score) == (120.0, Decimal("110.00"), Decimal("1.00"), Decimal("78.33"))
    assert (r.total_stays, r.total_estimated_revenue) == (100, Decimal("13700.00"))
    r = m[("waverley", "12/2020")]
    assert (r.active_listings, r.prev_active_listings, r.pct_change_active_listings) == (2, None, 0)
    assert (r.median_price, r.avg_price, r.superhost_rate, r.avg_review_score) == (300.0, Decimal("300.00"), Decimal("0.00"), Decimal("80.00"))
    assert (r.total_stays, r.total_estimated_revenue) == (30, Decimal("9000.00"))


def test_neighbourhood_mart_corrected(spark, folder):
    m = _by_key(jobs.mart_listing_neighbourhood_corrected(spark, folder), "listing_neighbourhood", "month_year")
    r = m[("randwick", "11/2020")]
    assert (r.active_listings, r.prev_active_listings, r.pct_change_active_listings) == (1, None, None)
    assert (r.median_price, r.avg_price, r.superhost_rate, r.avg_review_score) == (100.0, Decimal("100.00"), Decimal("1.00"), Decimal("90.00"))
    assert (r.total_stays, r.total_estimated_revenue) == (10, Decimal("1000.00"))
    r = m[("randwick", "12/2020")]
    assert (r.active_listings, r.prev_active_listings, r.pct_change_active_listings) == (3, 1, Decimal("200.00"))
    assert (r.median_price, r.avg_price, r.superhost_rate, r.avg_review_score) == (120.0, Decimal("123.33"), Decimal("0.33"), Decimal("95.00"))
    assert (r.total_stays, r.total_estimated_revenue) == (55, Decimal("8650.00"))
    r = m[("randwick", "01/2021")]
    assert (r.active_listings, r.prev_active_listings, r.pct_change_active_listings) == (0, 3, Decimal("-100.00"))
    assert r.median_price is None and r.avg_price is None and r.superhost_rate == Decimal("1.00")
    r = m[("waverley", "12/2020")]
    assert (r.active_listings, r.prev_active_listings, r.pct_change_active_listings) == (1, None, None)
    assert (r.total_stays, r.total_estimated_revenue) == (15, Decimal("4500.00"))


def test_host_neighbourhood_mart_both_ways(spark, folder):
    written = _by_key(jobs.mart_host_neighbourhood(spark, folder), "host_neighbourhood", "month_year")
    assert {k: r.total_estimated_revenue for k, r in written.items()} == {
        ("randwick", "11/2020"): Decimal("300.00"),
        ("randwick", "12/2020"): Decimal("360.00"),
        ("randwick", "01/2021"): Decimal("450.00"),
        ("unknown", "12/2020"): Decimal("200.00"),
        ("waverley", "12/2020"): Decimal("700.00"),
    }
    fixed = _by_key(jobs.mart_host_neighbourhood_corrected(spark, folder), "host_neighbourhood", "month_year")
    assert {k: r.total_estimated_revenue for k, r in fixed.items()} == {
        ("randwick", "11/2020"): Decimal("1000.00"),
        ("randwick", "12/2020"): Decimal("2400.00"),
        ("randwick", "01/2021"): Decimal("0.00"),
        ("unknown", "12/2020"): Decimal("6000.00"),
        ("waverley", "12/2020"): Decimal("4750.00"),
    }


def test_host_concentration_and_total(spark, folder):
    rows = [tuple(r) for r in jobs.host_concentration(spark, folder).collect()]
    assert rows == [("Distributed across multiple LGAs", 1, Decimal("2.00"))]
    assert jobs.host_total(spark, folder).collect()[0][0] == 3


def test_history_versions(spark, folder):
    h = jobs.listing_history(spark, folder).collect()
    assert len(h) == 6
    assert sum(1 for r in h if r.valid_to is None) == 4


def test_active_listing_flows(spark, folder):
    got = {(r.area, str(r.month)): tuple(r)[2:] for r in jobs.active_listing_flows(spark, folder).collect()}
    assert got == {  # active, new, returned, stayed, moved in, moved out, lost
        ("randwick", "2020-11-01"): (1, 1, 0, 0, 0, 0, 0),
        ("randwick", "2020-12-01"): (3, 2, 0, 1, 0, 0, 0),
        ("waverley", "2020-12-01"): (1, 1, 0, 0, 0, 0, 0),
        ("randwick", "2021-01-01"): (0, 0, 0, 0, 0, 0, 3),
        ("waverley", "2021-01-01"): (0, 0, 0, 0, 0, 0, 1),
    }


def test_short_let_income(spark, folder):
    got = {(r.lga_code, str(r.month)): (r.active_listings, r.median_revenue) for r in jobs.short_let_income_vs_rent(spark, folder).collect()}
    assert got == {("16550", "2020-11-01"): (1, 1000.0), ("16550", "2020-12-01"): (3, 2400.0), ("18050", "2020-12-01"): (1, 4500.0)}


def test_a_name_with_two_codes_looks_back_to_the_month_before(spark, tmp_path_factory):
    # Made-up rows: one listing in May, two in June, in an area that the code list names twice.
    rows = [{"listing_id": i, "host_id": i, "scraped_date": d} for i, d in (("1", "2020-05-12"), ("1", "2020-06-12"), ("2", "2020-06-12"))]
    codes = [("16550", "Randwick"), ("16551", "RANDWICK")]
    folder = write_folder(spark, str(tmp_path_factory.mktemp("codes")), rows, codes, [("RANDWICK", "MALABAR")])
    got = {(r.lga_code, r.month_year): (r.prev_active_listings, r.pct_change_active_listings) for r in jobs.mart_listing_neighbourhood(spark, folder).collect()}
    before = jobs.mart_listing_neighbourhood(spark, folder).where("month_year = '05/2020'").first().active_listings
    assert before > 0 and {k: v[0] for k, v in got.items()} == {
        (code, month): previous for code in ("16550", "16551") for month, previous in (("05/2020", None), ("06/2020", before))
    }
    assert {v[1] for k, v in got.items() if k[1] == "05/2020"} == {0}
