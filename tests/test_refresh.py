"""Drop-by-drop refresh and the full warehouse rebuild agree with one-pass builds."""

import pytest
from lodgeflow import jobs
from compare import normalized
from test_golden import CODES, KEYS, ROWS, SUBURBS
from tiny import write_folder

# Two more made-up drops: a repeated key with another price, and a late row for an earlier month.
EXTRA = [
    ("1", "2020-12-12", "10", "t", "Malabar", "Randwick", "999", "t", "10", "90.0"),
    ("5", "2020-11-13", "30", "t", "Bondi", "Waverley", "80", "t", "5", "70.0"),
]


def _folder(spark, tmp_path_factory):
    rows = [dict(zip(KEYS, r)) for r in ROWS]
    rows += [dict(zip(KEYS, r), source_file="01_2021.csv") for r in EXTRA]
    return write_folder(spark, str(tmp_path_factory.mktemp("refresh")), rows, CODES, SUBURBS)


def test_incremental_refresh_equals_full_build(spark, tmp_path_factory):
    folder = _folder(spark, tmp_path_factory)
    got = jobs.incremental_mart_refresh(spark, folder)
    want = jobs.mart_listing_neighbourhood_corrected(spark, folder)
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())


def test_warehouse_refresh_counts(spark, tmp_path_factory):
    folder = _folder(spark, tmp_path_factory)
    counts = {r.table_name: r.rows for r in jobs.warehouse_refresh(spark, folder).collect()}
    assert counts["raw/listing"] == jobs.incremental_load_listings(spark, folder).count()
    assert counts["gold/mart_listing_neighbourhood"] == jobs.mart_listing_neighbourhood(spark, folder).count()
    assert counts["gold/fact_listing"] == jobs.fact_listing(spark, folder).count()
    assert counts["gold/mart_listing_neighbourhood_corrected"] == jobs.mart_listing_neighbourhood_corrected(spark, folder).count()
    assert spark.table("mart_listing_neighbourhood").count() == counts["gold/mart_listing_neighbourhood"]


def test_stored_layers_give_the_same_marts(spark, tmp_path_factory):
    from lodgeflow.jobs import StoredWarehouse, Warehouse
    from lodgeflow.plans import analyses, marts
    from lodgeflow.plans.loads import refresh_warehouse

    folder = _folder(spark, tmp_path_factory)
    out = str(tmp_path_factory.mktemp("stored"))
    refresh_warehouse(spark, Warehouse(spark, folder), out).collect()
    stored, fresh = StoredWarehouse(spark, out), Warehouse(spark, folder)
    for build in (
        lambda w: marts.listing_neighbourhood_mart(w.silver, w.silver_hosts),
        lambda w: marts.host_neighbourhood_mart(w.silver_hosts, w.fact),
        lambda w: analyses.mortgage_coverage(w.silver, w.area_wide),
        lambda w: w.mart_neighbourhood_corrected,
        lambda w: w.area_wide_corrected,
        lambda w: marts.host_neighbourhood_mart_corrected(w.month_latest, w.host_month),
    ):
        a, b = build(stored), build(fresh)
        assert normalized(a.collect()) == normalized(b.select(*a.columns).collect())


def test_repeated_census_code_fails_before_anything_is_written(spark, tmp_path_factory):
    import os

    from lodgeflow.jobs import Warehouse
    from lodgeflow.plans.loads import refresh_warehouse

    inputs = Warehouse(spark, _folder(spark, tmp_path_factory))
    inputs.counts_raw = inputs.counts_raw.union(inputs.counts_raw)
    out = f"{tmp_path_factory.mktemp('rejected')}/warehouse"
    with pytest.raises(ValueError, match="census counts"):
        refresh_warehouse(spark, inputs, out)
    assert not os.path.exists(out)
