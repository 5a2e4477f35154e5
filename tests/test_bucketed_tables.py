"""Stored listing tables are grouped, joined and ranked by listing without a shuffle."""

import pytest
from compare import normalized
from lodgeflow import jobs
from lodgeflow.jobs import StoredWarehouse, Warehouse
from lodgeflow.plans import star
from lodgeflow.plans.loads import refresh_warehouse


@pytest.fixture(scope="module")
def warehouse(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("bucketed"))
    refresh_warehouse(spark, Warehouse(spark, f"{data_dir}/sf0.001"), root, buckets=4).collect()
    return root


BUILDS = {
    "fact": lambda w: star.fact_listing(w.silver, w._read("gold/dim_property_type"), w._read("gold/dim_room_type")),
    "history": lambda w: star.history_from_versions(w.bronze),
    "newest rows of the month": lambda w: star.listing_month_latest(w.silver_corrected_dated),
    "fact with history": lambda w: w.fact.join(w._read("silver/listing_history"), "listing_id").select("listing_id", "date", "valid_from"),
}


@pytest.mark.parametrize("name", BUILDS)
def test_no_shuffle_by_listing(spark, warehouse, name):
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # of these small tables, only the types are broadcast
    try:
        plan = BUILDS[name](StoredWarehouse(spark, warehouse))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert "Exchange hashpartitioning" not in plan and "Bucketed: true" in plan


def test_another_session_knows_the_buckets(spark, data_dir, warehouse):
    for table in spark.catalog.listTables():
        if table.name.startswith("at_"):
            spark.sql(f"DROP TABLE {table.name}")
    w = StoredWarehouse(spark, warehouse)
    assert "hashpartitioning" not in star.history_from_versions(w.bronze)._jdf.queryExecution().executedPlan().toString()
    assert normalized(w.fact.collect()) == normalized(jobs.fact_listing(spark, f"{data_dir}/sf0.001").collect())
