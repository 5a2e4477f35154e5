"""Physical plans stay on the JVM and avoid all-pairs joins."""

import pytest

from lodgeflow import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

CHECKED = [
    "incremental_load_listings",
    "silver_hosts",
    "mart_listing_neighbourhood",
    "mart_listing_neighbourhood_corrected",
    "mart_property_type",
    "mart_host_neighbourhood",
    "fact_listing",
    "best_worst_areas",
    "census_revenue_correlations",
    "stays_in_top_areas",
    "host_concentration_corrected",
    "mortgage_coverage_corrected",
    "dim_host_latest",
    "duplicate_scrape_keys",
    "validate_listing_values",
]


@pytest.mark.parametrize("name", CHECKED)
def test_plan_has_no_python_or_all_pairs_join(spark, data_dir, name, capsys):
    getattr(jobs, name)(spark, f"{data_dir}/sf0.001").explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan
    for op in FORBIDDEN:
        assert op not in plan, op


def test_versions_of_a_key_are_not_gathered_in_one_buffer(spark, data_dir, capsys):
    jobs.duplicate_scrape_keys(spark, f"{data_dir}/sf0.001").explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "collect_set" not in plan and "collect_list" not in plan
    by_version = [line for line in plan.splitlines() if "hashpartitioning(" in line and "_content" in line]
    assert by_version


def test_scans_prune_columns(spark, data_dir, capsys):
    jobs.host_total(spark, f"{data_dir}/sf0.001").explain(mode="formatted")
    plan = capsys.readouterr().out
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "listing_id" in line]
    assert read and all("review_scores_value" not in line for line in read)
