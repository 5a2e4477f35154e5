"""Listing rows are dealt out once, by listing, and not sorted before that."""

import re

from lodgeflow import jobs
from tiny import write_folder

# Made-up rows: one type in two spellings.
ROWS = [
    {"listing_id": "1", "scraped_date": "2020-05-10", "host_id": "7", "property_type": "House"},
    {"listing_id": "2", "scraped_date": "2020-05-10", "host_id": "8", "property_type": "house"},
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_deals_lines_once_and_unsorted(spark, data_dir):
    plan = _plan(jobs.listing_history(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Sort" not in plan.split("Exchange hashpartitioning")[1]


def test_newest_rows_of_a_month_stay_where_their_listing_lies(spark, data_dir):
    plan = _plan(jobs.listing_month_latest(spark, f"{data_dir}/sf0.001"))
    assert len(re.findall(r"Exchange hashpartitioning\(listing_id", plan)) == 1


def test_fact_rows_multiply_after_equal_ones_collapse(spark, tmp_path_factory):
    folder = write_folder(spark, str(tmp_path_factory.mktemp("fact")), ROWS, [("10050", "Randwick")], [("Randwick", "Malabar")])
    fact = jobs.fact_listing(spark, folder)
    assert _plan(fact).index("Generate explode") < _plan(fact).index("HashAggregate(keys=[listing_id")
    assert sorted((r.listing_id, r.property_id) for r in fact.collect()) == [("1", 1), ("1", 2), ("2", 1), ("2", 2)]
