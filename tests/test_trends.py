"""Price index, forecasts and linked accounts, against plain Python."""

import datetime
from collections import defaultdict
from decimal import Decimal

import pytest

from lodgeflow import jobs
from lodgeflow.plans.accounts import linked_host_accounts

MAY, JUNE, JULY, AUGUST = (datetime.date(2020, m, 1) for m in (5, 6, 7, 8))
ROW = "listing_id string, month date, listing_neighbourhood string, has_availability string, price decimal(10,2), availability_30 int"


def month_rows(spark, rows):
    return spark.createDataFrame([(*r[:4], None if r[4] is None else Decimal(r[4]), r[5]) for r in rows], ROW)


def linked(rows):
    """Operators by joining groups until nothing changes; `rows` are (host, name, since, area, listing)."""
    operator = {h: h for h, *_ in rows if h != "NaN"}
    by_traits = defaultdict(set)
    for host, name, since, area, _ in rows:
        name, area = name.strip(" ").lower(), area.strip(" ").lower()
        if host != "NaN" and "nan" not in (name, area, since.lower()):
            by_traits[name, tuple(map(int, since.split("/"))), area].add(host)
    changed = True
    while changed:
        changed = False
        for hosts in by_traits.values():
            least = min(operator[h] for h in hosts)
            for h in hosts:
                changed |= operator[h] != least
                operator[h] = least
    hosts, listings = defaultdict(set), defaultdict(set)
    for host, *_, listing in rows:
        if host != "NaN":
            hosts[operator[host]].add(host)
            listings[operator[host]].add(listing)
    return sorted((h, o, len(hosts[o]), len(listings[o])) for h, o in operator.items() if len(hosts[o]) > 1)


COLUMNS = ["host_id", "host_name", "host_since", "listing_neighbourhood", "listing_id"]


def test_links_carry_on(spark):
    rows = [
        ("9", "Ann", "1/2/2015", "Manly", "a"), ("10", " ann ", "01/02/2015", "MANLY ", "b"), ("10", "Bo", "3/3/2016", "Ryde", "b"),
        ("7", "BO", "3/3/2016", "ryde", "c"), ("5", "Bo", "3/3/2016", "NaN", "d"), ("4", "Bo", "NaN", "Ryde", "e"),
        ("NaN", "Bo", "3/3/2016", "Ryde", "f"), ("3", "NaN", "3/3/2016", "Ryde", "g"), ("2", "NaN", "3/3/2016", "Ryde", "h"),
    ]  # made up for the test
    got = sorted(map(tuple, linked_host_accounts(spark.createDataFrame(rows, COLUMNS)).collect()))
    assert got == linked(rows) == [("10", "10", 3, 3), ("7", "10", 3, 3), ("9", "10", 3, 3)]


def test_links_in_stored_listings(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [tuple(r) for r in jobs.incremental_load_listings(spark, folder).select(*COLUMNS).collect()]
    assert sorted(map(tuple, jobs.linked_host_accounts(spark, folder).collect())) == linked(rows)
