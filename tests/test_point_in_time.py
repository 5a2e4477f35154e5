"""Values as of a date, against a plain search through all earlier observations. All rows are made up."""

import datetime
import random

from lodgeflow.operators.point_in_time import value_as_of


def day(n):
    return datetime.date(2020, 1, 1) + datetime.timedelta(days=n)


def slow(rows, observed):
    out = []
    for key, at, number in rows:
        known = [(d, -tie, v) for k, d, tie, v in observed if None not in (key, at, v) and k == key and d <= at]
        out.append((number, max(known)[2] if known else None))
    return sorted(out)


def compare(spark, rows, observed):
    left = spark.createDataFrame(rows, "host string, at date, number int")
    right = spark.createDataFrame(observed, "host string, at date, tie int, status string")
    got = value_as_of(left, right, ["host"], "at", "status", tie_order=["tie"])
    assert sorted((r["number"], r["status"]) for r in got.collect()) == slow(rows, observed)
    return got


def test_random_histories(spark):
    rng = random.Random(4)
    hosts = ["a", "b", "c", None]
    observed = [(rng.choice(hosts), day(rng.randrange(40)), n, rng.choice(["t", "f", None])) for n in range(60)]
    rows = [(rng.choice(hosts), day(rng.randrange(45)) if n % 20 else None, n) for n in range(300)]
    compare(spark, rows, observed)
    compare(spark, rows, [])
    compare(spark, [], observed)


def test_a_very_common_host_is_split(spark):
    rows = [("hot", day(3), n) for n in range(6000)] + [(f"h{n}", day(n % 9), 10_000 + n) for n in range(2000)]
    observed = [("hot", day(n), 0, "tf"[n % 2]) for n in range(3)] + [(f"h{n}", day(5), 0, "t") for n in range(2000)]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = compare(spark, rows, observed)
        assert "skew=true" in got._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
