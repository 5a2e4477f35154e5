"""Stored sets against counting the rows of every span. All rows are made up."""

import datetime
import random

from lodgeflow.operators.member_sets import MemberSets

COLUMNS = "group string, month date, member string, busy boolean"


def month(n):
    return datetime.date(2020, n, 1)


def slow(rows):
    months = sorted({r[1] for r in rows})
    out = set()
    for a in months:
        for b in (m for m in months if m >= a):
            for group in {r[0] for r in rows if a <= r[1] <= b}:
                inside = [r for r in rows if r[0] == group and a <= r[1] <= b and r[2] is not None]
                out.add((group, a, b, len({r[2] for r in inside}), len({r[2] for r in inside if r[3]})))
    return out


def counted(sets):
    return {tuple(r) for r in sets.counts_over_spans().select("group", "from_month", "to_month", "members", "busy").collect()}


def test_months_are_added_and_replaced(spark, scratch):
    rng = random.Random(6)
    rows = [(rng.choice("abc"), month(rng.choice([1, 2, 4, 5])), f"m{rng.randrange(60)}", rng.random() < 0.3) for _ in range(400)]
    rows += [("d", month(2), None, True), ("a", month(5), None, False), (None, month(4), "m1", True), (None, month(4), "new", True)]
    early = [r for r in rows if r[1] < month(5)]
    sets = MemberSets(spark, f"{scratch}/sets", flags=["busy"])
    sets.add_months(spark.createDataFrame(early, COLUMNS))
    before = counted(sets)
    assert before == slow(early)
    sets.add_months(spark.createDataFrame([r for r in rows if r[1] == month(5)], COLUMNS))
    assert counted(sets) == slow(rows) and before <= counted(sets)
    changed = [r for r in rows if r[1] != month(2)] + [("a", month(2), "late", True)]
    sets.add_months(spark.createDataFrame([r for r in changed if r[1] == month(2)], COLUMNS))
    assert counted(sets) == slow(changed)
    numbers = [r["number"] for r in spark.read.parquet(f"{scratch}/sets/numbers").collect()]
    assert sorted(numbers) == list(range(1, len({r[2] for r in rows if r[2]}) + 2))
