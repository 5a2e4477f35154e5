"""Name suggestions against comparing every text with every name. All names are made up."""

import random

from lodgeflow.operators.near_names import nearest_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_like_comparing_all(spark):
    rng = random.Random(7)
    names = {"".join(rng.choices("ABÉ ", k=rng.randrange(1, 9))) for _ in range(40)} | {"", "𝔸BC", "NORTH EXAMPLE"}
    texts = {"".join(rng.choices("ABÉ ", k=rng.randrange(0, 11))) for _ in range(80)} | {"𝔸C", "NROTH EXAMPLE", "X" * 5000, "NORTHEXAMPLES"}
    want = set()
    for t in texts:
        near = {n: edits(t, n) for n in names if abs(len(t) - len(n)) <= 2}
        want |= {(t, n, d) for n, d in near.items() if d == min(near.values()) <= 2}
    left = spark.createDataFrame([(t,) for t in texts] + [(None,)] * 2, "text string")
    right = spark.createDataFrame([(n,) for n in names] * 2 + [(None,)], "name string")
    assert {tuple(r) for r in nearest_names(left, right).collect()} == want
    assert nearest_names(left, right.limit(0)).count() == 0
