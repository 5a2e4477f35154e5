import math

import numpy as np
import pytest

from lodgeflow.llm import jobs
from lodgeflow.llm.whitening import whiten


def slow(rows, components=4, steps=256, copies=False):
    """{id: (deviation, whitened)}, explained and n, with exact integers and a plain decomposition."""
    good = [(i, v) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    size = max(len(v) for _, v in good)
    xs = [(i, tuple([math.floor(steps * float(c)) for c in v] + [0] * (size - len(v)))) for i, v in good]
    fit = [x for _, x in xs] if copies else sorted({x for _, x in xs})
    n, sums = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    centred = np.array(fit, float) - np.array([s / n for s in sums])
    _, spread, turn = np.linalg.svd(centred, full_matrices=False)
    values = spread**2 / n
    found = [
        (i, sum((n * c - s) ** 2 for c, s in zip(x, sums, strict=True)), (np.array(x) - np.array(sums) / n) @ turn[:components].T / np.sqrt(values[:components]))
        for i, x in xs
    ]
    return found, values[:components] / values.sum(), n


def compare(got, rows, **settings):
    want, explained, n = slow(rows, **settings)
    by_component = {}
    for r in got:
        assert (r["n"], r["component"] <= len(explained)) == (n, True)
        assert r["explained"] == pytest.approx(explained[r["component"] - 1], rel=1e-9)
        assert r["identity_error"] < 1e-9
        by_component.setdefault(r["component"], []).append((r["id"], int(r["deviation"]), r["whitened"]))
    for k in range(1, len(explained) + 1):
        a = sorted(by_component[k])
        b = sorted((i, d, float(w[k - 1])) for i, d, w in want)
        assert [x[:2] for x in a] == [x[:2] for x in b]
        x, y = np.array([x[2] for x in a]), np.array([x[2] for x in b])
        assert min(np.abs(x - y).max(), np.abs(x + y).max()) < 1e-7


@pytest.mark.parametrize("copies", [False, True])
def test_copies_and_odd_vectors(spark, copies):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.standard_normal(6) * [9, 7, 5, 3, 2, 1]).tolist()) for i in range(80)]
    rows += [(100 + i, rows[0][1]) for i in range(300)] + [(1, rows[1][1]), (7, [1.5]), (8, []), (9, [-0.0, 0.001])]
    odd = [(500, None), (501, [None] * 6), (502, [float("nan")] * 6), (503, [float("inf")] + [0.0] * 5)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    compare(whiten(df, count_copies=copies).collect(), rows, copies=copies)


def test_huge_entries_stay_exact(spark):
    rows = [(i, [1e12 * i, float(i % 5)]) for i in range(20)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).where("component = 1").collect()
    assert {r["id"]: int(r["deviation"]) for r in got} == {i: d for i, d, _ in slow(rows)[0]}


def test_no_vectors_and_no_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == whiten(spark.createDataFrame([(1, []), (2, None)], schema)).count() == 0
    got = whiten(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], schema)).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in got] == [(1, 0, None, None, None)] * 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_embeddings(spark, data_dir, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    compare(jobs.whitened_vectors(spark, f"{data_dir}/{folder}").withColumnRenamed("vec_id", "id").collect(), rows)
