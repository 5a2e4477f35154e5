import math

import numpy as np
import pytest

from lodgeflow.llm import jobs
from lodgeflow.llm.embeddings import near_vectors


def usable(v):
    return v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v)


def slow(rows, threshold):
    """(id, links, component) by comparing all pairs."""
    good = [(i, lab, np.array(v, float) / np.linalg.norm(v)) for i, v, lab in rows if lab is not None and usable(v)]
    links = {i: set() for i, _, _ in rows}
    for i, a, x in good:
        for j, b, y in good:
            if i != j and a == b and len(x) == len(y) and x @ y >= threshold:
                links[i].add(j)
    label = {i: i for i in links}
    for _ in links:
        new = {i: min([label[i], *(label[j] for j in js)]) for i, js in links.items()}
        if new == label:
            break
        label = new
    return {i: (len(links[i]), label[i]) for i in links}


def test_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal(16)
    rows = [(i, (base + 0.04 * rng.standard_normal(16)).tolist(), i % 2) for i in range(60)]
    rows += [(100 + i, base.tolist(), 0) for i in range(30)] + [(200, (3 * base).tolist(), 0), (201, base.tolist(), None)]
    rows += [(202, None, 0), (203, [0.0] * 16, 0), (204, [float("nan")] * 16, 0), (205, [None] + base.tolist()[1:], 0), (206, [], 0), (207, [1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["id"]: (r["n_links"], r["component"]) for r in near_vectors(df, tables=12).collect()}
    assert got == slow(rows, 0.98)
    assert near_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_embeddings(spark, data_dir, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    want = slow(rows, 0.98)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in jobs.near_duplicate_vectors(spark, f"{data_dir}/{folder}").collect()}
    assert got.keys() == want.keys()
    found, there = sum(x[0] for x in got.values()), sum(x[0] for x in want.values())
    assert 0.95 * there <= found <= there
    assert all(got[i][0] <= want[i][0] and got[i][2] == (got[i][1] == i) for i in want)
