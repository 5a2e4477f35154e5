import math
from collections import Counter, defaultdict

import pytest

from lodgeflow.llm import jobs
from lodgeflow.llm.mixing import mix_sources, temper


def test_repetition_limit_and_entropy():
    tokens = [1000, 100, 10]
    even = temper(tokens, most_epochs=4)
    assert max(even.epochs) == pytest.approx(4) and min(even.epochs) == pytest.approx(1) and sum(even.weights) == pytest.approx(1)
    assert temper(tokens, most_epochs=1000).weights == pytest.approx([1 / 3] * 3)
    assert temper(tokens, most_epochs=1).epochs == pytest.approx([1] * 3)
    mixed = temper(tokens, entropy=0.8, budget=500)
    assert -sum(w * math.log(w) for w in mixed.weights) == pytest.approx(0.8)
    assert sum(e * t for e, t in zip(mixed.epochs, tokens, strict=True)) == pytest.approx(500)
    with pytest.raises(ValueError, match="entropy"):
        temper(tokens, entropy=2)
    with pytest.raises(ValueError, match="more often"):
        temper(tokens, most_epochs=2, budget=10_000)


def tokens_by_source(rows):
    total = defaultdict(int)
    for r in rows:
        total[r["source"]] += len((r["text"] or "").split())
    return total


@pytest.mark.parametrize("budget", [None, 4000])
def test_budgets_are_met(spark, budget):
    rows = [(i, "w " * (i % 7 + 1), None if i % 10 == 9 else "big" if i % 10 < 7 else "small", 0) for i in range(3000)]
    df = spark.createDataFrame([*rows, (9999, None, "silent", 1), (9998, "", "silent", 1)], "doc_id long, text string, source string, epoch int")
    got = mix_sources(df, most_epochs=3, budget=budget).collect()
    before, after = tokens_by_source(df.collect()), tokens_by_source(got)
    counted = {s: t for s, t in before.items() if t}
    for (source, n), epochs in zip(counted.items(), temper(list(counted.values()), 3, budget=budget).epochs, strict=True):
        assert after[source] == pytest.approx(n * epochs, abs=60)
    times = Counter(r["doc_id"] for r in got)
    assert times[9999] == times[9998] == 1 and max(times.values()) <= 3
    assert budget or len(times) == df.count()
    assert all(0 <= r["position"] <= 1 for r in got)


def test_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    got = jobs.source_mixture(spark, f"{data_dir}/{folder}")
    times = Counter(r[0] for r in got.select("doc_id").collect())
    assert set(times) == {r[0] for r in docs.select("doc_id").collect()} and max(times.values()) == 2
