import hashlib
from collections import defaultdict

import pytest

from lodgeflow.llm import jobs
from lodgeflow.llm.lines import drop_repeated_lines

BLANKS = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def kept(texts, min_documents):
    where = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            where[key(line)].add(i)
    return ["\n".join(x for x in (t or "").split("\n") if not key(x) or len(where[key(x)]) < min_documents) for t in texts]


def test_small_rows(spark):
    texts = ["A b\nown 1", " a B\t\nown 2\na b", "x\n\n", None, "", "É\na b\né", "a b", "é\r\n" + "long " * 5000 + "\nlast"]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(None, "a b\nq", None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, key string, n_lines int")
    got = {r["doc_id"]: r for r in drop_repeated_lines(df, min_documents=3).collect()}
    want = kept(texts + ["a b\nq"], 3)
    assert [got[i]["text"] for i in [*range(len(texts)), None]] == want
    assert got[1]["n_dropped"] == 2 and got[1]["n_lines"] == 3 and got[1]["key"] == "x"
    assert got[3]["n_lines"] == 1


def test_first_line_can_stay(spark):
    df = spark.createDataFrame([(2, "s\ns\nb"), (1, "c\ns"), (3, "s")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(df, min_documents=2, keep_first=True).collect()}
    assert got == {1: "c\ns", 2: "b", 3: ""}


def test_a_full_filter_only_costs_time(spark):
    df = spark.createDataFrame([(i, f"common\nline {i}\nline {i % 40}") for i in range(80)], "doc_id long, text string")
    few, many = (sorted(map(tuple, drop_repeated_lines(df, min_documents=3, bits=b).collect())) for b in (6, 27))
    assert few == many


def test_no_rows(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((r[0], hashlib.sha256(t.encode()).hexdigest()) for r, t in zip(docs, kept([r[1] for r in docs], 10), strict=True))
    got = jobs.shared_lines(spark, f"{data_dir}/{folder}").collect()
    assert sorted((r["doc_id"], r["kept_sha256"]) for r in got) == want
    assert sum(r["n_dropped"] for r in got) > 0
