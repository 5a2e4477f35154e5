import zlib

import numpy as np

from lodgeflow.llm import jobs
from lodgeflow.llm.quality import TERMS, keep_good, quality_scores, term_counts, train


def test_terms_cover_whole_texts():
    assert term_counts(None).sum() == 0 and term_counts(b"a").shape == (TERMS,)
    assert term_counts(b"word " * 400_000)[-4] > 399_000
    assert np.array_equal(term_counts(b"Word up"), term_counts(b"Word up")) and not np.array_equal(term_counts(b"a b"), term_counts(b"b!! a"))


def test_every_byte_of_long_runs_counts():
    run = "天地" * 50
    for at in (25, 60, 99):
        other = run[:at] + "人" + run[at + 1 :]
        assert not np.array_equal(term_counts(run.encode()), term_counts(other.encode()))
    words = lambda n: term_counts(b"." + b"x" * (n - 1) + b" y")[TERMS - 4 - 2048 : TERMS - 4].sum()
    assert [words(n) for n in (1, 64, 65, 128, 129)] == [2, 2, 3, 3, 4]


def test_odd_rows(spark):
    docs = [(i, ("plain words in a line. " if i % 2 else "LOUD!! LOUD!! ") * (i % 5 + 1), "x") for i in range(60)]
    docs += [(None, "plain words", "x"), (100, None, "x"), (101, "", "x"), (1, "LOUD!! LOUD!!", "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(41, None), (999, 1), (None, 0)], "doc_id long, quality int")
    model = train(df, labels, most_labelled=45, neighbours=5)
    got = quality_scores(df, model).collect()
    assert len(got) == len(docs) and all(0 <= r["score"] <= 1 for r in got)
    assert all((r["score"] >= 0.5) == r["id"] % 2 for r in got if r["id"] is not None and 40 <= r["id"] < 60)
    kept = keep_good(df, model)
    assert kept.columns == df.columns and {r[0] for r in kept.collect()} >= {41, 43, None}
    assert quality_scores(df.limit(0), model).count() == 0
    for unlearnt in (train(df, labels.limit(0)), train(df.limit(0), labels)):
        assert {r["score"] for r in quality_scores(df, unlearnt).collect()} == {0.5} and keep_good(df, unlearnt).count() == len(docs)


def test_accuracy_on_documents_it_has_not_seen(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    truth = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = jobs.document_quality(spark, folder).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in got)
    right = [r["predicted"] == truth[r["doc_id"]] for r in got if r["held_out"] and r["doc_id"] in truth]
    assert len(right) > 500 and np.mean(right) > 0.98
