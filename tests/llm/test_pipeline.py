"""The whole way from documents to a mixture, over small tables with odd rows."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"{a}{b}{c}" for a in ("bar", "con", "del", "fin") for b in ("a", "e", "i", "o", "u") for c in ("ment", "ly", "ring", "son", "tor")]


def store(spark, folder, documents, labels, benchmark):
    """Writes the three tables that the stages read; all their texts are made up."""
    rows = [(i, text, "en", source, text and len(text)) for i, text, source in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(11)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n)).capitalize() + "."
    question = " ".join(rng.choices(WORDS, k=20))
    good = [(i, prose(60) + ("\nSubscribe to our letter" if i < 15 else "") + "\n" + prose(40), "web" if i % 4 else "books") for i in range(60)]
    junk = [(100 + i, "!!! $$$ WIN 777 ||| " * rng.randrange(5, 30), "web") for i in range(40)]
    copy = (200, good[20][1], "web")
    leaked = [(201, f"{prose(10)} {question} {prose(10)}", "web"), (None, f"{prose(12)} {question}", "web")]
    nameless = (None, prose(80), "books")
    labels = [(i, int(i < 100), 0) for i, *_ in good + junk]
    store(spark, scratch, [*good, *junk, copy, *leaked, nameless], labels, [("q1", question), ("q2", None)])

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = [(r["doc_id"], r["text"]) for r in docs.collect()]
        if name != "mixture":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = {name: {i for i, _ in rows} for name, rows in kept.items()}
    clean = {i for i, *_ in good}
    assert ids["quality"] == clean | {200, 201, None}
    assert ids["shared_lines"] == ids["quality"] and not any("Subscribe" in text for _, text in kept["shared_lines"])
    assert ids["near_duplicates"] == ids["quality"] - {200}
    assert ids["benchmarks"] >= clean and 201 not in ids["benchmarks"] and nameless[1] in {text for _, text in kept["benchmarks"]}
    assert not any(question in text for _, text in kept["benchmarks"])
    assert ids["mixture"] == ids["benchmarks"]


def test_empty_tables(spark, scratch):
    store(spark, f"{scratch}/none", [], [], [])
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
    store(spark, f"{scratch}/some", [(1, "one text", "web"), (None, None, None)], [], [])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, f"{scratch}/some").collect()} == {1, None}
