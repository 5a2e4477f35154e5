import hashlib
import re

import pytest

from lodgeflow.llm import jobs
from lodgeflow.llm.decontaminate import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def slow(text, items, window):
    """(words, hit words, items found) by looking for every window in turn."""
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        n = min(window, len(theirs))
        windows = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(own) - n + 1 if n else 0):
            if tuple(own[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return len(own), len(hit), sorted(str(x) for x in found if x is not None)


ITEMS = [(1, "one two three four five"), (2, "Two, THREE four!"), (10, "é1 ü"), (2, "é1"), (3, None), (4, "  !"), (None, "last word")]
TEXTS = ["One two; three four five six", "a b c", None, "", "É1 é1 ü ü", "x two three four five last word " * 50, "onetwo three four"]


@pytest.mark.parametrize("part_bytes", [4_000_000, 20])
def test_small_rows(spark, part_bytes):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "last word", "x")], "doc_id long, text string, items string")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {r["id"]: r for r in contamination(docs, bench, window=3, part_bytes=part_bytes).collect()}
    for i, text in enumerate(TEXTS):
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == slow(text, ITEMS, 3), text
    assert got[None]["n_hit"] == 2 and got[None]["items"] == []
    assert [TEXTS[0][s["start"] : s["end"]] for s in got[0]["spans"]] == ["One two; three four five"]
    assert [TEXTS[4][s["start"] : s["end"]] for s in got[4]["spans"]] == ["é1 ü"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r["n_words"], r["n_hit"]) for r in contamination(docs, none).collect()] == [(2, 0)]
    assert contamination(docs.limit(0), none).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, data_dir, folder):
    read = lambda t: [tuple(r)[:2] for r in spark.read.parquet(f"{data_dir}/{folder}/{t}.parquet").collect()]
    items, want = read("benchmark"), {}
    for i, text in read("documents"):
        n, hit, found = slow(text, items, 13)
        want[i] = (n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0 and 20 * hit >= n)
    assert {r[0]: tuple(r)[1:6] for r in jobs.benchmark_overlap(spark, f"{data_dir}/{folder}").collect()} == want
    assert sum(w[4] for w in want.values()) > 0
