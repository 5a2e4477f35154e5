import math
import random

import pytest
from pyspark.sql import functions as F

from lodgeflow.llm import jobs
from lodgeflow.llm.urls import domain_of, host_of, host_reputation, judge_urls, path_of, suffix_of


def test_parts(spark):
    urls = ["HTTP://WWW.Example.COM/En/a?x#y", "http://a.co.uk", "x://h?p=/q", "no scheme/x", None, "a://b://c/d", "http://É.com/ü#", "http://h/p\nq?x"]
    df = spark.createDataFrame([(u,) for u in urls], "url string").select(host_of(F.col("url")).alias("h"), path_of(F.col("url")).alias("p"))
    assert [tuple(r) for r in df.collect()] == [
        ("www.example.com", "/En/a"), ("a.co.uk", ""), ("h", ""), ("", ""), ("", ""), ("b:", "//c/d"), ("É.com", "/ü"), ("h", "/p\nq"),
    ]
    hosts = spark.createDataFrame([("a.b.co.uk",), ("m.x.example.com",), ("co.uk",), ("com",), ("",)], "h string")
    got = [tuple(r) for r in hosts.select(suffix_of(F.col("h")), domain_of(F.col("h"))).collect()]
    assert got == [("co.uk", "b.co.uk"), ("com", "example.com"), ("uk", "co.uk"), ("com", "com"), ("", "")]


def test_hosts_shrink_towards_their_domain(spark):
    outcomes = [("a.bad.com", 1)] * 200 + [("b.bad.com", 1)] * 180 + [("b.bad.com", 0)] * 20 + [("new.bad.com", 1)] + [("new.good.com", 1)]
    outcomes += [("a.good.com", 0)] * 300 + [("b.good.com", 0)] * 200 + [(None, 1), ("a.good.com", None)]
    got = {r["host"]: r["a"] / (r["a"] + r["b"]) for r in host_reputation(spark.createDataFrame(outcomes, "host string, bad int")).collect()}
    assert got["a.bad.com"] > 0.95 and got["a.good.com"] < 0.05
    assert got["new.good.com"] < 0.6 < got["new.bad.com"]


def posteriors(outcomes):
    """(a, b) of each host by plain loops: every level's rates shrink towards the level above."""
    judged = [(h, bad) for h, bad in outcomes if h is not None and bad is not None]
    above = {h: (".".join(h.split(".")[-2:]), h.split(".")[-1]) for h, _ in judged}  # for one-label suffixes
    means = {"": (sum(bad for _, bad in judged) + 1) / (len(judged) + 2)}
    for level in (lambda h: (above[h][1], ""), lambda h: above[h], lambda h: (h, above[h][0])):
        groups = {}
        for h, bad in judged:
            groups.setdefault(level(h), []).append(bad)
        excess = room = 0
        for (_, parent), found in groups.items():
            m, n = means[parent], len(found)
            excess += (sum(found) - n * m) ** 2 - n * m * (1 - m)
            room += n * (n - 1) * m * (1 - m)
        strength = 1 / min(max(excess / room if room else 0, 1e-4), 0.9) - 1
        shapes = {name: (sum(f) + strength * means[p], len(f) - sum(f) + strength * (1 - means[p])) for (name, p), f in groups.items()}
        means = {name: a / (a + b) for name, (a, b) in shapes.items()}
    return shapes


def test_hosts_surely_worse_than_the_whole_are_blocked(spark):
    rng = random.Random(5)
    shares = {f"h{i}.d{i % 7}.{'com' if i % 2 else 'net'}": 0.3 if i % 10 == 3 else 0.04 for i in range(60)}
    pages = [(i, f"http://{h}/{i}") for i, h in enumerate(rng.choices(list(shares), k=6000))]
    outcomes = [(i, int(rng.random() < shares[url.split("/")[2]])) for i, url in pages if i % 3]
    bad_of = dict(outcomes)
    want = posteriors([(url.split("/")[2], bad_of.get(i)) for i, url in pages])
    whole = sum(bad_of.values()) / len(bad_of)
    judged = judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "id long, bad int"), []
    )
    got = {r["host"]: r for r in judged.collect()}
    for host, (a, b) in want.items():
        deviation = math.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))
        assert got[host]["bad_share"] == pytest.approx(a / (a + b))
        assert got[host]["verdict"] == ("block" if a / (a + b) - 1.645 * deviation > whole else "allow")
    assert {h for h, r in got.items() if r["verdict"] == "block"} == {h for h, share in shares.items() if share > 0.1}


def test_verdicts(spark):
    pages = [(i, f"http://spam.org/{i}") for i in range(60)] + [(100, "http://spam.org/ok/1"), (101, "http://new.net/a"), (102, None), (102, None)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([(i, 1) for i in range(50)], "id long, bad int")
    got = [(r["id"], r["rule"], r["verdict"]) for r in judge_urls(df, outcomes, [("allow", "org", "/ok/")], most_bad=0.5).collect()]
    assert sorted(x for x in got if x[0] >= 59) == [
        (59, None, "block"), (100, "org/ok/", "allow"), (101, None, "allow"), (102, None, "allow"), (102, None, "allow"),
    ]
    assert judge_urls(df.limit(0), outcomes, []).count() == 0
    assert judge_urls(df, outcomes.limit(0), []).count() == len(pages)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_pages(spark, data_dir, folder):
    pages = {r[0]: r[1] for r in spark.read.parquet(f"{data_dir}/{folder}/pages.parquet").select("page_id", "url").collect()}
    got = jobs.page_verdicts(spark, f"{data_dir}/{folder}").collect()
    assert {r["page_id"] for r in got} == set(pages)
    for r in got:
        rest = (pages[r["page_id"]] or "").partition("://")[2]
        host = rest.split("/")[0].split("?")[0].split("#")[0].lower()
        path = rest[len(host) :].split("?")[0].split("#")[0]
        fits = [
            (len(h + p), h + p, v) for v, h, p in jobs.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)
        ]
        rule, verdict = max(fits)[1:] if fits else (None, r["verdict"])
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict)
