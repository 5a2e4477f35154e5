import random

from lodgeflow.operators.components import connected_components


def test_chains_stars_and_loops(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)] + [(200, 200), (None, 5)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    label = {x: x for a, b in links if a is not None and a != b for x in (a, b)}
    for _ in range(200):
        for a, b in links:
            if a is not None and a != b:
                label[a] = label[b] = min(label[a], label[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(label) and {r["node"]: r["component"] for r in got} == label


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
