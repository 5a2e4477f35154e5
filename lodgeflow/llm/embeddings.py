"""Near-duplicate embeddings by cross-polytope hashing.

Unit vectors are rotated pseudo-randomly (sign flips and fast Hadamard
transforms, three times over). A hash is the axis, with its sign, that the
rotated vector is closest to; several hashes name a bucket. Each vector also
enters the buckets of its second-best axes. Pairs that share a bucket are
verified by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.buckets import bucket_blocks, stars
from lodgeflow.operators.components import connected_components

SEED = 20
BLOCK_ROWS = 512


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(n, width // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return x / np.sqrt(width)


def bucket_codes(vectors: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """The buckets of each vector: for each table, every mix of best and second-best axes."""
    n, size = vectors.shape
    width = max(2, 1 << (size - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :size] = vectors
    signs = np.random.default_rng([SEED, width]).choice([-1.0, 1.0], size=(tables, hashes, 3, width))
    codes = np.empty((n, tables, 2**hashes), dtype=np.int64)
    rows = np.arange(n)
    for t in range(tables):
        axes = []
        for h in range(hashes):
            x = padded
            for flip in signs[t, h]:
                x = hadamard(x * flip)
            two = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
            order = np.argsort(-np.abs(np.take_along_axis(x, two, 1)), axis=1, kind="stable")
            two = np.take_along_axis(two, order, 1)
            axes.append([2 * two[:, k] + (x[rows, two[:, k]] > 0) for k in (0, 1)])
        for p, choice in enumerate(product((0, 1), repeat=hashes)):
            code = np.full(n, t, dtype=np.int64)
            for h, k in enumerate(choice):
                code = code * (2 * width) + axes[h][k]
            codes[:, t, p] = code
    return codes.reshape(n, -1)


def _hashed(classes: DataFrame, tables: int, hashes: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_size: dict[int, list[int]] = {}
            for i, size in enumerate(np.diff(batch.column("vector").offsets.to_numpy())):
                by_size.setdefault(int(size), []).append(i)
            for rows in by_size.values():
                part = batch.take(pa.array(rows))
                vectors = np.array(part.column("vector").flatten()).reshape(len(rows), -1)
                codes = pa.array(list(bucket_codes(vectors, tables, hashes)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, codes], names=[*part.schema.names, "codes"])

    return classes.mapInArrow(run, "node long, label string, copies long, vector array<double>, codes array<long>")


def _compare(threshold: float):
    """Per list of vectors: the linked ones, each with its links and the smallest it is connected to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, roots, links = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for code, low, high, items in zip(*(c for c in batch.columns), strict=True):
                found = _links(code.as_py(), low.as_py() != high.as_py(), items.values, threshold)
                if found:
                    for to, values in zip((nodes, roots, links), found, strict=True):
                        to.append(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in (nodes, roots, links)], names=["node", "root", "links"]
            )

    return run


def _links(code: int, two_blocks: bool, items: pa.StructArray, threshold: float):
    node, copies, block = (items.field(f).to_numpy() for f in ("node", "copies", "block"))
    vectors = items.field("vector").flatten().to_numpy().reshape(len(node), -1)
    close = np.triu(vectors @ vectors.T >= threshold, 1)
    if two_blocks:
        close &= block[:, None] != block[None, :]
    a, b = np.nonzero(close)
    if not len(a):
        return None
    codes = items.field("codes").flatten().to_numpy().reshape(len(node), -1)
    first = np.ones(len(a), dtype=bool)  # count a pair only in the first bucket that it shares
    for start in range(0, len(a), 1 << 16):
        x, y = codes[a[start : start + (1 << 16)]], codes[b[start : start + (1 << 16)]]
        least = np.full(len(x), np.iinfo(np.int64).max)
        for k in range(codes.shape[1]):
            shared = (x[:, k : k + 1] == y).any(axis=1)
            least = np.where(shared, np.minimum(least, x[:, k]), least)
        first[start : start + (1 << 16)] = least == code
    a, b = a[first], b[first]
    if not len(a):
        return None
    links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
    child, root = stars(node[a], node[b])
    linked = np.flatnonzero(links)
    parent = dict(zip(child.tolist(), root.tolist(), strict=True))
    return node[linked], np.array([parent.get(x, x) for x in node[linked].tolist()]), links[linked].astype(np.int64)


def near_vectors(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    threshold: float = 0.98,
    tables: int = 6,
    hashes: int = 2,
) -> DataFrame:
    """Links between the vectors of each label whose cosine is `threshold` or more.

    Returns `id`, `n_links` (other vectors linked directly), `component` (the
    smallest id reachable over links, its own included) and `kept` for each row.
    Equal vectors are compared once and counted with their copies. A row links
    with nothing if its id or label is null, or its vector is null, empty or zero
    or holds a null or non-finite component; without an id it has no component
    and is kept. Rows that share an id are one vector to all others. No link lies
    below the threshold; the number of `tables` sets how many above it are found.
    """
    vector = F.col(vector_column).cast("array<double>")
    largest = F.array_max(F.transform(vector, F.abs))
    usable = (
        F.col(id_column).isNotNull()
        & F.col(label_column).isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & (largest > 0)
    )
    given = rows.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("string").alias("label"), F.when(usable, vector).alias("vector")
    )
    equal = given.where("vector is not null").groupBy("label", "vector").agg(
        F.min("id").cast("long").alias("node"), F.count(F.lit(1)).alias("copies")
    )
    classes = equal.checkpoint()
    scale = F.array_max(F.transform("vector", F.abs))  # keeps squares of tiny and huge components finite
    scaled = classes.withColumn("vector", F.transform("vector", lambda x: x / scale))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    units = scaled.select("node", "label", "copies", F.transform("vector", lambda x: x / norm).alias("vector"))
    entries = _hashed(units, tables, hashes).select(
        "node", "copies", "vector", "codes", F.explode(F.array_distinct("codes")).alias("code"), "label", F.size("vector").alias("size")
    )
    keyed = entries.select(F.struct("label", "size", "code").alias("bucket"), "node", "copies", "vector", "codes")
    found = (
        bucket_blocks(keyed, "bucket", ["node"], BLOCK_ROWS)
        .select("bucket.code", "low", "high", "items")
        .mapInArrow(_compare(threshold), "node long, root long, links long")
        .checkpoint()
    )
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    results = (
        classes.join(links, "node", "left")
        .join(groups, "node", "left")
        .select(
            "label",
            "vector",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    return given.join(results, ["label", "vector"], "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", F.col("id").cast("long")).alias("component"),
        F.coalesce(F.col("id") == F.coalesce("component", F.col("id").cast("long")), F.lit(True)).alias("kept"),
    )
