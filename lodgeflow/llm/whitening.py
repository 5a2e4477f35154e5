"""Whitening of embeddings: their main directions, each scaled to variance one.

Vectors are first counted in whole steps, so equal ones can be grouped and sums
are exact in any order. Each distinct vector is weighed once, or with its copies,
in one centred matrix product, is whitened once, and is joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = pa.decimal128(38, 0)


def _matrix(batch: pa.RecordBatch, column: str, size: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, size)


def _exact(x: np.ndarray, factor: int) -> np.ndarray:
    """`x`, as Python integers if sums of its values times `factor` could leave 64 bits."""
    largest = max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))
    return x if largest * factor * x.size < 2**62 else x.astype(object)


def _sums(distinct: DataFrame, size: int) -> tuple[int, list[int]]:
    """The total weight of the vectors and the weighted sum of each dimension, both exact."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, dtype=object)
        for batch in batches:
            weights = batch.column("weight").to_numpy()
            x = np.column_stack([np.ones(len(weights), np.int64), _matrix(batch, "x", size)])
            total += (_exact(x, int(weights.max(initial=0))) * weights[:, None]).sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size + 1), pa.int32()), pa.array([Decimal(int(t)) for t in total], WHOLE)], names=["place", "total"]
        )

    parts = distinct.select("x", "weight").mapInArrow(run, "place int, total decimal(38,0)")
    totals = {r[0]: int(r[1]) for r in parts.groupBy("place").agg(F.sum("total")).collect()}  # one row per dimension
    return totals.get(0, 0), [totals.get(i + 1, 0) for i in range(size)]


def _covariance(distinct: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """The weighted covariance of the vectors, centred before they are multiplied.

    Each task sends one matrix, row by row; equal rows meet in one task and are
    added up as they come.
    """
    size = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch, "x", size) - mean
            total += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield _rows(range(size), total)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, row in zip(batch.column("place").to_pylist(), _matrix(batch, "row", size), strict=True):
                total[place] = total.get(place, 0) + row
        yield _rows(total, np.array(list(total.values())).reshape(-1, size))

    schema = "place int, row array<double>"
    merged = distinct.select("x", "weight").mapInArrow(products, schema).repartition("place").mapInArrow(merge, schema)
    rows = {r["place"]: r["row"] for r in merged.collect()}  # one row per dimension
    return np.array([rows[i] for i in range(size)]) / n


def _rows(places, matrix: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(list(matrix), pa.list_(pa.float64()))], names=["place", "row"])


def main_directions(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    The largest entry of each vector is positive. Values that are zero but for
    rounding are zero.
    """
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    values = np.where(values > values.max(initial=0) * len(covariance) * np.finfo(float).eps, values, 0)
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], 0)
    return values, vectors * np.where(largest < 0, -1, 1)


def _whitened(distinct: DataFrame, n: int, sums: list[int], values: np.ndarray, vectors: np.ndarray) -> DataFrame:
    """Each distinct vector with its components and its exact distance from the mean."""
    size, squares = len(sums), sum(s * s for s in sums)
    mean = np.array([s / n for s in sums])
    scaled = vectors / np.sqrt(np.where(values > 0, values, np.nan))
    wide = max([abs(s) for s in sums] + [1])
    whole = np.array(sums, dtype=np.int64 if wide < 2**62 else object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, "x", size)
            exact = _exact(x, max(wide, int(np.abs(x.astype(float)).max(initial=0)) + 1))
            # The sum of (n * x - sum) ** 2, multiplied out.
            own, across = (exact * exact).sum(axis=1).tolist(), (exact * whole).sum(axis=1).tolist()
            deviation = [n * n * a - 2 * n * b + squares for a, b in zip(own, across, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([Decimal(d) if d < 10**38 else None for d in deviation], WHOLE),
                    pa.array(list((x - mean) @ scaled), pa.list_(pa.float64())),
                ],
                names=[*batch.schema.names, "deviation", "whitened"],
            )

    added = [T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    return distinct.mapInArrow(run, T.StructType([*distinct.schema.fields, *added]))


def _identity_error(whitened: DataFrame, n: int, used: list[int]) -> float | None:
    """The largest entry, without its sign, of the covariance of the whitened vectors less the identity."""
    if not used:
        return None
    z = [F.col("whitened")[i] for i in used]
    means = whitened.agg(*[F.sum(F.col("weight") * c) / n for c in z]).first()
    centred = [c - m for c, m in zip(z, means, strict=True)]
    pairs = [(i, j) for i in range(len(z)) for j in range(i + 1)]
    found = whitened.agg(*[F.sum(F.col("weight") * centred[i] * centred[j]) / n for i, j in pairs]).first()
    return float(max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs, strict=True)))


def whiten(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    components: int = 4,
    steps: int = 256,
    count_copies: bool = False,
) -> DataFrame:
    """The first `components` whitened components of each vector, one row each.

    Entries are counted in whole steps of 1/`steps`, rounded down. Mean and
    covariance weigh each distinct vector once, or as often as it occurs with
    `count_copies`. Returns `id`, `component` (from 1, by falling variance), `n`
    (total weight), `deviation` (the sum over dimensions of (n * x - sum of x)^2,
    exact; null from 10^38 on), `whitened`, `explained` (the component's share of the
    variance) and `identity_error` (how far the covariance of all whitened vectors is
    from the identity). Vectors that are null or hold a null or non-finite entry are
    left out; shorter vectors count as if zeros followed. Repeated rows and rows
    without an id stay. A component without variance has a null `whitened`, and
    fewer dimensions than `components` give fewer rows. The covariance matrix must
    fit on one machine.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    given = rows.select(F.col(id_column).alias("id"), F.transform(vector, lambda c: F.floor(c * steps)).alias("x")).where(usable)
    size = given.agg(F.max(F.size("x"))).first()[0] or 0
    x = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("x")))
    given = given.select("id", x.alias("x"))
    weight = F.count(F.lit(1)) if count_copies else F.lit(1).cast("long")
    distinct = given.groupBy("x").agg(weight.alias("weight")).checkpoint()
    if size:
        n, sums = _sums(distinct, size)
        covariance = _covariance(distinct, n, np.array([s / n for s in sums]))
        values, vectors = main_directions(covariance, components)
        whitened = _whitened(distinct, n, sums, values, vectors).checkpoint()
        error = _identity_error(whitened, n, np.flatnonzero(values > 0).tolist())
        trace = float(np.trace(covariance))
        explained = [float(v / trace) if trace > 0 else None for v in values]
    else:
        n, error, explained = 0, None, []
        whitened = distinct.select("x", F.lit(None).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
    return (
        given.join(whitened, "x")
        .select("id", "deviation", F.posexplode("whitened").alias("place", "value"))
        .select(
            "id",
            (F.col("place") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            F.nanvl("value", F.lit(None)).alias("whitened"),
            F.array(*[F.lit(e).cast("double") for e in explained]).cast("array<double>")[F.col("place")].alias("explained"),
            F.lit(error).cast("double").alias("identity_error"),
        )
    )
