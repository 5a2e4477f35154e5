"""Helpers for adding columns that are computed batch by batch in Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def free_name(df: DataFrame, base: str) -> str:
    """`base`, with underscores in front until no column of `df` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def add_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    fields: list[T.StructField],
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """`df` without the columns `drop`, with `fields` computed from each batch.

    A new field takes the place of a column of the same name.
    """
    new = {f.name.lower() for f in fields} | {d.lower() for d in drop}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in names] + [made[f.name] for f in fields],
                names=names + [f.name for f in fields],
            )

    return df.mapInArrow(run, T.StructType(kept + fields))
