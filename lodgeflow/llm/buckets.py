"""Comparison of all items that share a bucket, in blocks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024


def bucket_blocks(
    rows: DataFrame, bucket: str, item: list[str], block_rows: int = BLOCK_ROWS, stored: str | None = None
) -> DataFrame:
    """Lists of `rows` that together hold every pair of rows of each bucket.

    A bucket of up to `block_rows` rows gives one list. A larger one is dealt
    into blocks by the hash of `item`, and each pair of blocks gives a list, so
    no task holds a whole large bucket. Buckets with a single row give nothing,
    and neither do those without a row whose column `stored` is true.
    Returns (`bucket`, `low`, `high`, `items`), where `items` are structs of the
    remaining columns and `block`; in a list with `low` < `high`, only pairs
    between the two blocks are new.
    """
    sizes = (
        rows.groupBy(bucket)
        .agg(F.count(F.lit(1)).alias("count"), F.bool_or(stored or F.lit(True)).alias("needed"))
        .where("count > 1 and needed")
        .select(bucket, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    )
    others = [c for c in rows.columns if c not in (bucket, stored)]
    dealt = (
        rows.join(sizes, bucket)
        .withColumn("block", F.pmod(F.xxhash64(*item), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    return (
        dealt.groupBy(bucket, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.collect_list(F.struct(*others, "block")).alias("items"))
        .where(F.size("items") > 1)
    )


def pairs_in_lists(offsets: np.ndarray, most: int = 2_000_000):
    """Positions of all pairs within each list, in arrays of about `most` pairs.

    `offsets` are the start of each list and the end of the last, from 0.
    """
    ends = np.repeat(offsets[1:], np.diff(offsets))
    partners = ends - np.arange(len(ends)) - 1
    total = np.concatenate([[0], np.cumsum(partners)])
    start = 0
    while start < len(partners):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + most, "right")) - 1)
        count = partners[start:stop]
        left = np.repeat(np.arange(start, stop), count)
        right = left + 1 + np.arange(len(left)) - np.repeat(total[start:stop] - total[start], count)
        yield left, right
        start = stop


def stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value of some links with the smallest value it is connected to, if smaller."""
    values, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left) :]
    root = np.arange(len(values))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, least)
        new = new[new]
        if np.array_equal(new, root):
            moved = root != np.arange(len(values))
            return values[moved], values[root[moved]]
        root = new
