"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into segments. Two fingerprints that differ in few bits
differ in very few within at least one segment, so each fingerprint is looked up
under all values in a small Hamming ball around each of its segments, and the
matches are verified over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.llm.buckets import BLOCK_ROWS, bucket_blocks, pairs_in_lists, stars
from lodgeflow.operators.components import connected_components

BITS = 64


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z lower-cased; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    last = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[s:e], 42) for s, e in zip(starts[:n].tolist(), last.tolist(), strict=True)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """(`id`, `fingerprint`) of each row, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("fingerprint", T.LongType())])
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")).mapInArrow(run, schema)


def segment_balls(distance: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """(shift, width, flips) for each segment: the bit patterns to look up around its value.

    The radii are as small as the pigeonhole principle allows: radii that with
    one more each add up to more than `distance`.
    """
    radii = [(distance + 1) // segments - 1 + (i < (distance + 1) % segments) for i in range(segments)]
    edges = [BITS * i // segments for i in range(segments + 1)]
    balls = []
    for radius, start, end in zip(radii, edges[:-1], edges[1:], strict=True):
        if radius >= 0:
            flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(end - start), r)]
            balls.append((start, end - start, flips))
    return balls


def _lookups(segment: int, shift: int, width: int, flips: list[int]) -> Column:
    """The buckets of a fingerprint for one segment; `stored` in the one of its own value."""
    value = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
    near = F.transform(F.array(*[F.lit(f).cast("long") for f in flips]), lambda flip: value.bitwiseXOR(flip))
    return F.transform(
        F.filter(near, lambda x: x <= value),
        lambda x: F.struct(F.struct(F.lit(segment).alias("segment"), x.alias("value")).alias("bucket"), (x == value).alias("stored")),
    )


def fingerprint_links(prints: DataFrame, distance: int, segments: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (`a`, `b`) that connect all distinct fingerprints at `distance` bits or fewer.

    Only as many links as needed to connect them are returned, not all pairs. Of
    two neighbours, the one whose segment value is larger looks the other up.
    """
    lookups = [_lookups(i, *ball) for i, ball in enumerate(segment_balls(distance, segments))]
    rows = prints.select("fingerprint", F.explode(F.concat(*lookups)).alias("lookup")).select("fingerprint", "lookup.*")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            offsets = lists.offsets.to_numpy().astype(np.int64)
            found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
            for left, right in pairs_in_lists(offsets - offsets[0]):
                near = np.bitwise_count(values[left] ^ values[right]) <= distance
                found.append(stars(values[left[near]].view(np.int64), values[right[near]].view(np.int64)))
            a, b = stars(*(np.concatenate(x) for x in zip(*found, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    blocks = bucket_blocks(rows, "bucket", ["fingerprint"], block_rows, stored="stored")
    return blocks.select(F.array_distinct("items.fingerprint").alias("prints")).where("size(prints) > 1").mapInArrow(
        verified, "a long, b long"
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    distance: int = 4,
    segments: int = 3,
) -> DataFrame:
    """The group of near-duplicates of each row: (`id`, `fingerprint`, `component`).

    Texts whose fingerprints differ in at most `distance` bits are linked;
    `component` is the smallest id reachable over links, the row's own included.
    Texts without words have fingerprint 0 and link like any other. Rows without
    an id link too, but give no component; it is null where no row of a group has
    an id. Repeated rows stay. Use `segments=2` beyond about 10 billion distinct
    fingerprints: more lookups each, but smaller buckets.
    """
    found = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    prints = found.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    groups = connected_components(fingerprint_links(prints, distance, segments))
    rooted = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component"))
    labels = rooted.join(least, "root").select("fingerprint", "component")
    return found.join(labels, "fingerprint").select("id", "fingerprint", "component")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """`docs` with only the row of the smallest id of each group of near-duplicates.

    Rows that repeat that id stay with it. Rows without an id always stay.
    """
    groups = near_duplicates(docs, id_column, **settings)
    copies = groups.where("id <> component").select("id").distinct()
    return docs.join(copies, docs[id_column] == copies["id"], "left_anti")
