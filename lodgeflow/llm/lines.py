"""Removal of lines that many documents share.

Two Bloom filters hold the hashes of lines seen at least once and at least
twice. Only lines that hit the second filter are shuffled, to be counted
exactly. The filters have a fixed size, so what is broadcast never grows; a
fuller filter only sends more lines to the exact count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.llm.columns import add_columns, free_name

BLANKS = b" \t\n\x0b\x0c\r"
FILTER_BITS = 27
SEGMENT_BYTES = 1 << 18


def line_keys(text: bytes | None) -> list[bytes]:
    """One key per line: blanks stripped at both ends, A-Z lower-cased."""
    return [line.strip(BLANKS) for line in (text or b"").lower().split(b"\n")]


def _positions(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The bits of a filter that stand for each hash."""
    mask = np.uint64((1 << bits) - 1)
    return [hashes & mask, (hashes >> np.uint64(32)) & mask]


def _all_set(filter_bytes: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    found = np.ones(len(hashes), dtype=bool)
    for p in _positions(hashes, bits):
        found &= (filter_bytes[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def _set_all(filter_bytes: np.ndarray, hashes: np.ndarray, bits: int) -> None:
    for p in _positions(hashes, bits):
        np.bitwise_or.at(filter_bytes, p >> np.uint64(3), np.uint8(1) << (p & np.uint64(7)).astype(np.uint8))


def _hashes(texts: list[bytes | None], min_length: int) -> np.ndarray:
    found = [
        xxhash.xxh3_64_intdigest(k)
        for t in texts
        for k in line_keys(t)
        if _long_enough(k, min_length)
    ]
    return np.array(found, dtype=np.uint64)


def _long_enough(key: bytes, min_length: int) -> bool:
    return len(key) >= min_length and (min_length <= 1 or len(key.decode()) >= min_length)


def repeated_line_filter(texts: DataFrame, min_length: int = 1, bits: int = FILTER_BITS) -> np.ndarray:
    """The twice-seen filter over all lines of the binary column `text`.

    Each task fills its own pair of filters and sends their non-zero bytes; the
    pairs are merged segment by segment. A bit pattern that two once-seen
    filters share counts as seen twice.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = np.zeros(1 << (bits - 3), dtype=np.uint8)
        twice = np.zeros_like(once)
        for batch in batches:
            seen, counts = np.unique(_hashes(batch.column(0).to_pylist(), min_length), return_counts=True)
            _set_all(twice, seen[(counts > 1) | _all_set(once, seen, bits)], bits)
            _set_all(once, seen, bits)
        for start in range(0, len(once), SEGMENT_BYTES):
            part, again = once[start : start + SEGMENT_BYTES], twice[start : start + SEGMENT_BYTES]
            at = np.flatnonzero(part).astype(np.uint32)
            if len(at):
                yield pa.RecordBatch.from_pydict(
                    {
                        "segment": pa.array([start // SEGMENT_BYTES], pa.int32()),
                        "at": [at.tobytes()],
                        "once": [part[at].tobytes()],
                        "twice": [again[at].tobytes()],
                    }
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"segment": pa.array([current], pa.int32()), "twice": [twice.tobytes()]})

        for batch in batches:
            for row in batch.to_pylist():
                if row["segment"] != current:
                    if current is not None:
                        yield done()
                    current = row["segment"]
                    once, twice = np.zeros(SEGMENT_BYTES, np.uint8), np.zeros(SEGMENT_BYTES, np.uint8)
                at = np.frombuffer(row["at"], np.uint32)
                seen = np.frombuffer(row["once"], np.uint8)
                twice[at] |= np.frombuffer(row["twice"], np.uint8) | (once[at] & seen)
                once[at] |= seen
        if current is not None:
            yield done()

    merged = (
        texts.mapInArrow(partial, "segment int, at binary, once binary, twice binary")
        .repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(merge, "segment int, twice binary")
    )
    result = np.zeros(max(1 << (bits - 3), SEGMENT_BYTES), dtype=np.uint8)
    for row in merged.collect():  # at most 2 ** bits bits in all
        start = row["segment"] * SEGMENT_BYTES
        result[start : start + SEGMENT_BYTES] = np.frombuffer(row["twice"], np.uint8)
    return result


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    bits: int = FILTER_BITS,
) -> DataFrame:
    """`docs` without the lines whose key is found in at least `min_documents` documents.

    Keys shorter than `min_length` code points are never dropped. With
    `keep_first`, the first line of each repeated key stays: that of the smallest
    id, then the smallest line number. All other columns stay; `text` loses the
    lines, and `n_lines` and `n_dropped` are added or replaced. A null or empty
    text is one empty line and becomes an empty text. Each row counts as a
    document of its own, with a null or a repeated id too. No rows give no rows.
    """
    spark = docs.sparkSession
    raw = F.col(text_column).cast("binary")
    repeated = spark.sparkContext.broadcast(repeated_line_filter(docs.select(raw.alias("text")), min_length, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, numbers = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                found: dict[bytes, list[int]] = {}
                for number, key in enumerate(line_keys(text)):
                    if _long_enough(key, min_length):
                        found.setdefault(key, []).append(number)
                if not found:
                    continue
                hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in found], dtype=np.uint64)
                hits = _all_set(repeated.value, hashes, bits)
                for (key, lines), hit in zip(found.items(), hits, strict=True):
                    if hit:
                        rows.append(row)
                        keys.append(key if len(key) <= 16 else b"\x00" + xxhash.xxh3_128_digest(key))
                        numbers.append(lines)
            taken = batch.select(["id", "content"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(keys, pa.binary()), pa.array(numbers, pa.list_(pa.int32()))],
                names=["id", "content", "key", "numbers"],
            )

    id_type = docs.schema[id_column].dataType
    content = F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))
    found = docs.select(F.col(id_column).alias("id"), content.alias("content"), raw.alias("text")).mapInArrow(
        suspects,
        T.StructType(
            [
                T.StructField("id", id_type),
                T.StructField("content", T.LongType()),
                T.StructField("key", T.BinaryType()),
                T.StructField("numbers", T.ArrayType(T.IntegerType())),
            ]
        ),
    ).checkpoint()
    first = F.min(F.struct(F.col("id").isNull(), "id", "content", F.col("numbers")[0]))
    shared = (
        found.groupBy("key")
        .agg(F.count(F.lit(1)).alias("documents"), first.alias("first"))
        .where(F.col("documents") >= min_documents)
        .select("key", "first")
        .checkpoint()  # as a table of its own, so that a very common key can be split in the join
    )
    numbers = F.col("numbers")
    if keep_first:
        is_first = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("content") == F.col("first.content"))
        numbers = F.when(is_first, F.slice("numbers", 2, F.greatest(F.size("numbers") - 1, F.lit(0)))).otherwise(numbers)
    dropped = (
        found.join(shared, "key")
        .select("id", "content", numbers.alias("numbers"))
        .groupBy("id", "content")
        .agg(F.flatten(F.collect_list("numbers")).alias("numbers"))
    )

    drops = free_name(docs, "dropped_lines")
    d = dropped.select(F.col("id").alias(f"{drops}_id"), F.col("content").alias(f"{drops}_content"), F.col("numbers").alias(drops))
    marked = docs.join(
        d, docs[id_column].eqNullSafe(d[f"{drops}_id"]) & (content == d[f"{drops}_content"]), "left"
    ).drop(f"{drops}_id", f"{drops}_content")

    def keep(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts, n_lines, n_dropped = [], [], []
        for text, gone in zip(batch.column(text_column).to_pylist(), batch.column(drops).to_pylist(), strict=True):
            lines = (text or "").split("\n")
            out = set(gone or ())
            texts.append("\n".join(line for i, line in enumerate(lines) if i not in out) if out else text or "")
            n_lines.append(len(lines))
            n_dropped.append(len(out))
        return {text_column: pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}

    fields = [T.StructField(text_column, T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
    return add_columns(marked, keep, fields, drop=(drops,)).select(
        *docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns]
    )
