"""Passages of benchmark items inside documents.

All windows of benchmark words go into one Aho-Corasick automaton. Its alphabet
is the benchmark's vocabulary, one character a word, so a document is scanned
once, word by word, and match positions are word numbers.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and turns every other ASCII character but digits and a-z into a space.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
#: Characters for words: from U+0001, without the surrogates.
FIRST_SURROGATE, AFTER_SURROGATES = 0xD800, 0xE000
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL).split()


class Passages:
    """The automaton over the windows of some items."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.letters: dict[bytes, str] = {}
        self.owners: list[set[int]] = []
        self.items = [i for i, _ in items]
        self.automaton = ahocorasick.Automaton()
        known: dict[str, int] = {}
        for number, (_, text) in enumerate(items):
            spelt = "".join(self._letter(w) for w in words(text))
            for start in range(max(1, len(spelt) - window + 1) if spelt else 0):
                passage = spelt[start : start + window]
                if passage not in known:
                    known[passage] = len(self.owners)
                    self.owners.append(set())
                    self.automaton.add_word(passage, (known[passage], len(passage)))
                self.owners[known[passage]].add(number)
        if known:
            self.automaton.make_automaton()
        #: Runs of benchmark words that are long enough to hold a passage.
        self.runs = re.compile("[^\0]{%d,}" % min(map(len, known), default=1))

    def _letter(self, word: bytes) -> str:
        if word not in self.letters:
            code = len(self.letters) + 1
            self.letters[word] = chr(code if code < FIRST_SURROGATE else code - FIRST_SURROGATE + AFTER_SURROGATES)
        return self.letters[word]

    def find(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Merged spans of word numbers inside any window, and the numbers of the items."""
        if not self.owners:
            return [], set()
        letter = self.letters.get
        spelt = "".join([letter(w, "\0") for w in found])
        hits = [hit for run in self.runs.finditer(spelt) for hit in self.automaton.iter(spelt, *run.span())]
        owners = {k for _, (k, _) in hits}
        return _merged([(end + 1 - n, end + 1) for end, (_, n) in hits]), set().union(*(self.owners[k] for k in owners))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _in_characters(text: bytes, spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans of word numbers, in order, as code points of the original text."""
    words_at = [m.span() for m in WORD.finditer(text.lower())]
    places, read, characters = [], 0, 0
    for at in (x for a, b in spans for x in (words_at[a][0], words_at[b - 1][1])):
        characters += len(text[read:at].decode())
        places.append(characters)
        read = at
    return [{"start": start, "end": end} for start, end in zip(places[::2], places[1::2], strict=True)]


def benchmark_parts(benchmark: DataFrame, id_column: str, text_column: str, part_bytes: int) -> Iterator[list[tuple]]:
    """The items in parts of about `part_bytes` of text, dealt by their hash."""
    items = benchmark.select(F.col(id_column).cast("string"), F.col(text_column).cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = -(-size // part_bytes)
    for k in range(parts):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).collect()]


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 13,
    part_bytes: int = 4_000_000,
) -> DataFrame:
    """What each document shares with the items of a benchmark.

    Words are runs of letters and digits, A-Z lower-cased. A document word is hit
    if it lies in any run of `window` words that an item has too; a shorter item
    counts as a whole. Returns `id`, `n_words`, `n_hit`, `items` (sorted ids of
    the items found) and `spans` (hit passages, in code points of the original).
    Null and empty texts have no words; items without words match nothing. Items
    that share an id count once, and items without an id hit words but are not
    listed. Repeated rows stay. The items are sent to every task; a benchmark of
    more than `part_bytes` is scanned for in several passes of one part each.
    """
    found = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).cast("binary").alias("text"),
        F.array().cast("array<array<int>>").alias("hit"),
        F.array().cast("array<string>").alias("items"),
    )
    parts = benchmark_parts(benchmark, item_id_column, item_text_column, part_bytes)
    part = next(parts, [])
    while part is not None:
        after = next(parts, None)
        found = _scanned(found, part, window, last=after is None)
        part = after
    return found


def _scanned(found: DataFrame, part: list[tuple], window: int, last: bool) -> DataFrame:
    """Adds the hits of one part; the last one turns them into results."""
    sent, token = found.sparkSession.sparkContext.broadcast(part), uuid.uuid4().hex
    id_field = f"id {found.schema['id'].dataType.simpleString()}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = _passages(token, sent, window)
        for batch in batches:
            hits, items, rows = [], [], []
            texts = batch.column("text").to_pylist()
            before = zip(batch.column("hit").to_pylist(), batch.column("items").to_pylist(), strict=True)
            for text, (hit, owners) in zip(texts, before, strict=True):
                found_words = words(text)
                spans, numbers = passages.find(found_words)
                hits.append(_merged([*map(tuple, hit), *spans]))
                items.append(sorted({*owners, *(passages.items[i] for i in numbers if passages.items[i] is not None)}))
                rows.append(len(found_words))
            owners = pa.array(items, pa.list_(pa.string()))
            if last:
                n_hit = pa.array([sum(b - a for a, b in h) for h in hits], pa.int64())
                spans = pa.array([_in_characters(t, h) if h else [] for t, h in zip(texts, hits, strict=True)], SPANS)
                columns = {"n_words": pa.array(rows, pa.int64()), "n_hit": n_hit, "items": owners, "spans": spans}
            else:
                columns = {"text": batch.column("text"), "hit": pa.array(hits, pa.list_(pa.list_(pa.int32()))), "items": owners}
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns.values()], names=["id", *columns])

    if last:
        return found.mapInArrow(
            run, f"{id_field}, n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>"
        )
    return found.mapInArrow(run, f"{id_field}, text binary, hit array<array<int>>, items array<string>")


_built: dict[str, Passages] = {}


def _passages(token: str, sent: Broadcast, window: int) -> Passages:
    """The automaton of a broadcast part, built once in each Python worker."""
    if token not in _built:
        _built.clear()
        _built[token] = Passages(sent.value, window)
    return _built[token]
