"""The tree of beginnings that conversations share, and the words that sharing saves.

Conversations are dealt into shards by how they begin. Each shard packs its part
of the tree into a double array over dense turn ids and walks all conversations
through it; nodes that several shards hold are merged by a digest of their path.
Of each node, one conversation is the owner: its smallest. A conversation owns
the last nodes of its path or none, so once owners are known, what a conversation
adds to the nodes above it (words that it repeats, a leaf) is known without its
neighbours, and a second walk sums it up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns whose hashes decide a conversation's shard.
SHARD_TURNS = 4
#: Ids that are written out together for the digest of a node's conversations.
ID_RANGE = 4096
#: What `prefix_tree` takes.
SEQUENCES = "id long, turns array<struct<turn: binary, words: long>>"
FREE, ROOT = -1, -2


class DoubleArray:
    """A trie over dense turn ids in two arrays.

    Node `s` leads on turn `t` to slot `base[s] + t`, if `check` names `s` there.
    The root is slot 0. `slots`, `parents` and `turns` list all other nodes, upper ones first.
    """

    def __init__(self, turns: np.ndarray, offsets: np.ndarray):
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, FREE, np.int64)
        self.check[0] = ROOT
        self.low = self.high = 1  # all slots before `low` are taken, all from `high` on are free
        width = int(turns.max(initial=0)) + 1
        nodes = [np.empty((3, 0), np.int64)]
        at = np.zeros(len(offsets) - 1, np.int64)
        lengths = np.diff(offsets)
        for depth in range(lengths.max(initial=0)):
            rows = np.flatnonzero(lengths > depth)
            edges, back = np.unique(at[rows] * width + turns[offsets[rows] + depth], return_inverse=True)
            parents, steps = np.divmod(edges, width)
            slots = self._place(parents, steps)
            nodes.append(np.stack([slots, parents, steps]))
            at[rows] = slots[back]
        self.slots, self.parents, self.turns = np.concatenate(nodes, axis=1)

    def _place(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Slots for the children of some nodes, ordered by parent and turn."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(np.append(first, len(parents)))
        slots = np.empty(len(parents), np.int64)
        for start, size in zip(first[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
            gaps = turns[start : start + size] - turns[start]
            slots[start : start + size] = taken = self._room_for(gaps) + gaps
            self.check[taken] = parents[start]
            self.high = max(self.high, int(taken[-1]) + 1)
        single = first[sizes == 1]
        if len(single):
            self._grow(self.high + len(single))
            free = self.low + np.flatnonzero(self.check[self.low : self.high + len(single)] == FREE)[: len(single)]
            slots[single] = free
            self.check[free] = parents[single]
            self.low = int(free[-1]) + 1
            self.high = max(self.high, self.low)
        self.base[parents] = slots - turns
        return slots

    def _room_for(self, gaps: np.ndarray) -> int:
        """A slot from which on all slots at the distances `gaps` are free."""
        self._grow(self.high + 256 + int(gaps[-1]) + 1)
        starts = self.low + np.flatnonzero(self.check[self.low : self.low + 256] == FREE)[:32]
        fits = np.flatnonzero((self.check[starts[:, None] + gaps] == FREE).all(axis=1))
        return int(starts[fits[0]]) if len(fits) else self.high

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, FREE, np.int64))

    def walk(self, turns: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from the root on: the sequences that reach it, and their nodes."""
        at = np.zeros(len(offsets) - 1, np.int64)
        lengths = np.diff(offsets)
        yield np.arange(len(at)), at
        for depth in range(lengths.max(initial=0)):
            rows = np.flatnonzero(lengths > depth)
            to = self.base[at[rows]] + turns[offsets[rows] + depth]
            if (self.check[to] != at[rows]).any():
                raise KeyError("a sequence is not in the trie")
            at[rows] = to
            yield rows, to


class Shard:
    """The trie of one batch of conversations, and a digest of the path of each node."""

    def __init__(self, batch: pa.RecordBatch):
        lists = batch.column("turns")
        self.ids = batch.column("id").to_numpy()
        self.offsets = lists.offsets.to_numpy().astype(np.int64)
        self.offsets -= self.offsets[0]
        items = lists.flatten()
        coded = items.field("turn").dictionary_encode()
        self.words = items.field("words").to_numpy()
        # Turns are numbered by depth, so that the children of a node have numbers close together.
        codes = coded.indices.to_numpy().astype(np.int64)
        depth = np.arange(len(codes)) - np.repeat(self.offsets[:-1], np.diff(self.offsets))
        by_depth = np.argsort(depth, kind="stable")
        _, seen = np.unique(codes[by_depth], return_index=True)
        order = np.argsort(seen)
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        self.turns = number[codes]
        self.trie = DoubleArray(self.turns, self.offsets)
        digests = coded.dictionary.take(pa.array(order)).to_pylist()
        paths = {0: b""}
        for slot, parent, turn in zip(self.trie.slots.tolist(), self.trie.parents.tolist(), self.trie.turns.tolist(), strict=True):
            paths[slot] = blake2b(paths[parent] + digests[turn], digest_size=16).digest()
        self.slots = np.append(0, self.trie.slots)  # the root comes first
        self.paths = [paths[s] for s in self.slots.tolist()]

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return self.trie.walk(self.turns, self.offsets)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of a shard with its depth, conversations, and the ids of those that end there."""
    for batch in batches:
        shard = Shard(batch)
        size = len(shard.trie.check)
        count, least, depths, number = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64), np.zeros(size, np.int64)
        ends = np.zeros(len(shard.ids), np.int64)
        for depth, (rows, at) in enumerate(shard.walk()):
            np.add.at(count, at, 1)
            np.minimum.at(least, at, shard.ids[rows])
            depths[at] = depth
            ends[rows] = at
        inner = np.zeros(size, bool)
        inner[shard.trie.parents] = True
        number[shard.slots] = np.arange(len(shard.slots))
        ends = number[ends]
        offsets = np.append(0, np.cumsum(np.bincount(ends, minlength=len(shard.slots))))
        parents = [None] + [shard.paths[n] for n in number[shard.trie.parents].tolist()]
        yield pa.RecordBatch.from_pydict(
            {
                "node": pa.array(shard.paths, pa.binary()),
                "parent": pa.array(parents, pa.binary()),
                "depth": depths[shard.slots],
                "n_convs": count[shard.slots],
                "conv_id": least[shard.slots],
                "inner": inner[shard.slots],
                "ends": pa.ListArray.from_arrays(offsets.astype(np.int32), shard.ids[np.argsort(ends, kind="stable")]),
            }
        )


def _subtree_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a shard's conversations add to the leaves and repeated words of each node above them."""
    for batch in batches:
        shard = Shard(batch)
        lengths = np.diff(shard.offsets)
        depth = np.arange(len(shard.turns)) - np.repeat(shard.offsets[:-1], lengths) + 1
        repeated = np.where(depth < np.repeat(batch.column("first_owned").to_numpy(), lengths), shard.words, 0)
        before = np.append(0, np.cumsum(repeated))
        leaf = batch.column("leaf").to_numpy()
        leaves, saved = np.zeros((2, len(shard.trie.check)), np.int64)
        for d, (rows, at) in enumerate(shard.walk()):
            np.add.at(leaves, at, leaf[rows])
            np.add.at(saved, at, before[shard.offsets[rows + 1]] - before[shard.offsets[rows] + max(0, d - 1)])
        yield pa.RecordBatch.from_pydict(
            {"node": pa.array(shard.paths, pa.binary()), "n_leaves": leaves[shard.slots], "saved_tokens": saved[shard.slots]}
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node over its texts, which come one after the other, joined by commas."""
    node, digest = None, None
    for batch in batches:
        done = []
        for next_node, text in zip(batch.column("node").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if next_node != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = next_node, sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def _sharded(sequences: DataFrame) -> DataFrame:
    """Conversations that begin alike side by side; a very common beginning is split by id."""
    start = F.transform(F.slice("turns", 1, SHARD_TURNS), lambda t: F.xxhash64(t["turn"]))
    keyed = sequences.withColumn("start", start)
    return keyed.repartitionByRange("start", "id").sortWithinPartitions("start", "id").drop("start")


def turn_sequences(
    rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """One row per conversation: `id` and its `turns`, each a digest of role and text and a number of words.

    Turns are in the order of `turn_column`, nulls first; equal turns by role, then
    text. Null roles and texts are empty. Rows without an id are left out. Texts are
    sorted on disk if need be; only digests are gathered for each conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_column, "role"), (text_column, "text")))
    given = rows.select(F.col(id_column).cast("long").alias("id"), F.col(turn_column).alias("turn"), role, text).where("id is not null")
    in_order = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    digest = F.unhex(F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    turn = F.struct(F.row_number().over(in_order).alias("place"), digest.alias("turn"), words.alias("words"))
    return given.select("id", turn.alias("turn")).groupBy("id").agg(
        F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["turn"].alias("turn"), t["words"].alias("words"))).alias("turns")
    )


def prefix_tree(sequences: DataFrame) -> DataFrame:
    """The nodes of the tree of `sequences` (`id`, `turns`), as `turn_sequences` makes them, one row per id.

    A node stands for the first `depth` turns of all conversations that begin with
    them; the root has none. Returns for each node `conv_id` (the smallest of its
    conversations), `depth`, `parent_conv_id` (null for the root), `n_convs`,
    `n_children`, `n_leaves` (childless nodes at or below it), `saved_tokens` (words
    at or below it that need not be read again, as another conversation has them in
    the same place) and `ends_sha256` (a digest of the ids, in order and joined by
    commas, of the conversations that end there). Conversations without turns belong
    to the root alone. Without any conversation there is no node.
    """
    given = sequences.select("id", F.coalesce("turns", F.array().cast("array<struct<turn: binary, words: long>>")).alias("turns")).checkpoint()
    parts = _sharded(given).mapInArrow(
        _nodes, "node binary, parent binary, depth long, n_convs long, conv_id long, inner boolean, ends array<long>"
    ).checkpoint()
    nodes = parts.groupBy("node").agg(
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.bool_or("inner").alias("inner"),
    ).checkpoint()
    owners = nodes.groupBy(F.col("conv_id").alias("id")).agg(
        F.min("depth").alias("first_owned"), F.max((~F.col("inner")).cast("long")).alias("leaf")
    )
    past_the_end = F.size("turns").cast("long") + 1
    known = given.join(owners, "id", "left").select(
        "id", "turns", F.coalesce("first_owned", past_the_end).alias("first_owned"), F.coalesce("leaf", F.lit(0).cast("long")).alias("leaf")
    )
    sums = _sharded(known.checkpoint()).mapInArrow(_subtree_sums, "node binary, n_leaves long, saved_tokens long")
    ended = (
        parts.select("node", F.explode("ends").alias("id"))
        .groupBy("node", F.floor(F.col("id") / ID_RANGE).alias("range"))
        .agg(F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("text"))
        .repartition("node")
        .sortWithinPartitions("node", "range")
        .select("node", "text")
        .mapInArrow(_digests, "node binary, ends_sha256 string")
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    below = (
        sums.unionByName(children, allowMissingColumns=True)
        .unionByName(ended, allowMissingColumns=True)
        .groupBy("node")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"))
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(below, "node").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def conversation_tree(rows: DataFrame, **columns) -> DataFrame:
    """`prefix_tree` of conversations given as one row per turn; `columns` are those of `turn_sequences`."""
    return prefix_tree(turn_sequences(rows, **columns))
