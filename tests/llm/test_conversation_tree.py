import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from lodgeflow.llm.conversation_tree import SEQUENCES, DoubleArray, conversation_tree, prefix_tree, turn_sequences

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def slow(sequences: dict[int, list[tuple[str, str]]]):
    """The rows of the tree, from a plain dictionary of beginnings."""
    members = defaultdict(list)
    for i, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(ids) - 1) * words
    return sorted(
        (min(ids), len(p), min(members[p[:-1]]) if p else -1, len(ids), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, sorted(i for i in ids if len(sequences[i]) == len(p)))).encode()).hexdigest())
        for p, ids in members.items()
    )


def result(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.select(*COLUMNS).collect())


def test_double_array_holds_every_sequence():
    rng = np.random.default_rng(3)
    lists = [rng.integers(0, 50, n) for n in rng.integers(0, 9, 3000)]
    offsets = np.append(0, np.cumsum([len(x) for x in lists]))
    turns = np.concatenate(lists).astype(np.int64)
    trie = DoubleArray(turns, offsets)
    assert len(trie.slots) == len({tuple(x[:d]) for x in lists for d in range(1, len(x) + 1)}) == len(set(trie.slots.tolist()))
    ends = np.zeros(len(lists), int)
    for rows, at in trie.walk(turns, offsets):
        ends[rows] = at
    nodes = defaultdict(set)
    for x, end in zip(lists, ends.tolist(), strict=True):
        nodes[end].add(tuple(x))
    assert all(len(x) == 1 for x in nodes.values())
    with pytest.raises(KeyError):
        list(trie.walk(np.array([49, 49, 49, 49, 49, 49, 49, 49, 49]), np.array([0, 9])))


def test_odd_conversations(spark):
    # Made-up turns: one beginning in very many conversations, copies, conversations that end inside others.
    sequences = {i: [("user", "hello  there"), ("assistant", f"answer {i % 7}"), ("user", "x " * (i % 3))][: 1 + i % 3] for i in range(5000, 5400)}
    sequences |= {9: [("", "")], 10: [("", ""), ("", "")], 11: [("a", "bc")], 12: [("ab", "c")], 13: [("user", "hello  there")], 14: [("é", "日本 語 ")] * 300}
    rows = [(i, n, role or None, text or None) for i, turns in sequences.items() for n, (role, text) in enumerate(turns)]
    rows += [(20, None, "user", "first"), (20, 0, "user", "b"), (20, 0, "user", "a"), (None, 0, "user", "nobody")]
    sequences[20] = [("user", "first"), ("user", "a"), ("user", "b")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    assert result(conversation_tree(df)) == slow(sequences)
    assert conversation_tree(df.limit(0)).count() == 0
    renamed = df.withColumnsRenamed({"conv_id": "node", "text": "id"})
    assert result(conversation_tree(renamed, id_column="node", text_column="id")) == slow(sequences)


def test_conversations_without_turns(spark):
    some = turn_sequences(spark.createDataFrame([(3, 0, "user", "hi")], "conv_id long, turn int, role string, text string"))
    empty = spark.createDataFrame([(1, None), (2, [])], SEQUENCES)
    assert result(prefix_tree(some.unionByName(empty))) == slow({1: [], 2: [], 3: [("user", "hi")]})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_conversations(spark, data_dir, folder):
    df = spark.read.parquet(f"{data_dir}/{folder}/conversations.parquet")
    order = lambda r: (r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or "")
    sequences = defaultdict(list)
    for r in sorted(df.collect(), key=order):
        sequences[r["conv_id"]].append((r["role"] or "", r["text"] or ""))
    assert result(conversation_tree(df)) == slow(sequences)
