"""Credentials in texts, by fixed patterns and by formats learnt from examples.

What the patterns find serves as labelled examples. For each kind, a prefix tree
of its examples is folded into a small probabilistic automaton: states are merged
as long as their statistics could come from one and the same state. A token that
no pattern catches is a credential if such an automaton makes it far likelier than
the one learnt from ordinary tokens does.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: (kind, pattern, group that is the credential, its least length), in order of kinds.
PATTERNS = [
    (
        "assign",
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
KINDS = [kind for kind, *_ in PATTERNS]
ORDINARY = "ordinary"
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]+(?:\.[A-Za-z0-9+/_=-]+)*")
LEAST_TOKEN = 16
#: Characters that a format treats alike; every other character is a class of its own.
CLASSES = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ"]
CLASS_OF = {c: members[0] for members in CLASSES for c in members}
WITHIN = {members[0]: -math.log(len(members)) for members in CLASSES}
#: Characters that tokens are made of.
ALPHABET = 67
SPANS = T.ArrayType(
    T.StructType(
        [T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("kind", T.StringType()), T.StructField("score", T.DoubleType())]
    )
)


def pattern_spans(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, credential) of all pattern matches, by start, then kind."""
    found = []
    for kind, pattern, group, least in PATTERNS:
        found += [(*m.span(), kind, m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def other_tokens(text: str, known: list[tuple[int, int, str, str]]) -> list[tuple[int, int]]:
    """Spans of all tokens of `LEAST_TOKEN` characters or more that touch no known span."""
    tokens, at = [], 0
    last = 0  # where the known spans that start before the token end
    for m in TOKEN.finditer(text):
        start, end = m.span()
        if end - start < LEAST_TOKEN:
            continue
        while at < len(known) and known[at][0] < end:
            last = max(last, known[at][1])
            at += 1
        if last <= start:
            tokens.append((start, end))
    return tokens


class Format:
    """A probabilistic automaton over classes of characters, inferred from examples.

    `unsure` is the chance to tell two samples of one state apart by mistake.
    """

    def __init__(self, examples: list[str], unsure: float = 0.01):
        self.count, self.ends, self.next = [0], [0], [{}]
        self.seen: list[dict[str, int]] = [{}]
        for example in sorted(examples):
            state = 0
            self.count[0] += 1
            for c in example:
                c = CLASS_OF.get(c, c)
                if c not in self.next[state]:
                    self.next[state][c] = len(self.count)
                    self.count.append(0)
                    self.ends.append(0)
                    self.next.append({})
                    self.seen.append({})
                self.seen[state][c] = self.seen[state].get(c, 0) + 1
                state = self.next[state][c]
                self.count[state] += 1
            self.ends[state] += 1
        self.width = math.sqrt(0.5 * math.log(2 / unsure))
        self._merge_states()

    def _merge_states(self) -> None:
        """Fold each state of the tree, upper ones first, into the first kept state it agrees with."""
        kept = [0]
        waiting = deque((0, c) for c in sorted(self.next[0]))
        while waiting:
            parent, c = waiting.popleft()
            state = self.next[parent][c]
            same = next((k for k in kept if self._agree(k, state)), None)
            if same is None:
                kept.append(state)
                waiting.extend((state, c) for c in sorted(self.next[state]))
                continue
            self.next[parent][c] = same
            before = {k: set(self.next[k]) for k in kept}
            self._fold(same, state)
            waiting.extend((k, c) for k in kept for c in sorted(set(self.next[k]) - before[k]))
        number = {state: i for i, state in enumerate(kept)}
        self.count, self.ends, self.seen = ([x[k] for k in kept] for x in (self.count, self.ends, self.seen))
        self.next = [{c: number[to] for c, to in self.next[k].items()} for k in kept]

    def _agree(self, a: int, b: int) -> bool:
        """Whether two states, and all states that follow alike, differ no more than by chance."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.count[a], self.count[b]
            bound = self.width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for c in {*self.seen[a], *self.seen[b]}:
                if abs(self.seen[a].get(c, 0) / n - self.seen[b].get(c, 0) / m) > bound:
                    return False
            pairs += [(self.next[a][c], to) for c, to in self.next[b].items() if c in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the statistics of a state, and of the tree below it, to another one."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.count[a] += self.count[b]
            self.ends[a] += self.ends[b]
            for c, n in self.seen[b].items():
                self.seen[a][c] = self.seen[a].get(c, 0) + n
                if c in self.next[a]:
                    pairs.append((self.next[a][c], self.next[b][c]))
                else:
                    self.next[a][c] = self.next[b][c]

    def log_likelihood(self, token: str) -> float:
        """The logarithm of the token's probability.

        What a state has not seen counts as one observation spread over all
        characters; after it, characters are equally likely.
        """
        state, total = 0, 0.0
        for i, char in enumerate(token):
            c = CLASS_OF.get(char, char)
            n = self.seen[state].get(c)
            if n is None:
                return total - math.log(self.count[state] + 1) - (len(token) - i) * math.log(ALPHABET)
            total += math.log(n / (self.count[state] + 1)) + WITHIN.get(c, 0)
            state = self.next[state][c]
        return total + math.log((self.ends[state] + 1 / ALPHABET) / (self.count[state] + 1))


def labelled_tokens(texts: DataFrame) -> DataFrame:
    """(`kind`, `token`) of everything that the patterns find in `text`, and of all ordinary tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column("text").to_pylist():
                known = pattern_spans(text or "")
                found.update((kind, token) for *_, kind, token in known)
                found.update((ORDINARY, text[a:b]) for a, b in other_tokens(text or "", known))
            pairs = sorted(found)
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.string()) for k in (0, 1)], names=["kind", "token"])

    return texts.mapInArrow(run, "kind string, token string")


def learn_formats(examples: DataFrame, most_examples: int = 2000, least_examples: int = 20, longest: int = 256) -> dict[str, Format]:
    """A format for each kind of `examples` (`kind`, `token`).

    Each is learnt from at most `most_examples` different tokens of up to `longest`
    characters, chosen by their hash. Kinds with fewer than `least_examples` have none.
    """
    by_hash = Window.partitionBy("kind").orderBy("hash", "token")
    rows = (
        examples.where(F.col("kind").isNotNull() & F.length("token").between(1, longest))
        .distinct()
        .withColumn("hash", F.xxhash64("token"))
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= most_examples)
        .select("kind", "token")
        .collect()  # at most `most_examples` short tokens a kind
    )
    by_kind: dict[str, list[str]] = {}
    for kind, token in rows:
        by_kind.setdefault(kind, []).append(token)
    return {kind: Format(tokens) for kind, tokens in by_kind.items() if len(tokens) >= least_examples}


def format_scores(token: str, formats: dict[str, Format]) -> tuple[float, str]:
    """By how much the likeliest kind of credential beats an ordinary token, as a logarithm, and that kind."""
    plain = formats[ORDINARY].log_likelihood(token) if ORDINARY in formats else -len(token) * math.log(ALPHABET)
    return max(((f.log_likelihood(token) - plain, kind) for kind, f in formats.items() if kind != ORDINARY), default=(-math.inf, ""))


def find_credentials(
    docs: DataFrame, formats: dict[str, Format], id_column: str = "doc_id", text_column: str = "text", least_score: float = 12.0
) -> DataFrame:
    """The credentials in each whole text: (`id`, `known`, `likely`).

    `known` are the pattern matches, and `likely` all other tokens of 16 or more
    characters whose format beats that of ordinary tokens by `least_score` (natural
    logarithm of the ratio of likelihoods). Both are lists of `start`, `end` (code
    points, end exclusive), `kind` and `score` (null for patterns), by start, then kind.
    Null and empty texts hold none. Repeated rows stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(formats)  # a few small automata

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("score", pa.float64())]))
        for batch in batches:
            all_known, all_likely = [], []
            for text in batch.column("text").to_pylist():
                known = pattern_spans(text or "")
                all_known.append([{"start": a, "end": b, "kind": kind, "score": None} for a, b, kind, _ in known])
                scored = ((a, b, *format_scores(text[a:b], sent.value)) for a, b in other_tokens(text or "", known))
                all_likely.append([{"start": a, "end": b, "kind": kind, "score": score} for a, b, score, kind in scored if score >= least_score])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(all_known, span), pa.array(all_likely, span)], names=["id", "known", "likely"])

    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("known", SPANS), T.StructField("likely", SPANS)])
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(run, schema)
