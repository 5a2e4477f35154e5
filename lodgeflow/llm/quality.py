"""Text quality by the votes of the nearest labelled documents.

Every text becomes a vector of term weights: its words, the shapes of its
characters in threes, and words that repeat at once. A truncated singular value
decomposition of some labelled documents turns these into a short vector of
latent topics. A text's score is the share of good ones among its nearest
labelled neighbours, weighted by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHAPES = 12
SHAPE_TERMS = SHAPES**3
WORD_TERMS = 2048
LAGS = 4
TERMS = SHAPE_TERMS + WORD_TERMS + LAGS
CHUNK_BYTES = 1 << 20


def _shape_table() -> np.ndarray:
    shape = np.full(256, 10, dtype=np.uint16)  # other signs
    shape[:32] = 11
    shape[128:] = 5
    for code, chars in enumerate([b"\n", b" \t\r\x0b\x0c", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789"]):
        shape[list(chars)] = code
    for code, char in ((6, b"."), (7, b","), (8, b"!"), (9, b"|")):
        shape[char[0]] = code
    return shape


SHAPE = _shape_table()
POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, dtype=np.uint64))


def _word_hashes(data: np.ndarray, shape: np.ndarray) -> np.ndarray:
    """A hash of each word; longer runs without blanks count as words of 64 bytes and a rest."""
    inside = shape > 1
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    pieces = -((starts - ends) // len(POWERS))
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, ends = np.repeat(starts, pieces) + number * len(POWERS), np.repeat(ends, pieces)
    lengths = np.minimum(ends - starts, len(POWERS))
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = data[np.repeat(starts, lengths) + place].astype(np.uint64)
    letters += np.uint64(32) * ((letters >= 65) & (letters <= 90))
    return np.add.reduceat(letters * POWERS[place], first)


def term_counts(text: bytes | None) -> np.ndarray:
    """How often each term occurs in the whole text."""
    counts = np.zeros(TERMS)
    whole = np.frombuffer(text or b"", dtype=np.uint8)
    for start in range(0, len(whole), CHUNK_BYTES):
        data = whole[start : start + CHUNK_BYTES]
        shape = SHAPE[data]
        counts[:SHAPE_TERMS] += np.bincount(
            (shape[:-2] * SHAPES + shape[1:-1]) * SHAPES + shape[2:], minlength=SHAPE_TERMS
        )
        words = _word_hashes(data, shape)
        counts[SHAPE_TERMS : SHAPE_TERMS + WORD_TERMS] += np.bincount(
            (words >> np.uint64(40)).astype(np.int64) % WORD_TERMS, minlength=WORD_TERMS
        )
        for lag in range(1, LAGS + 1):
            counts[lag - 1 - LAGS] += np.count_nonzero(words[lag:] == words[:-lag])
    return counts


@dataclass
class NeighbourModel:
    weights: np.ndarray  # inverse document frequency of each term
    topics: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, of length 1
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        found = (np.sqrt(counts) * self.weights).astype(np.float32) @ self.topics
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among the nearest; the share of all labels without any likeness.

        Without any label nothing is known, and every text scores 0.5.
        """
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        likeness = self.embed(counts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(likeness, nearest, 1), 0).astype(float) ** 4
        total = votes.sum(axis=1)
        return np.where(total > 1e-12, (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-12), self.labels.mean())


def fit(counts: np.ndarray, labels: np.ndarray, dimensions: int = 64, neighbours: int = 15) -> NeighbourModel:
    """The model of some labelled documents, by a randomised singular value decomposition."""
    frequency = (counts > 0).sum(axis=0)
    weights = np.where(frequency > 0, np.log((1 + len(counts)) / (1 + frequency)) + 1, 0)
    x = (np.sqrt(counts) * weights).astype(np.float32)
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
    basis = np.random.default_rng(7).standard_normal((x.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(x.T @ (x @ basis))[0]
    _, _, turn = np.linalg.svd(x @ basis, full_matrices=False)
    topics = (basis @ turn.T)[:, :dimensions].astype(np.float32)
    model = NeighbourModel(weights, topics, np.empty(0), labels.astype(float), neighbours)
    model.vectors = model.embed(counts)
    return model


def _counted(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, np.ndarray]]:
    """Term counts of a batch's texts in blocks, with the first row of each."""
    texts = batch.column(column).cast(pa.binary())
    for start in range(0, len(texts), 512):
        yield start, np.array([term_counts(t) for t in texts.slice(start, 512).to_pylist()])


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    most_labelled: int = 6000,
    **settings,
) -> NeighbourModel:
    """Fit the model on at most `most_labelled` labelled documents, chosen by the hash of their id.

    `labels` holds `id_column` and `label_column` (0 or 1); null labels, labels
    without a document and documents without an id are left out. Without any
    labelled document the model gives every text a score of 0.5.
    """
    chosen = (
        labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.max(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most_labelled)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, counts in _counted(batch, "text"):
                terms = [np.flatnonzero(c).astype(np.uint16) for c in counts]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("label").slice(start, len(counts)),
                        pa.array([t.tobytes() for t in terms]),
                        pa.array([c[t].astype(np.float32).tobytes() for c, t in zip(counts, terms, strict=True)]),
                    ],
                    names=["label", "terms", "counts"],
                )

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    rows = (
        texts.join(F.broadcast(chosen), "id")  # at most `most_labelled` ids
        .select("label", "text")
        .mapInArrow(run, "label int, terms binary, counts binary")
        .limit(most_labelled)
        .collect()
    )
    if not rows:
        nothing = np.empty(0)
        return NeighbourModel(np.zeros(TERMS), np.zeros((TERMS, 1), np.float32), nothing, nothing, 0)
    counts = np.zeros((len(rows), TERMS), dtype=np.float32)
    for i, row in enumerate(rows):
        counts[i, np.frombuffer(row["terms"], np.uint16)] = np.frombuffer(row["counts"], np.float32)
    return fit(counts, np.array([r["label"] for r in rows]), **settings)


def quality_scores(docs: DataFrame, model: NeighbourModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(`id`, `score`) of each row: from 0 to 1, higher where label 1 is likelier.

    Whole texts are scored. Null and empty texts have no terms and get the share
    of label 1 among the labelled documents. Repeated rows stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the labelled documents of `train`

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sent.value.score(counts) for _, counts in _counted(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.concatenate([np.empty(0), *scores]))], names=["id", "score"]
            )

    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("score", T.DoubleType())])
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")).mapInArrow(run, schema)


def keep_good(docs: DataFrame, model: NeighbourModel, text_column: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of `docs` whose text scores at least `least`, all columns unchanged."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sent.value.score(counts) for _, counts in _counted(batch, text_column)]
            yield batch.filter(pa.array(np.concatenate([np.empty(0), *scores]) >= least))

    return docs.mapInArrow(run, docs.schema)
