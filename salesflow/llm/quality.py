"""Document quality from a byte-level convolutional network written in numpy.

A text is cut into overlapping chunks that cover it whole.  In each chunk, learned filters slide over the bytes, and
each filter keeps its largest response (max pooling).  A small dense layer turns these into the chunk's score; the mean
and the extremes of the chunk scores give the document's one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import textbytes
from salesflow.llm.samples import bounded_sample
from salesflow.sources.tables import read_table

#: Chunks overlap, so that every window of WIDTH bytes lies whole in one of them.
CHUNK, STEP = 256, 240
WIDTH, FILTERS, HIDDEN = 5, 24, 16


def _byte_features() -> np.ndarray:
    """What a filter sees of a byte: its kind (letter case, digit, blank, mark, not ASCII) and five of its bits."""
    codes = np.arange(256)
    kinds = [(codes >= 65) & (codes <= 90), (codes >= 97) & (codes <= 122), (codes >= 48) & (codes <= 57),
             np.isin(codes, [9, 10, 13, 32]), codes >= 128]
    kinds.append(~np.any(kinds, axis=0))
    bits = [(codes >> k & 1) - 0.5 for k in range(5)]
    return np.stack([*kinds, *bits], 1).astype(np.float32)


FEATURES = _byte_features()


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks of all texts, filled up with zero bytes, and the text of each; an empty text has one chunk."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-(sizes - (CHUNK - STEP)) // STEP))
    owner = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * STEP
    padded = np.concatenate((data, np.zeros(CHUNK, np.uint8)))
    rows = np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[offsets[owner] + start]
    left = sizes[owner] - start
    short = np.flatnonzero(left < CHUNK)
    rows[short] *= np.arange(CHUNK) < left[short, None]
    return rows, owner


class ChunkNet:
    """The network for one chunk; its weights are plain arrays."""

    def __init__(self, seed: int):
        random = np.random.default_rng(seed)
        inputs = WIDTH * FEATURES.shape[1]

        def weights(rows: int, columns: int) -> np.ndarray:
            return (random.standard_normal((rows, columns)) * (2 / rows) ** 0.5).astype(np.float32)

        self.weights = [weights(inputs, FILTERS), np.zeros(FILTERS, np.float32), weights(FILTERS, HIDDEN),
                        np.zeros(HIDDEN, np.float32), weights(HIDDEN, 1), np.zeros(1, np.float32)]

    @staticmethod
    def windows(rows: np.ndarray) -> np.ndarray:
        """What each filter position sees: (chunks, positions, features of WIDTH bytes)."""
        seen = FEATURES[rows]
        return np.concatenate([seen[:, k:seen.shape[1] - WIDTH + 1 + k] for k in range(WIDTH)], axis=2)

    def largest(self, rows: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """The largest answer of each filter, summed up from its answers to each byte at each of its places."""
        length = rows.shape[1] - WIDTH + 1
        answers = np.take(tables[0], rows[:, :length], axis=0)
        for k in range(1, WIDTH):
            answers += np.take(tables[k], rows[:, k:k + length], axis=0)
        while answers.shape[1] > 1:
            half = -(-answers.shape[1] // 2)
            answers = np.maximum(answers[:, :half], answers[:, -half:])
        return answers[:, 0]

    def combine(self, largest: np.ndarray) -> tuple[np.ndarray, ...]:
        """From the largest answer of each filter to the pooled and hidden values and the log odds."""
        _, bias, dense, dense_bias, last, last_bias = self.weights
        pooled = np.maximum(largest + bias, 0)
        hidden = np.maximum(pooled @ dense + dense_bias, 0)
        return pooled, hidden, (hidden @ last + last_bias)[:, 0]

    def scores(self, rows: np.ndarray, at_once: int = 16) -> np.ndarray:
        """Log odds of each chunk."""
        tables = np.stack([FEATURES @ part for part in np.split(self.weights[0], WIDTH)])
        return np.concatenate([self.combine(self.largest(rows[i:i + at_once], tables))[-1]
                               for i in range(0, len(rows), at_once)])

    def gradients(self, rows: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        _, _, dense, _, last, _ = self.weights
        windows = self.windows(rows)
        answers = (windows.reshape(-1, windows.shape[2]) @ self.weights[0]).reshape(len(rows), -1, FILTERS)
        best = answers.argmax(1)
        pooled, hidden, logit = self.combine(np.take_along_axis(answers, best[:, None], 1)[:, 0])
        error = ((1 / (1 + np.exp(-logit)) - labels) * weight / len(rows)).astype(np.float32)[:, None]
        to_hidden = error @ last.T * (hidden > 0)
        to_pooled = to_hidden @ dense.T * (pooled > 0)
        seen = np.take_along_axis(windows, best[:, :, None], 1)
        return [np.einsum("nfi,nf->if", seen, to_pooled), to_pooled.sum(0), pooled.T @ to_hidden, to_hidden.sum(0),
                hidden.T @ error, error.sum(0)]

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int, seed: int, rate: float = 0.004) -> None:
        """Adam over mini-batches; both labels weigh the same in total."""
        random, share = np.random.default_rng(seed), min(0.95, max(0.05, float(labels.mean())))
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        step, size = 0, 128
        for epoch in range(epochs):
            order = random.permutation(len(rows))
            for i in range(0, len(rows), size):
                own = order[i:i + size]
                step += 1
                pace = rate * (1 - epoch / epochs) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
                weight = np.where(labels[own] > 0.5, 0.5 / share, 0.5 / (1 - share))
                for w, g, m, v in zip(self.weights, self.gradients(rows[own], labels[own], weight), first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= pace * m / (np.sqrt(v) + 1e-7)


class QualityModel:
    """The chunk network and the logistic step from chunk scores to a document's probability."""

    def __init__(self, seed: int = 1):
        self.net, self.combine = ChunkNet(seed), np.array([0, 1, 0, 0], np.float64)

    def summaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text: 1, and the mean, smallest and largest score of its chunks."""
        rows, owner = chunks(data, offsets)
        score = np.clip(self.net.scores(rows), -8, 8).astype(np.float64)
        first = np.searchsorted(owner, np.arange(len(offsets) - 1))
        mean = np.add.reduceat(score, first) / np.bincount(owner)
        return np.stack([np.ones(len(mean)), mean, np.minimum.reduceat(score, first), np.maximum.reduceat(score, first)], 1)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.summaries(data, offsets) @ self.combine))

    def fit(self, texts: pa.Array, labels: np.ndarray, per_text: int = 12, epochs: int = 6, seed: int = 1) -> QualityModel:
        """Train on chunks (of a longer text, ``per_text`` drawn from all of it), then combine whole texts."""
        data, offsets = textbytes.buffers(texts)
        rows, owner = chunks(data, offsets)
        draw = np.random.default_rng(seed).random(len(rows))
        order = np.lexsort((draw, owner))
        rank = np.arange(len(rows)) - np.searchsorted(owner, owner)
        taken = order[rank < per_text]
        self.net.fit(rows[taken], labels[owner[taken]].astype(np.float32), epochs, seed)
        seen = self.summaries(data, offsets)
        for _ in range(30):  # Newton steps with a small ridge
            p = 1 / (1 + np.exp(-seen @ self.combine))
            slope = seen.T @ (p - labels) + 0.1 * self.combine
            self.combine -= np.linalg.solve((seen * (p * (1 - p))[:, None]).T @ seen + 0.1 * np.eye(4), slope)
        return self


def fit_quality(labelled: DataFrame, sample: int = 4000, longest: int = 100_000) -> QualityModel | None:
    """Train on about ``sample`` rows of ``labelled`` (doc_id, text, quality), of texts up to ``longest`` characters.

    Rows without text or label are left out.  None if fewer than two labels are left.
    """
    rows = bounded_sample(labelled.where("quality IS NOT NULL AND doc_id IS NOT NULL")
                          .where(F.length("text") <= longest).select("doc_id", "text", "quality"), "doc_id", sample)
    table = rows.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    labels = table.column("quality").to_numpy()
    if len(np.unique(labels)) < 2:
        return None
    return QualityModel().fit(table.column("text").combine_chunks(), labels)


def score_quality(documents: DataFrame, model: QualityModel | None, column: str = "score") -> DataFrame:
    """Add the probability that a document is good, from its whole text, as ``column`` (replaced if there is one).

    A null text counts as empty; an empty text gets what the model gives to no bytes.  Without a model (there were
    no labels to learn from) every score is 0.5.
    """
    columns = [c for c in documents.columns if c != column]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in textbytes.slices(batches, "text"):
            score = model.predict(*textbytes.buffers(part.column("text"))) if model else np.full(part.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([*map(part.column, columns), pa.array(score)], [*columns, column])

    documents = documents.select(*columns)
    return documents.mapInArrow(work, documents.withColumn(column, F.lit(0.0)).schema)


def held_out(parts: int, part: int) -> Column:
    """Whether the checksum of a row's doc_id leaves it out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents, learned from two thirds of the labels; the last third is held out."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    model = fit_quality(documents.where(~held_out(3, 1)).join(labels, "doc_id"))
    return score_quality(documents, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
