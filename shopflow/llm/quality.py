"""Score documents for quality with a factorisation machine.

Every document is a list of active features: one per word (hashed) and one per
structure statistic (its level).  Besides a weight, each feature has a short
vector, and every pair of active features adds the product of their vectors.
The sum over all pairs is half the square of the summed vectors less the sum
of squares, so scoring takes one pass over the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.labelled import labelled_sample
from shopflow.llm.words import WHITE_SPACE, Alphabet, find_words, slices, text_numbers

BUCKETS = 1 << 14
LEVELS = 14
FACTORS = 6
PER_CLASS = 4000
_WORDS = Alphabet.build(WHITE_SPACE, fold_case=True)


def _bytes(*spans: tuple[int, int]) -> np.ndarray:
    which = np.zeros(256, dtype=bool)
    for a, b in spans:
        which[a:b] = True
    return which


#: Kinds of bytes whose share is a statistic: capitals, digits, sentence marks, other marks, line ends.
_KINDS = (_bytes((65, 91)), _bytes((48, 58)), np.isin(np.arange(256), list(b".,;:?")),
          _bytes((33, 44), (45, 46), (47, 48), (60, 63), (64, 65), (91, 97), (123, 127)), _bytes((10, 11)))
STATISTICS = len(_KINDS) + 4


def _level(share: np.ndarray) -> np.ndarray:
    """Shares from 0 to 1 on a scale that tells small ones apart."""
    return np.minimum(LEVELS - 1, np.log2(1 + 4096 * np.clip(share, 0, None))).astype(np.int64)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text numbers and buckets of all words, and one bucket per statistic of each text."""
    words = find_words(texts, _WORDS)
    text, n = text_numbers(words), np.maximum(1, words.counts)
    size = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts], dtype=np.int64)
    ends = np.concatenate(([0], np.cumsum(size)))
    shares = []
    for kind in _KINDS:
        sums = np.concatenate(([0], np.cumsum(kind[words.data])))
        shares.append((sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(1, size))
    same = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    shares.append(np.bincount(text[1:][same], minlength=len(n)) / n)  # words that repeat the word before
    long = words.ends - words.starts > 25
    shares.append(np.bincount(text[long], minlength=len(n)) / n)
    shares.append(words.counts / 4096 / 64)
    shares.append(size / n / 4096 * 8)
    statistics = np.stack([BUCKETS + k * LEVELS + _level(s) for k, s in enumerate(shares)], axis=1)
    return text, (words.hashes % np.uint64(BUCKETS)).astype(np.int64), statistics


@dataclass
class QualityModel:
    """Per feature a weight and a vector, side by side."""

    table: np.ndarray
    base: float

    def odds(self, text: np.ndarray, bucket: np.ndarray, statistics: np.ndarray) -> np.ndarray:
        n = np.bincount(text, minlength=len(statistics))
        share = 1 / np.maximum(1, n)  # all words together weigh as much as one statistic
        sums = self.table[statistics].sum(axis=1)
        squares = (self.table[statistics][:, :, 1:] ** 2).sum(axis=(1, 2))
        energy = (self.table[:, 1:] ** 2).sum(axis=1)
        for k in range(self.table.shape[1]):
            sums[:, k] += np.bincount(text, weights=self.table[bucket, k], minlength=len(n)) * share
        squares += np.bincount(text, weights=energy[bucket], minlength=len(n)) * share ** 2
        return self.base + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares)

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.odds(*features(texts)), -30, 30)))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            text, bucket, statistics = features(part.column("text"))
            cuts = np.searchsorted(text, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "label": part.column("label").cast(pa.int32()),
                "words": pa.array([bucket[a:b].astype(np.uint16).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                "statistics": pa.array([s.tobytes() for s in statistics], pa.binary())})


def fit_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", per_class: int = PER_CLASS, passes: int = 12) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each label; the caller decides which rows of ``labels`` to show."""
    sample = labelled_sample(documents, labels, id_column, text_column, label_column, per_class)
    rows = sorted(sample.mapInArrow(_examples, f"id {sample.schema['id'].dataType.simpleString()}, label int, words binary,"
                                    " statistics binary").collect(), key=lambda r: r.id)
    random = np.random.default_rng(1)
    table = np.zeros((BUCKETS + STATISTICS * LEVELS, 1 + FACTORS))
    table[:, 1:] = random.normal(0, 0.05, (len(table), FACTORS))
    model = QualityModel(table, 0.0)
    label = np.array([r.label for r in rows], dtype=float)
    if not len(rows):
        return model
    words = [np.frombuffer(r.words, np.uint16).astype(np.int64) for r in rows]
    statistics = np.stack([np.frombuffer(r.statistics, np.int64) for r in rows])
    weight = np.where(label > 0.5, 0.5 / max(label.mean(), 1e-9), 0.5 / max(1 - label.mean(), 1e-9))
    memory, base_memory = np.full(table.shape, 1e-6), 1e-6
    for _ in range(passes):
        order = random.permutation(len(rows))
        for batch in np.array_split(order, -(-len(rows) // 64)):
            own = [words[i] for i in batch]
            text, bucket = np.repeat(np.arange(len(batch)), [len(w) for w in own]), np.concatenate(own)
            stats = statistics[batch]
            error = (1 / (1 + np.exp(-np.clip(model.odds(text, bucket, stats), -30, 30))) - label[batch]) * weight[batch] / len(batch)
            # Every active feature with its value: a statistic 1, a word its share of the text.
            row = np.concatenate((np.repeat(np.arange(len(batch)), STATISTICS), text))
            active = np.concatenate((stats.ravel(), bucket))
            value = np.concatenate((np.ones(stats.size), (1 / np.maximum(1, np.bincount(text, minlength=len(batch))))[text]))
            used, at = np.unique(active, return_inverse=True)
            step = np.empty((len(used), 1 + FACTORS))
            step[:, 0] = np.bincount(at, weights=error[row] * value)
            own_square = np.bincount(at, weights=error[row] * value ** 2)
            for k in range(1, 1 + FACTORS):
                total = np.bincount(row, weights=table[active, k] * value, minlength=len(batch))
                step[:, k] = np.bincount(at, weights=(error * total)[row] * value) - own_square * table[used, k]
            step += 1e-5 * table[used]
            memory[used] += step ** 2
            table[used] -= 0.15 * step / np.sqrt(memory[used])
            base_memory += error.sum() ** 2
            model.base -= 0.15 * error.sum() / np.sqrt(base_memory)
    return QualityModel(table.astype(np.float32), float(model.base))


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"id": part.column("id"),
                                                  "score": pa.array(model.value.score(part.column("text")), pa.float64())})
    return score


def score_quality(documents: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``score`` (0 poor to 1 good) for every row; null and empty texts are scored by their statistics."""
    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(_score(shared), f"id {kind}, score double").withColumnRenamed("id", id_column)
