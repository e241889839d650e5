"""Score documents for toxicity with a classifier trained on what many weak voters agree on.

Voters are lists of words that labelled toxic documents use far more often
than others, a short list of insults, and patterns such as shouting.  None is
reliable alone.  A generative model estimates, by expectation maximisation,
how often each voter speaks in toxic and in clean documents, and how far
voters repeat each other beyond that.  Its posterior labels train a linear
classifier on words and votes, which then scores every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.labelled import labelled_sample
from shopflow.llm.words import PUNCTUATION, Alphabet, Words, find_words, mix, slices, text_numbers

BUCKETS = 1 << 20
BEGINNING = 4  # bytes of a longer word that count as a feature of their own, to catch inflected forms
LEXICONS = 8
PER_CLASS = 6000
#: Common English insults.
INSULTS = ("idiot moron stupid dumb loser scum trash garbage pathetic worthless disgusting clown fool ugly"
           " filthy vermin imbecile jerk hate kill").split()
_WORDS = Alphabet.build(PUNCTUATION, fold_case=True)
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LOUD = np.arange(256) == 0x21


def _rates(words: Words, which: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Share of bytes of a kind in each text."""
    sums = np.concatenate(([0], np.cumsum(which[words.data])))
    return (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(1, np.diff(ends))


def _extract(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text numbers and buckets of all words and word beginnings, and the patterns each text shows."""
    words = find_words(texts, _WORDS)
    size = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts], dtype=np.int64)
    ends = np.concatenate(([0], np.cumsum(size)))
    patterns = np.stack([_rates(words, _UPPER, ends) > 0.3, _rates(words, _LOUD, ends) > 0.02], axis=1)
    text = text_numbers(words)
    longer = words.ends - words.starts > BEGINNING
    begin = np.zeros(int(longer.sum()), dtype=np.uint64)
    for k in range(BEGINNING):
        begin = (begin << np.uint64(8)) | _FOLD[words.data[words.starts[longer] + k]]
    bucket = np.concatenate((words.hashes, mix(begin, 21))) % np.uint64(BUCKETS)
    return np.concatenate((text, text[longer])), bucket.astype(np.int64), patterns


def _distinct(text: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(text * BUCKETS + bucket)
    return both // BUCKETS, both % BUCKETS


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            text, bucket, patterns = _extract(part.column("text"))
            text, bucket = _distinct(text, bucket)
            cuts = np.searchsorted(text, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "label": part.column("label").cast(pa.int32()),
                "words": pa.array([bucket[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                "patterns": pa.array(patterns.tolist(), pa.list_(pa.bool_()))})


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior chance of being toxic for every row of ``votes`` (which voters spoke).

    ``start`` is a first guess.  Each voter has a rate of speaking in toxic and
    in clean rows.  Voters whose votes go together within a class beyond chance
    share their weight.
    """
    belief = start.astype(float)
    for _ in range(rounds):
        sides = []
        for weight in (belief, 1 - belief):
            total = weight.sum() + 2
            rate = (weight @ votes + 1) / total
            off = (votes - rate) * np.sqrt(weight)[:, None]
            cov = off.T @ off / total
            deviation = np.sqrt(np.maximum(np.diag(cov), 1e-9))
            sides.append((rate, total, np.clip(cov / np.outer(deviation, deviation), 0, 1)))
        (toxic, n1, joint1), (clean, n0, joint0) = sides
        together = (n1 * joint1 + n0 * joint0) / (n1 + n0)
        np.fill_diagonal(together, 1)
        share = 1 / together.sum(axis=1)
        spoke, silent = np.log(toxic / clean), np.log((1 - toxic) / (1 - clean))
        odds = np.log(n1 / n0) + votes @ (share * spoke) + (1 - votes) @ (share * silent)
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - belief).max(initial=0) < 1e-4:
            break
        belief = new
    return belief


@dataclass
class ToxicityModel:
    """Weights of word buckets and of patterns."""

    weights: np.ndarray
    patterns: np.ndarray
    base: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text, bucket, patterns = _extract(texts)
        telling = self.weights[bucket] != 0
        text, bucket = _distinct(text[telling], bucket[telling])
        odds = np.bincount(text, weights=self.weights[bucket], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(odds + patterns @ self.patterns + self.base, -30, 30)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each label; the caller decides which rows of ``labels`` to show."""
    sample = labelled_sample(documents, labels, id_column, text_column, label_column, per_class)
    rows = sorted(sample.mapInArrow(_examples, f"id {sample.schema['id'].dataType.simpleString()}, label int, words binary,"
                                    " patterns array<boolean>").collect(), key=lambda r: r.id)
    weights = np.zeros(BUCKETS, dtype=np.float32)
    label = np.array([r.label for r in rows], dtype=float)
    if not 0 < label.sum() < len(label):
        return ToxicityModel(weights, np.zeros(2), 3.0 if len(label) and label[0] else -3.0)
    words = [np.frombuffer(r.words, np.int32) for r in rows]
    # Copies of one document would make its rare words look telling: keep one of those with equal smallest hashes.
    smallest = [tuple(np.sort(mix(w.astype(np.uint64), 22))[:2].tolist()) for w in words]
    single = sorted({(key, r.label): i for i, (key, r) in enumerate(zip(smallest, rows))}.values())
    rows, words, label = [rows[i] for i in single], [words[i] for i in single], label[single]
    text, bucket = np.repeat(np.arange(len(rows)), [len(w) for w in words]), np.concatenate(words).astype(np.int64)

    # Words that toxic documents use more often, surely enough, become the voters' word lists.
    toxic, total = np.bincount(bucket, weights=label[text], minlength=BUCKETS), np.bincount(bucket, minlength=BUCKETS)
    a, b = toxic + 0.5, total - toxic + 0.5
    odds = np.log(a / (label.sum() + 1)) - np.log(b / (len(label) - label.sum() + 1))
    surely = odds - 1.3 * np.sqrt(1 / a + 1 / b)
    telling = np.flatnonzero((surely > 1) & (toxic > 1))
    lexicon = np.full(BUCKETS, -1)
    lexicon[telling[np.argsort(-surely[telling], kind="stable")]] = np.arange(len(telling)) % LEXICONS
    insults = (find_words(pa.array(INSULTS), _WORDS).hashes % np.uint64(BUCKETS)).astype(np.int64)
    votes = np.zeros((len(rows), LEXICONS + 4))
    votes[text[lexicon[bucket] >= 0], lexicon[bucket][lexicon[bucket] >= 0]] = 1
    votes[text[np.isin(bucket, insults)], LEXICONS] = 1
    patterns = np.array([r.patterns for r in rows], dtype=float)
    votes[:, LEXICONS + 1:LEXICONS + 3] = patterns
    votes[:, LEXICONS + 3] = label  # the given label is one more voter
    belief = label_model(votes, label)

    # Logistic regression on the posterior labels over telling words and patterns.
    column = np.full(BUCKETS, -1)
    used = np.unique(np.concatenate((telling, insults)))
    column[used] = np.arange(len(used))
    keep = column[bucket] >= 0
    row, col = text[keep], column[bucket[keep]]
    theta, base, slope = np.zeros(len(used)), 0.0, np.zeros(2)
    pace, memory = 0.5, [np.full(len(used), 1e-8), 1e-8, np.full(2, 1e-8)]
    balance = np.where(belief > 0.5, 0.5 / max(belief.mean(), 1e-3), 0.5 / max(1 - belief.mean(), 1e-3)) / len(rows)
    for _ in range(400):
        z = np.bincount(row, weights=theta[col], minlength=len(rows)) + patterns @ slope + base
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - belief) * balance
        steps = [np.bincount(col, weights=error[row], minlength=len(used)) + 1e-5 * theta, error.sum(),
                 error @ patterns + 1e-3 * slope]
        memory = [m + s * s for m, s in zip(memory, steps)]
        theta, base, slope = (x - pace * s / np.sqrt(m) for x, s, m in zip((theta, base, slope), steps, memory))
    weights[used] = theta
    return ToxicityModel(weights, slope, float(base))


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"id": part.column("id"),
                                                  "score": pa.array(model.value.score(part.column("text")), pa.float64())})
    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``score`` (0 clean to 1 toxic) for every row; null and empty texts get the score of no words."""
    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(_score(shared), f"id {kind}, score double").withColumnRenamed("id", id_column)


def _clean_rows(model, column: str, most: float):
    def clean_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield part.filter(pa.array(model.value.score(part.column(column)) < most))
    return clean_rows


def drop_toxic(documents: DataFrame, model: ToxicityModel, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows, with all their columns, that score below ``threshold``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.mapInArrow(_clean_rows(shared, text_column, threshold), documents.schema)
