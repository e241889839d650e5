"""Tell a text's language by how well each language's byte statistics compress it.

Prediction by partial matching: a language has a tree of byte contexts of up to
three bytes with counts of what followed.  A byte that the longest context has
seen costs its share there; otherwise an escape is paid and the next shorter
context decides, down to all bytes being equal.  With frozen statistics, the
cost of a byte depends only on its context, so all costs are worked out once
and a text's exact code length is a sum of lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.labelled import labelled_sample
from shopflow.llm.words import slices, utf8_buffer

PER_LANGUAGE = 1600
GRAMS = 60_000  # most frequent byte sequences kept per language
TABLE_BYTES = 48_000_000

#: Case is folded in ASCII; everything there but letters counts as a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 32
_FOLD[65:91] = _FOLD[97:123] = np.arange(97, 123)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte of all texts, the byte itself, and the three bytes before it as a number; texts' offsets."""
    data, at = utf8_buffer(texts)
    data = _FOLD[data].astype(np.uint32)
    before = np.zeros(len(data), dtype=np.uint32)
    for back in (3, 2, 1):
        past = np.full(len(data), 32, dtype=np.uint32)
        past[back:] = data[:-back] if back < len(data) else data[:0]
        for k in range(back):  # a text starts after spaces, not after another text
            starts = at[:-1] + k
            starts = starts[starts < at[1:]]
            past[starts] = 32
        before = (before << np.uint32(8)) | past
    return data, before, at


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            languages = np.array(part.column("label").to_pylist(), dtype=object)
            for language in sorted(set(languages)):
                texts = part.column("text").filter(pa.array(languages == language))
                data, before, _ = _grams(texts)
                gram, n = np.unique((before.astype(np.int64) << 8) | data, return_counts=True)
                yield pa.RecordBatch.from_pydict({"language": pa.array([language] * len(gram), pa.string()),
                                                  "gram": gram, "n": n})


@dataclass
class LanguageModel:
    """Costs in nats by context and byte, one column per language."""

    languages: list[str]
    last_two: np.ndarray  # context of the last two bytes
    last_three: np.ndarray  # context of that one with the byte before
    costs: np.ndarray

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Nats that each language needs for each text."""
        data, before, at = _grams(texts)
        node = self.last_three[self.last_two[before & 0xFFFF], before >> np.uint32(16)]
        cost = self.costs[node.astype(np.int64) * 256 + data]
        out = np.zeros((len(texts), len(self.languages)))
        some = np.flatnonzero(np.diff(at))
        if len(some):
            out[some] = np.add.reduceat(cost, at[some], axis=0, dtype=np.float64)
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        letters = [bool(t) and any(map(str.isalpha, t)) for t in texts.to_pylist()]
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        lengths = self.code_lengths(texts)
        best = lengths.argmin(axis=1)
        share = 1 / np.exp(lengths.min(axis=1, keepdims=True) - lengths).sum(axis=1)
        return ([self.languages[b] if ok else "und" for b, ok in zip(best.tolist(), letters)],
                np.where(letters, share, 0.0))


def build_model(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Work out all costs from each language's counts of four-byte sequences."""
    languages = sorted(counts)
    nodes = TABLE_BYTES // (4 * 256 * max(1, len(languages)))
    grams = {name: (g.astype(np.int64), n.astype(float)) for name, (g, n) in counts.items()}

    def frequent(width: int, most: int) -> np.ndarray:
        """The contexts of ``width`` bytes seen most in any language."""
        if not grams:
            return np.empty(0, np.int64)
        context = np.concatenate([(g >> 8) & (256 ** width - 1) for g, _ in grams.values()])
        kept, inverse = np.unique(context, return_inverse=True)
        seen = np.bincount(inverse, weights=np.concatenate([n / n.sum() for _, n in grams.values()]))
        return np.sort(kept[np.argsort(-seen, kind="stable")[:most]])

    two = frequent(2, max(1, nodes // 4))
    three = frequent(3, max(1, nodes // 2))
    three = three[np.isin(three & 0xFFFF, two)]
    # Contexts by number: one without bytes, 256 of one byte, then those of two and of three.
    last_two = 1 + (np.arange(65536) & 0xFF)
    last_two[two] = 257 + np.arange(len(two))
    rows = np.arange(257 + len(two), dtype=np.int32)
    last_three = np.repeat(rows[:, None], 256, axis=1)
    last_three[last_two[three & 0xFFFF], three >> 16] = 257 + len(two) + np.arange(len(three))
    total = 257 + len(two) + len(three)
    costs = np.empty((total * 256, len(languages)), dtype=np.float32)
    for column, name in enumerate(languages):
        gram, n = grams[name]
        follow = np.zeros((total, 256))
        byte = gram & 0xFF
        context = gram >> 8
        np.add.at(follow, (np.zeros(len(gram), np.int64), byte), n)
        np.add.at(follow, (1 + (context & 0xFF), byte), n)
        for known, width, start in ((two, 2, 257), (three, 3, 257 + len(two))):
            own = context & (256 ** width - 1)
            at = np.minimum(np.searchsorted(known, own), max(0, len(known) - 1))
            hit = known[at] == own if len(known) else np.zeros(len(own), bool)
            np.add.at(follow, (start + at[hit], byte[hit]), n[hit])
        shorter = np.concatenate(([-1], np.zeros(256, np.int64), 1 + (two & 0xFF), last_two[three & 0xFFFF])).astype(np.int64)
        chance = np.empty_like(follow)
        for lo, hi in ((0, 1), (1, 257), (257, 257 + len(two)), (257 + len(two), total)):
            below = np.full((1, 256), 1 / 256) if not lo else chance[shorter[lo:hi]]
            seen = follow[lo:hi]
            kinds, all_seen = (seen > 0).sum(axis=1, keepdims=True), seen.sum(axis=1, keepdims=True)
            escape = np.where(kinds > 0, kinds / np.maximum(1, all_seen + kinds), 1.0)
            unseen = np.where(seen > 0, 0, below)
            rest = np.maximum(unseen.sum(axis=1, keepdims=True), 1e-12)
            chance[lo:hi] = np.where(seen > 0, seen / np.maximum(1, all_seen + kinds), escape * unseen / rest)
        costs[:, column] = -np.log(np.maximum(chance, 1e-9)).ravel()
    return LanguageModel(languages, last_two, last_three, costs)


def fit_languages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  language_column: str = "lang", per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` whole texts of each language that the given documents name."""
    sample = labelled_sample(documents, documents, id_column, text_column, language_column, per_language)
    counts = sample.select("text", "label").mapInArrow(_count, "language string, gram long, n long")
    counts = counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    languages = [r.language for r in counts.select("language").distinct().collect()]
    found = {}
    for language in languages:
        rows = counts.where(F.col("language") == language).orderBy(F.desc("n"), "gram").limit(GRAMS).toPandas()
        found[language] = rows.gram.to_numpy(), rows.n.to_numpy()
    return build_model(found)


def _predict(model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                language, score = model.value.predict(part.column("text"))
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), "lang_pred": pa.array(language, pa.string()),
                                                  "score": pa.array(score, pa.float64())})
    return predict


def predict_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``id_column``, ``lang_pred`` and ``score`` (the language's share of the posterior) for every row.

    Texts that are null or have no letter are ``und`` with score 0.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(_predict(shared), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
