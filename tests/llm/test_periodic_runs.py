"""Periodic runs against comparing every word with those before it."""

import random

import pyarrow as pa
import pytest
from corpora import odd_documents, words

from shopflow.llm.periodic_runs import _find, find_periodic_runs


def serial_runs(tokens, least, times):
    found, n = {}, len(tokens)
    for q in range(1, n // times + 1):
        i = 0
        while i + q < n:
            if tokens[i] != tokens[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and tokens[i] == tokens[i + q]:
                i += 1
            if i + q - start >= max(least, times * q):
                found.setdefault((start, i + q - start), q)
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(tokens, found):
    gone = {i for s, n, q in found for i in range(s + q, s + n)}
    return " ".join(t for i, t in enumerate(tokens) if i not in gone)


def repetitive_text(rng):
    """Made-up text of few words, with repeats of repeats and single changed words."""
    tokens = [rng.choice("abcde") for _ in range(rng.randrange(1, 40))]
    for _ in range(rng.randrange(4)):
        a = rng.randrange(len(tokens))
        b = rng.randrange(a, len(tokens)) + 1
        tokens[a:b] = tokens[a:b] * rng.randrange(2, 7)
        if rng.random() < 0.5:
            tokens[rng.randrange(len(tokens))] = "x"
        tokens = tokens[:700]
    return " ".join(tokens)


@pytest.mark.parametrize("least,times", [(24, 3), (2, 2), (10, 2), (5, 4)])
def test_runs_equal_brute_force(least, times):
    rng = random.Random(least)
    texts = [repetitive_text(rng) for _ in range(150)] + ["", None, " \t", "a", "a " * 23, "a " * 24, "b " + "a " * 500]
    (out,) = _find(least, times)([pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})])
    for text, row in zip(texts, out.to_pylist()):
        tokens = words(text, fold=False)
        expected = serial_runs(tokens, least, times)
        assert [tuple(r.values()) for r in row["runs"]] == expected, text
        assert row["collapsed_text"] == collapsed(tokens, expected)


def test_odd_documents(spark):
    docs = odd_documents(spark)
    rows = find_periodic_runs(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert [(r.start, r.length, r.period) for r in by_id[11].runs] == [(0, 60_000, 4000)]
    assert by_id[11].collapsed_text.split() == [f"v{i}" for i in range(4000)]
    assert by_id[4].runs == [] and by_id[4].collapsed_text == "" and by_id[4].n_words == 0
    assert find_periodic_runs(docs.limit(0)).count() == 0
