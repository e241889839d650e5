"""Small made-up corpora for the tests, and plain-Python versions of what the operators compute."""

import collections
import re

COLUMNS = "doc_id long, text string, lang string, id string, piece int, key long, n int, score double, label int, component long"


def odd_documents(spark):
    """Nulls, empty and long texts, copies, near copies, repeated rows and columns with clashing names."""
    base = " ".join(f"w{i}" for i in range(60))
    near = base.replace("w30 ", "x30 ")
    texts = [(1, base), (2, base), (3, near), (4, None), (5, ""), (6, "   \n"), (7, "two words"), (8, "Two WORDS"), (9, "one"),
             (10, "start " + base + " end"), (11, " ".join(f"v{i % 4000}" for i in range(60_000))), (12, "é" * 5000 + " ñ"),
             (13, base[:100] + "\t" + base[:100]), (None, base), (None, None), (14, "a\x1cb c\x00d"), (14, "a\x1cb c\x00d"), (-3, near)]
    return spark.createDataFrame([(i, t, "en", "x", 1, 2, 3, 0.5, 1, 4) for i, t in texts], COLUMNS)


def words(text, pattern=r"[^\x20\x09-\x0D]+", fold=True):
    text = text or ""
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text) if fold else text)


def serial_repeats(rows, size):
    """Kept words of each document, judging every window against all documents with a smaller id."""
    first = {}
    split = [(float("inf") if i is None else i, words(t, fold=False)) for i, t in rows]
    for i, w in split:
        for k in range(len(w) - size + 1):
            first[tuple(w[k:k + size])] = min(i, first.get(tuple(w[k:k + size]), i))
    out = []
    for i, w in split:
        gone = set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k:k + size])] < i:
                gone.update(range(k, k + size))
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def serial_groups(rows, size, percent):
    """Smallest id reachable over links, comparing all pairs of shingle sets."""
    sets, parent = collections.defaultdict(list), {}
    for i, t in rows:
        w = words(t)
        if i is not None:
            parent[i] = i
            if w:
                sets[i].append({tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or {tuple(w)})

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and any(100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b]):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {i: find(i) for i in parent}
