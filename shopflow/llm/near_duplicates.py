"""Find documents whose word shingles largely agree, and group them by what links them.

1. Every document gets a *fast similarity sketch*: its shingles are thrown
   into ``coordinates`` bins round after round; a bin keeps the smallest hash
   of the first round that reaches it.  The first half of the rounds throws at
   random, the second half fills one bin after the other, so every bin is
   filled even for one shingle, and long documents are done after one or two
   rounds.  Two sketches agree in a bin with probability equal to the Jaccard
   similarity of the sets.
2. Bands of coordinates become keys; documents with a common key are
   candidates.  They are joined to the smallest document of the key, not to
   each other, and components of these links form candidate clusters.
3. Within a cluster, full shingle sets are compared, starting from one
   document and going on from whatever is linked; pairs already known to be in
   one group are never compared.  A cluster too large for one task is cut into
   blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.storage import stored
from shopflow.llm.words import WHITE_SPACE, Alphabet, Words, find_words, mix, slices, text_numbers, windows

BANDS = 40
MISS = 1e-5  # chance that a pair just at the threshold shares no key
BLOCK_SHINGLES = 2_000_000
_WORDS = Alphabet.build(WHITE_SPACE, fold_case=True)
_EMPTY = np.uint64(2**64 - 1)


def band_rows(percent: int) -> int:
    """Coordinates per band: as many as keep the chance of missing a link below ``MISS``."""
    return max(1, int(math.log(1 - MISS ** (1 / BANDS)) / math.log(percent / 100))) if percent < 100 else 16


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text: text number and hash, sorted by both.

    A text with fewer words than ``size`` has its whole word sequence as its only shingle.
    """
    hashes, whole = windows(words, size)
    text = text_numbers(words)
    for short in range(1, size):
        at = words.first[:-1][words.counts == short]
        if len(at):
            hashes[at] = windows(words, short)[0][at]
            whole[at] = True
    text, hashes = text[whole].astype(np.uint64), hashes[whole] >> np.uint64(12)
    if len(words.counts) <= 4096:  # text number and hash fit into one sortable value
        both = np.sort((text << np.uint64(52)) | hashes)
        both = both[np.concatenate(([True], both[1:] != both[:-1]))[:len(both)]]
        return (both >> np.uint64(52)).astype(np.int64), both & np.uint64(2**52 - 1)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])))[:len(text)]
    return text[new].astype(np.int64), hashes[new]


def sketches(text: np.ndarray, shingles: np.ndarray, texts: int, coordinates: int) -> np.ndarray:
    """The sketch of every text, one row each; texts without shingles keep empty coordinates."""
    out = np.full(texts * coordinates, _EMPTY)
    done, block = 0, 1
    while done < 2 * coordinates and len(text):
        for turn in range(done, min(done + block, 2 * coordinates)):
            x = mix(shingles, 100 + turn)
            bins = (x % np.uint64(coordinates)).astype(np.int64) if turn < coordinates else turn - coordinates
            np.minimum.at(out, text * coordinates + bins, np.uint64(turn << 52) | (x >> np.uint64(12)))
        done, block = done + block, min(2 * block, 32)
        todo = (out.reshape(texts, coordinates) == _EMPTY).any(axis=1)[text]
        text, shingles = text[todo], shingles[todo]
    return out.reshape(texts, coordinates)


def _sketch(size: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), _WORDS)
                text, shingles = shingle_sets(words, size)
                n = np.bincount(text, minlength=part.num_rows)
                sums = [np.zeros(part.num_rows, np.uint64) for _ in range(2)]
                for seed, total in enumerate(sums):
                    np.add.at(total, text, mix(shingles, 11 + seed))
                bins = sketches(text, shingles, part.num_rows, BANDS * rows).reshape(-1, BANDS, rows)
                keys = np.zeros(bins.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(rows):
                    keys = mix(keys ^ bins[:, :, k], 13)
                keys = keys[n > 0].view(np.int64)
                offsets = np.concatenate(([0], np.cumsum(np.where(n > 0, BANDS, 0)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n, pa.int64()), pa.array(sums[0].view(np.int64)),
                     pa.array(sums[1].view(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))],
                    ["id", "n_shingles", "set_a", "set_b", "keys"])
    return sketch


def link_sets(text: np.ndarray, shingles: np.ndarray, texts: int, percent: int) -> np.ndarray:
    """For every text, a text of its group; texts are grouped if links of at least ``percent`` join them."""
    group = np.arange(texts)
    _, values = np.unique(shingles, return_inverse=True)
    sizes = np.bincount(text, minlength=texts)
    ends = np.cumsum(sizes)
    marked = np.zeros(len(values) + 1, dtype=bool)
    todo = np.argsort(-sizes, kind="stable")
    todo = todo[sizes[todo] > 0]

    def gather(which: np.ndarray) -> np.ndarray:
        keep = np.repeat(ends[which] - np.cumsum(sizes[which]), sizes[which])
        return values[keep + np.arange(len(keep))]

    rest = gather(todo)
    while len(todo):
        root, queue = todo[0], [todo[0]]
        todo, rest = todo[1:], rest[sizes[todo[0]]:]
        while queue and len(todo):
            one = queue.pop()
            own = values[ends[one] - sizes[one]:ends[one]]
            marked[own] = True
            n = sizes[todo]
            common = np.add.reduceat(marked[rest], np.cumsum(n) - n, dtype=np.int64)
            marked[own] = False
            linked = 100 * common >= percent * (n + len(own) - common)
            if linked.any():
                group[todo[linked]] = root
                queue.extend(todo[linked].tolist())
                rest = rest[np.repeat(~linked, n)]
                todo = todo[~linked]
    return group


def _links(size: int, percent: int):
    def links(key: tuple, table: pa.Table) -> pa.Table:
        text, shingles = shingle_sets(find_words(table.column("text"), _WORDS), size)
        ids = table.column("id").to_numpy()
        group = link_sets(text, shingles, len(ids), percent)
        linked = group != np.arange(len(ids))
        return pa.table({"a": pa.array(ids[linked], pa.int64()), "b": pa.array(ids[group[linked]], pa.int64())})
    return links


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``id_column``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept``.
    Words are runs of anything but ASCII white space with A-Z in lower case; a
    shingle is ``size`` words.  Texts that are null or without words have no
    shingles and are linked with nothing.  Rows with the same id count as one
    document.  A row without an id takes no part: it has no component and is kept.
    """
    rows = band_rows(percent)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketched = stored(texts.mapInArrow(
        _sketch(size, rows), "id long, n_shingles long, set_a long, set_b long, keys array<long>"), "sketches")
    usable = sketched.where("id is not null and n_shingles > 0")
    # Equal sets need no comparison: the smallest document stands for all.
    classes = usable.groupBy("set_a", "set_b").agg(F.min("id").alias("first"), F.any_value("keys").alias("keys"))
    keys = classes.select("first", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("first").alias("hub"), F.max("first").alias("last")).where("hub < last")
    candidates = keys.join(shared.select("key", "hub"), "key").where("first != hub")
    clusters = connected_components(candidates.select(F.col("first").alias("a"), F.col("hub").alias("b")), "candidates")
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("id"), "component").distinct())

    members = clusters.join(usable.select("id", "n_shingles"), "id")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    placed = clusters.join(blocks, "component").withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    # With several blocks, a document meets every other block once.
    placed = placed.select("id", "component", F.explode(F.expr(
        "if(blocks = 1, array(struct(0L as x, 0L as y)), transform(filter(sequence(0L, blocks - 1), k -> k != block),"
        " k -> struct(least(k, block) as x, greatest(k, block) as y)))")).alias("pair"))
    met = texts.join(placed, "id").groupBy("component", "pair")
    links = met.applyInArrow(_links(size, percent), "a long, b long")
    equal = usable.select("id", "set_a", "set_b").join(classes.select("set_a", "set_b", "first"), ["set_a", "set_b"])
    equal = equal.select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.unionByName(equal), "links")
    result = sketched.join(groups, "id", "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the one with the smallest id.

    Of rows that repeat an id, one stays.  Rows without an id all stay.
    """
    groups = stored(near_duplicates(documents, id_column, text_column, size, percent).select(
        F.col(id_column).alias("id"), "kept").where("id is not null"), "groups")
    gone = groups.where("not kept").select("id").distinct()
    own = F.col(id_column).cast("long")
    left = documents.join(gone, own == gone.id, "left_anti")
    repeated = groups.where("kept").groupBy("id").count().where("count > 1").select("id")
    if repeated.isEmpty():
        return left
    single = left.join(repeated, own == repeated.id, "left_semi").dropDuplicates([id_column])
    return left.join(repeated, own == repeated.id, "left_anti").unionByName(single)
