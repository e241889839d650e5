"""Benchmark passages, packing and archives: brute force, laws and exact round trips on odd rows."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from corpora import odd_documents, words
from tokenizers import Tokenizer

import corpus_pipeline
from shopflow.llm import decontamination, packing, warc
from shopflow.session import new_run_dir

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@pytest.mark.parametrize("block", [60, 16_000_000])
def test_benchmark_passages(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    docs = odd_documents(spark)
    items = [("a", " ".join(f"w{i}" for i in range(5, 18))), ("b", "Two, words!"), ("c", None), ("d", "!!"), (None, "one"), ("a", "w1 w2"), ("b", "two words")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        w = words(text, WORD)
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[k:k + size]), set()).add(item)
    expected = []
    for r in docs.collect():
        w, hit, found = words(r.text, WORD), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])] - {None}
        expected.append((r.doc_id, len(w), sorted(hit), sorted(found)))
    got = [(r.doc_id, r.n_words, [k for s in r.spans for k in range(s.start, s.end)], list(r["items"]))
           for r in decontamination.find_benchmark_passages(docs, benchmark).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    left = decontamination.drop_contaminated(docs, benchmark)
    assert {1, 2, 3, 10} & {r.doc_id for r in left.collect()} == set() and left.where("doc_id = 7").count() == 1


@pytest.mark.parametrize("block", [12, 16_000_000])
def test_short_benchmark_items_are_cut_out(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    texts = ["We say: Two, WORDS! often", "two one words", "é two words two words ñ", "two", None, "", "nothing here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", "two words"), ("b", "one"), ("c", None)], "item_id string, text string")
    left = decontamination.drop_contaminated(docs, benchmark)
    assert [r.text for r in left.orderBy("doc_id").collect()] == ["We say: ! often", "", "é  ñ", "two", None, "", "nothing here"]
    assert decontamination.find_benchmark_passages(left, benchmark).where("size(spans) > 0").count() == 0


def test_packing_places_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = odd_documents(spark)
    rows = packing.pack_documents(docs, path, capacity=512, with_ids=True).collect()
    sequences = {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert (len(ids), zlib.crc32(r.ids)) == (r.length, r.ids_crc32)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 512
    assert len(sequences) <= -(-sum(r.length for r in rows) // 512) + 1
    tokenizer = Tokenizer.from_file(path)
    for r in docs.where("doc_id is not null and doc_id != 14").collect():
        own = b"".join(x.ids for x in sorted((x for x in rows if x.doc_id == r.doc_id), key=lambda x: x.piece))
        assert np.frombuffer(own, "<u4").tolist() == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_pipeline_ends_with_token_ids(spark):
    rows = corpus_pipeline.pack(spark, odd_documents(spark), "").collect()
    assert rows and all((len(r.ids), zlib.crc32(r.ids)) == (4 * r.length, r.ids_crc32) for r in rows)


def test_plans_hold_every_piece_and_are_never_worse_than_best_fit():
    for seed in range(60):
        rng = random.Random(seed)
        capacity = rng.choice([10, 50, 100])
        counts = Counter(rng.randint(1, rng.choice([capacity, capacity // 3])) for _ in range(rng.choice([1, 9, 80])))
        plan, simple = packing.plan_sequences(counts, capacity), packing.best_fit(counts, capacity)
        for one in (plan, simple):
            held = Counter()
            for filling, n in one:
                assert 0 < sum(filling) <= capacity
                held.update({k: n * m for k, m in Counter(filling).items()})
            assert held == counts
        assert sum(n for _, n in plan) <= sum(n for _, n in simple)
    # Best fit needs four sequences here, three are enough.
    assert sum(n for _, n in packing.plan_sequences({6: 1, 5: 1, 4: 3, 3: 1, 2: 2}, 10)) == 3


def test_archives_give_back_every_payload(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 1000)
    rows = [(1, "http://a/", "y" * 3000), (2, None, "y" * 3000), (3, "u", None), (4, "a b\r\nc", "\r\n\r\nWARC/1.1\r\né"), (5, "u", "z"), (6, "u", "z"),
            (None, "u", "y" * 3000), (7, "u", "q" * 100_001)]
    pages = spark.createDataFrame([(*r, 9, "x") for r in rows], "page_id long, url string, html string, size int, kind string")
    chunks = warc.read_archives(warc.write_archives(pages, new_run_dir(spark, "archive"))).collect()
    for page, _, html in rows:
        own = sorted((c for c in chunks if c.page_id == page), key=lambda c: c.chunk)
        body, last = (html or "").encode(), own[-1]
        assert last["last"] and (last.payload_bytes, last.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (last.record_type, last.refers_to) == (("revisit", 2) if page == 1 else ("response", None))
        assert b"".join(c.data for c in own) == (b"" if page == 1 else body) and max(len(c.data) for c in own) <= 1000
    assert warc.read_archives(warc.write_archives(pages.limit(0), new_run_dir(spark, "archive"))).count() == 0
