"""Token files: exact round trips, and counts and places against the plain sequence."""

import os
import zlib

import numpy as np
import pytest
from corpora import odd_documents
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopflow.llm import jobs
from shopflow.llm.token_files import WaveletMatrix, count_token, find_token, read_token_files, write_token_files
from shopflow.session import new_run_dir


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 70_000)), max_size=300), st.integers(0, 80_000))
def test_wavelet_matrix_answers_like_the_sequence(ids, other):
    plain = np.array(ids, dtype=np.uint32)
    matrix = WaveletMatrix.build(plain)
    assert np.array_equal(matrix.tokens(), plain)
    assert np.array_equal(matrix.access(np.arange(len(ids))), plain)
    for token in {*ids[:5], other}:
        assert matrix.places(token).tolist() == np.flatnonzero(plain == token).tolist()
        ends = np.arange(len(ids) + 1)
        assert matrix.count(token, ends).tolist() == [int((plain[:e] == token).sum()) for e in ends]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_give_back_all_documents_in_order(spark, tokenizer):
    docs = odd_documents(spark).repartition(5)
    shards = write_token_files(docs, new_run_dir(spark, "token-test"), tokenizer, shard_tokens=2000).cache()
    found = sorted(read_token_files(shards).collect(), key=lambda r: r.start)
    expected = sorted((r for r in docs.collect() if r.doc_id is not None), key=lambda r: r.doc_id)
    plain, start = Tokenizer.from_file(tokenizer), 0
    assert len(found) == len(expected) and shards.count() > 1
    where, counts = [], {}
    for row, doc in zip(found, expected):
        ids = [*plain.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
        where += [(doc.doc_id, k) for k, i in enumerate(ids) if i == ids[0]] if doc.doc_id == 1 else [
            (doc.doc_id, k) for k, i in enumerate(ids) if i == 86]
    assert sorted(map(tuple, find_token(shards, 86).collect())) == sorted(where)
    for i, _ in where:
        counts[i] = counts.get(i, 0) + 1
    assert dict(map(tuple, count_token(shards, 86).groupBy("doc_id").sum("n").collect())) == counts
    none = write_token_files(docs.limit(0), new_run_dir(spark, "token-test"), tokenizer)
    assert read_token_files(none).count() == 0


def test_token_index_job(spark, sf001, tokenizer):
    found = {r.doc_id: r for r in jobs.token_index(spark, sf001).collect()}
    docs = sorted(jobs.read(spark, sf001, "documents").select("doc_id", "text").collect())
    plain, start = Tokenizer.from_file(tokenizer), 0
    assert len(found) == len(docs)
    for doc in docs:
        ids = np.array([*plain.encode(doc.text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert tuple(found[doc.doc_id]) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
