"""Repeated passages and near duplicates against plain-Python versions, on odd rows and cut into many pieces."""

import pytest
from corpora import odd_documents, serial_groups, serial_repeats

from shopflow.llm import near_duplicates, repeated_text
from shopflow.llm.components import connected_components


@pytest.mark.parametrize("piece", [400, 6_000_000])
def test_repeated_passages(spark, monkeypatch, piece):
    monkeypatch.setattr(repeated_text, "PIECE_BYTES", piece * 50 if piece == 400 else piece)
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 100_000)
    docs = odd_documents(spark)
    got = repeated_text.remove_repeated_text(docs).collect()
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    expected = [(i, *e) for (i, _), e in zip(rows, serial_repeats(rows, 13))]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("size,percent,block", [(3, 85, 2_000_000), (5, 80, 2_000_000), (3, 85, 60)])
def test_near_duplicates(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    docs = odd_documents(spark)
    got = near_duplicates.near_duplicates(docs, size=size, percent=percent).collect()
    expected = serial_groups([(r.doc_id, r.text) for r in docs.collect()], size, percent)
    assert len(got) == docs.count()
    for r in got:
        assert r.component_id == expected.get(r.doc_id)
        assert r.kept == (r.doc_id is None or r.doc_id == r.component_id)


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert ids.count(14) == 1 and -3 in ids and not {1, 2, 3} & set(ids)


def test_empty_tables(spark):
    docs = odd_documents(spark).limit(0)
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert repeated_text.remove_repeated_text(docs).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(6, 40)}
