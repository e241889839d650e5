"""Classifiers by held-out accuracy, personal data against plain patterns, neighbours against brute force."""

import random
import re

import numpy as np
import pytest
from corpora import odd_documents
from pyspark.sql import functions as F

from shopflow.llm import jobs, language, neighbours, personal_data, quality, toxicity


@pytest.mark.parametrize("job,label,least", [(jobs.quality_scores, "quality", 0.98), (jobs.toxicity_scores, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    root = f"{data_root}/sf0.1"
    judged = job(spark, root).join(jobs.read(spark, root, "labels"), "doc_id").where("held_out")
    assert judged.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] >= least


def test_held_out_languages(spark, data_root):
    root = f"{data_root}/sf0.01"
    judged = jobs.document_languages(spark, root).join(jobs.read(spark, root, "documents"), "doc_id").where("held_out")
    assert judged.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] >= 0.98


def test_models_score_odd_rows_and_empty_training_data(spark):
    docs = odd_documents(spark)
    for training in (docs, docs.limit(0)):
        for fit, score in ((quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)):
            scores = score(docs, fit(docs, training, label_column="label")).collect()
            assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
        found = language.predict_languages(docs, language.fit_languages(training)).collect()
        assert {r.lang_pred for r in found if r.doc_id in (4, 5, 6)} == {"und"} and all(0 <= r.score <= 1 for r in found)


def plain_spans(text):
    """The exact rules, written as plain patterns."""
    def digits(s):
        return re.sub("[^0-9]", "", s)

    def luhn(s):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(s))) % 10 == 0
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0]))


def test_exact_rules_equal_plain_patterns():
    rng = random.Random(1)
    parts = ["1", "23", "+", "(", ")", " ", ".", "-", "@", "a", "0", "255", "b.c", "%", "é", "4111111111111111", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert personal_data.base_spans(text) == plain_spans(text), text
    assert personal_data.base_spans("1" * 300_000 + "a" * 300_000 + "@") == []  # no time lost on long runs


def test_personal_data_is_found_and_hidden(spark):
    # Addresses, numbers and tokens are made up for the test.
    texts = ["mail a.b@example.com now", 'the token = "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c" ends', None, "", "call +1 (017) 555-7713."] * 3
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    hidden = [r.text for r in personal_data.redact_personal_data(docs).orderBy("doc_id").collect()]
    assert hidden[:5] == ["mail <EMAIL> now", 'the token = "<SECRET>" ends', None, "", "call <PHONE>."]
    odd = odd_documents(spark)
    assert personal_data.find_personal_data(odd).count() == odd.count()
    assert personal_data.find_personal_data(odd.limit(0)).count() == 0


def test_numbers_beside_other_numbers_are_candidates_of_their_own():
    # Numbers and addresses are made up for the test.
    for text, expected in [("tel 555-123-4567 10.0.0.1", ["555-123-4567"]), ("10.0.0.1 555-123-4567", ["555-123-4567"]),
                           ("tel 555-123-4567 (555) 987-6543 555.111.2222.", ["555-123-4567", "(555) 987-6543", "555.111.2222"]),
                           ("tel 030 1234567 030 7654321", ["030 1234567", "030 7654321"]),
                           ("account 12 3456 7890 1234 5678", ["12 3456 7890 1234 5678"])]:
        found = personal_data.candidates(text, personal_data.base_spans(text))
        assert [text[a:b] for a, _, b, _ in found] == expected


@pytest.mark.parametrize("n", [2, 5, 12, 21, 30])
def test_small_tables_give_all_neighbours_due(spark, n):
    rng = np.random.default_rng(n)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(n, 16)))], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.lit(True)).groupBy("query_id").agg(F.countDistinct("vec_id").alias("n")).collect()
    assert [r.n for r in found] == [min(20, n - 1)] * n


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 16)).astype(np.float32))]
    vectors += [(2000 + i, [1.0] * 16) for i in range(50)] + [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [1.0]), (None, [1.0] * 16)]
    df = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    known = [(i, np.array(v, float)) for i, v in vectors if i is not None and i < 3000]
    ids, matrix = np.array([i for i, _ in known]), np.stack([v for _, v in known])
    hits = 0
    for query, found in got.items():
        scores = (matrix * matrix[ids == query][0]).sum(axis=1)
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:20]
        hits += len({i for i, _ in found} & set(ids[order].tolist()))
        assert len(found) == 20
    assert set(got) == {i for i in ids.tolist() if i % 20 == 0} and hits >= 0.9 * 20 * len(got)
    assert [i for i, _ in got[2000]][:3] != [] and neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_personal_data_job_counts_each_kind(spark, tmp_path):
    # Addresses and numbers below are made up for this test.
    text = "a@b.org c@d.org 10.0.0.1, 4111 1111 1111 1111, +49 30 123456789 and +49 30 987654321 or +49 30 555555555"
    joined = "10.0.0.1 4111 1111 1111 1111"  # one run of digits from the address on, so no card number
    spark.createDataFrame([(1, text), (2, None), (3, joined)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in jobs.personal_data_spans(spark, str(tmp_path)).collect()}
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(rows.items())] == [(2, 1, 1, 3), (0, 0, 0, 0), (0, 1, 0, 0)]
    email = text.index("c@d")
    assert f"email:{email}:{email + 7}" in rows[1].spans
