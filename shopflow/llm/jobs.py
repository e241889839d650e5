"""Corpus jobs over a folder of tables: ``job(spark, root)`` reads ``<root>/<table>.parquet``.

Each job runs one operator with its production settings over its whole table
and returns one row per document, page, piece or neighbour.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.conversation_repair import repair_conversations
from shopflow.llm.decontamination import find_benchmark_passages
from shopflow.llm.language import fit_languages, predict_languages
from shopflow.llm.near_duplicates import near_duplicates
from shopflow.llm.neighbours import nearest_neighbours
from shopflow.llm.packing import pack_documents
from shopflow.llm.periodic_runs import find_periodic_runs
from shopflow.llm.personal_data import ADDED_KINDS, BASE_KINDS, find_personal_data
from shopflow.llm.quality import fit_quality, score_quality
from shopflow.llm.repeated_text import remove_repeated_text
from shopflow.llm.token_files import read_token_files, write_token_files
from shopflow.llm.toxicity import fit_toxicity, score_toxicity
from shopflow.llm.warc import read_archives, write_archives
from shopflow.session import new_run_dir


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{table}.parquet"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer, by default the one for packing, from the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048 ids."""
    return pack_documents(read(spark, root, "documents"), tokenizer_file())


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier document holds."""
    kept = remove_repeated_text(read(spark, root, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read(spark, root, "documents"), size=3, percent=85)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in which benchmark items."""
    found = find_benchmark_passages(read(spark, root, "documents"), read(spark, root, "benchmark"), window=10)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def fold(modulus: int, column: str = "doc_id"):
    """The fold of a row, from a checksum of its id; a row without an id is in none."""
    return F.crc32(F.col(column).cast("string")) % modulus


def _judged(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned without the fold that is held out for measuring."""
    documents, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = fit_quality(documents, labels.where(fold(3) != 1))
    return _judged(score_quality(documents, model), fold(3) == 1)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned without the fold that is held out for measuring."""
    documents, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = fit_toxicity(documents, labels.where(fold(5) != 0))
    return _judged(score_toxicity(documents, model), fold(5) == 0)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned without the fold that is held out for measuring."""
    documents = read(spark, root, "documents")
    found = predict_languages(documents, fit_languages(documents.where(fold(5) != 0)))
    return found.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and where."""
    found = find_personal_data(read(spark, root, "documents"))
    names = F.array(*[F.lit(k) for k in BASE_KINDS + ADDED_KINDS])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count_of(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [count_of(k).alias(f"n_{name}") for k, name in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and report every record."""
    archives = write_archives(read(spark, root, "pages"), new_run_dir(spark, "warc"))
    return read_archives(archives).where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding, out of all embeddings."""
    return nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """How often each document repeats itself: its number of periodic runs, the one with most periods, and what
    is left when every run is cut to one period."""
    found = find_periodic_runs(documents)
    # The first run with the largest exact ratio of length and period.
    most = F.aggregate("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                         F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "most.*", F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids as searchable files, read them back, and report where each document lies."""
    files = write_token_files(read(spark, root, "documents"), new_run_dir(spark, "tokens"), tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, whose rows come together and in order."""
    one, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([one], pa.int64()), "repaired_sha256": [digest.hexdigest()]})
    for batch in batches:
        for turn in batch.to_pylist():
            if digest is None or turn["conv_id"] != one:
                if digest:
                    yield row()
                one, digest = turn["conv_id"], hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{turn['role']}:{turn['text']}".encode())
    if digest:
        yield row()


def conversation_repair_report(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, the cheapest edits that repair it, and a digest of the result.

    ``turns`` are the rows at hand; a conversation without any has no faults and no edits.
    """
    repair = repair_conversations(turns)
    digests = repair.turns.mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    rows = conversations.select("conv_id").distinct().join(repair.reports, "conv_id", "left").join(digests, "conv_id", "left")
    return rows.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                       F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
