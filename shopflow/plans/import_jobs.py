"""Import jobs: dry-run checks, rejects, catalog merge, the full import and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import catalog as cat
from shopflow.operators import imports as imp
from shopflow.operators.validation import feed_validate as validate_feed
from shopflow.plans.common import append_rows, output_dir, store, tables
from shopflow.sources.feed_files import read_whole_files


def _running_feed(jobs: DataFrame, feed: DataFrame) -> DataFrame:
    todo = imp.running_jobs(jobs).select(F.col("id").alias("import_job_id"))
    return feed.join(todo, "import_job_id", "left_semi")


def feed_validate(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields and failure reasons of every feed record (no writes)."""
    (feed,) = tables(spark, root, "feed_rows")
    return validate_feed(feed)


def _kept_in(spark: SparkSession, out: str):
    return lambda df, name: store(spark, df, out, name)


def import_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rejects an import run stores, merged with stored ones; writes the errors table."""
    feed, products, errors = tables(spark, root, "feed_rows", "products", "import_errors")
    out = output_dir(spark, "import-rejects", out_dir)
    new_rejects = store(spark, imp.screen_feed(feed, products).new_rejects, out, "new_rejects")
    rejects = store(spark, imp.import_rejects(new_rejects, errors), out, "rejects")
    append_rows(spark, imp.reject_records(rejects, new_rejects, imp.max_id(errors)), out, "import_errors")
    return rejects


def product_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Catalog after merging every accepted feed row; writes the products table."""
    products, feed = tables(spark, root, "products", "feed_rows")
    out = output_dir(spark, "product-upsert", out_dir)
    effects = store(spark, imp.feed_effects(imp.screen_feed(feed, products).accepted), out, "feed_effects")
    merged = imp.merge_effects(products, effects, imp.max_id(products))
    return store(spark, merged.untouched.unionByName(merged.changed), out, "products")


def import_change_preview(spark: SparkSession, root: str) -> DataFrame:
    """What importing the waiting feeds would do to each product (no writes)."""
    products, feed = tables(spark, root, "products", "feed_rows")
    return imp.import_change_preview(products, imp.screen_feed(feed, products).accepted)


def import_counters(spark: SparkSession, root: str) -> DataFrame:
    """Per running job: records, rejects and accepted rows."""
    jobs, feed, products, errors = tables(spark, root, "import_jobs", "feed_rows", "products",
                                          "import_errors")
    feed = _running_feed(jobs, feed)
    screened = imp.screen_feed(feed, products)
    return imp.import_counters(jobs, feed, imp.import_rejects(screened.new_rejects, errors))


def feed_import(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run every pending and interrupted import and write all affected tables."""
    jobs, feed = tables(spark, root, "import_jobs", "feed_rows")
    return _import_feed(spark, root, jobs, feed, output_dir(spark, "feed-import", out_dir))


def feed_file_import(spark: SparkSession, root: str, files: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Run every pending and interrupted import from its uploaded file.

    ``files`` names the file of each job (``import_job_id``, ``path``).  A job
    whose file is missing or damaged ends as FAILED and changes nothing else;
    the others run as in ``feed_import``.
    """
    (jobs,) = tables(spark, root, "import_jobs")
    return _import_files(spark, root, jobs, files, output_dir(spark, "feed-file-import", out_dir))


def feed_upload_import(spark: SparkSession, root: str, uploads: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Register uploaded files as jobs and import them at once, one row per file.

    ``uploads``: ``ts``, ``file_reference`` and ``path`` of each file.  Files are
    imported in the order of their upload; a missing or damaged one fails its job
    and changes nothing.  The tables it writes hold these jobs only, and the
    whole catalog.
    """
    out = output_dir(spark, "feed-upload-import", out_dir)
    registered = store(spark, imp.import_job_register(uploads.withColumn(
        "original_filename", F.element_at(F.split("file_reference", "/"), -1))), out, "registered")
    files = registered.select("file_reference", "import_job_id").join(uploads.select("file_reference", "path"), "file_reference")
    summary = _import_files(spark, root, imp.registered_jobs(registered), files, out)
    return registered.select("file_reference", "import_job_id").join(summary, "import_job_id").select(
        "file_reference", "status", "total_rows", "accepted_rows", "rejected_rows")


def _import_files(spark: SparkSession, root: str, jobs: DataFrame, files: DataFrame, out: str) -> DataFrame:
    running = imp.running_jobs(jobs)
    named = running.select(F.col("id").alias("import_job_id")).join(files.select("import_job_id", "path"), "import_job_id", "left")
    records = store(spark, read_whole_files(named), out, "file_records")
    faulty = records.filter(F.col("fault").isNotNull()).select(F.col("import_job_id").alias("id"))
    failed = store(spark, imp.fail_jobs(running.join(faulty, "id", "left_semi")), out, "failed_jobs")
    feed = imp.numbered_records(records.filter(F.col("fault").isNull()).drop("fault"), running)
    others = jobs.join(failed, "id", "left_anti").select(jobs.columns)
    return _import_feed(spark, root, others.unionByName(failed), feed, out, failed)


def _import_feed(spark: SparkSession, root: str, jobs: DataFrame, feed: DataFrame, out: str,
                 failed: DataFrame | None = None) -> DataFrame:
    """Import ``feed`` and store under ``out``: whole ``products`` and
    ``import_jobs`` tables, the new rows of ``import_errors`` and
    ``outbox_events``, the audit records and the per-job summary.  Jobs that
    ``failed`` before the import are reported with the others."""
    products, errors, outbox = tables(spark, root, "products", "import_errors", "outbox_events")
    bases = (imp.max_id(products), imp.max_id(errors), imp.max_id(outbox))
    run = imp.run_import(jobs, feed, products, errors, bases, _kept_in(spark, out))
    audit, summary = run.audit, run.summary
    if failed is not None:
        audit = audit.unionByName(imp.import_audit_log(failed))
        summary = summary.unionByName(failed.select(
            F.col("id").alias("import_job_id"), "status", "total_rows", "accepted_rows", "rejected_rows",
            F.lit(0).cast("bigint").alias("events")))
    store(spark, run.products, out, "products")
    append_rows(spark, run.new_errors, out, "import_errors")
    append_rows(spark, run.new_events, out, "outbox_events")
    store(spark, run.jobs, out, "import_jobs")
    store(spark, audit, out, "import_audit")
    return store(spark, summary, out, "import_summary")


def catalog_after_import_search(spark: SparkSession, root: str, text: str = "lamp",
                                category: str | None = None, page: int = 0,
                                size: int = 12) -> DataFrame:
    """First page of a search on the catalog as the pending imports leave it."""
    jobs, feed, products = tables(spark, root, "import_jobs", "feed_rows", "products")
    screened = imp.screen_feed(_running_feed(jobs, feed), products)
    merged = imp.product_upsert(products, screened.accepted, imp.max_id(products))
    return cat.product_page(cat.product_search(merged, text, category), page, size)


def import_error_list(spark: SparkSession, root: str) -> DataFrame:
    """Every job's stored rejects in row order with their reasons."""
    (errors,) = tables(spark, root, "import_errors")
    return imp.import_error_list(errors)


def import_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Started and finished records of every claimed job."""
    (jobs,) = tables(spark, root, "import_jobs")
    return imp.import_audit_log(jobs)


def import_request_triage(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """run / rerun / skip / poison for every ImportRequested message; poison set aside."""
    outbox, jobs = tables(spark, root, "outbox_events", "import_jobs")
    out = output_dir(spark, "import-triage", out_dir)
    decisions = store(spark, imp.import_request_triage(imp.import_messages(outbox), jobs), out,
                      "decisions")
    store(spark, decisions.filter(F.col("decision") == "poison"), out, "poison")
    return decisions


# Reference SQL (DuckDB dialect) for the audit log of claimed jobs.
IMPORT_AUDIT_LOG_SQL = """
SELECT id AS import_job_id, 'processing_started' AS event, CAST(NULL AS VARCHAR) AS result,
       original_filename, CAST(NULL AS INTEGER) AS total, CAST(NULL AS INTEGER) AS accepted,
       CAST(NULL AS INTEGER) AS rejected, CAST(NULL AS TIMESTAMPTZ) AS at
FROM import_jobs WHERE status IN ('PROCESSING', 'COMPLETED', 'FAILED')
UNION ALL
SELECT id, 'processing_finished', status, original_filename,
       CASE WHEN status = 'COMPLETED' THEN total_rows END,
       CASE WHEN status = 'COMPLETED' THEN accepted_rows END,
       CASE WHEN status = 'COMPLETED' THEN rejected_rows END,
       completed_at
FROM import_jobs WHERE status IN ('COMPLETED', 'FAILED')
"""


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stored rejects per job and reason code."""
    (errors,) = tables(spark, root, "import_errors")
    return imp.reject_reason_summary(errors)


# Reference SQL (DuckDB dialect) for triaging ImportRequested messages.
IMPORT_REQUEST_TRIAGE_SQL = """
WITH m AS (
  SELECT id AS event_id, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) END AS kind
  FROM outbox_events WHERE event_type = 'ImportRequested'),
j AS (
  SELECT event_id,
         CASE WHEN kind = 'OBJECT' AND json_type(payload, '$.importJobId') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(payload, '$.importJobId'),
                   '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
              THEN lower(json_extract_string(payload, '$.importJobId')) END AS import_job_id
  FROM m),
f AS (SELECT import_job_id, min(event_id) AS first_id FROM j WHERE import_job_id IS NOT NULL
      GROUP BY import_job_id)
SELECT j.event_id, j.import_job_id,
       CASE WHEN j.import_job_id IS NULL THEN 'poison'
            WHEN j.event_id <> f.first_id THEN 'skip'
            WHEN s.status = 'PENDING' THEN 'run'
            WHEN s.status = 'PROCESSING' THEN 'rerun'
            ELSE 'skip' END AS decision
FROM j LEFT JOIN f ON f.import_job_id = j.import_job_id
LEFT JOIN import_jobs s ON s.id = j.import_job_id
"""

# Reference SQL (DuckDB dialect) for every job's stored rejects in row order.
IMPORT_ERROR_LIST_SQL = """
WITH e AS (
  SELECT *, CASE WHEN json_valid(error_reason) THEN json_type(error_reason) END AS kind FROM import_errors),
x AS (
  SELECT *, CASE WHEN kind = 'ARRAY'
                 THEN coalesce(list_bool_and(list_transform(json_extract(error_reason, '$[*]'),
                                                            lambda v: json_type(v) = 'VARCHAR')), true)
                 ELSE false END AS strings
  FROM e)
SELECT import_job_id, row_number,
       CAST(row_number() OVER (PARTITION BY import_job_id ORDER BY row_number, id) AS INTEGER) AS position,
       raw_line,
       CASE WHEN strings THEN json_extract_string(error_reason, '$[*]') ELSE [error_reason] END AS reasons
FROM x
"""
