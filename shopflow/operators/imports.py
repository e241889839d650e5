"""Feed import: rejects, catalog upsert, counters, job states and reports.

The import is set-based: every running job's records are validated in one
projection, rejects and accepted rows split by a join against soft-deleted
SKUs, and the catalog merge is one ``groupBy("sku")`` with ``max_by`` /
``min_by`` partial aggregates, so a SKU repeated across a huge feed is
combined map-side before any shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.ids import job_id_for_file, next_id
from shopflow.functions.json import json_string_field, reasons_from_text
from shopflow.functions.labels import second_label
from shopflow.functions.text import is_uuid, jtrim
from shopflow.operators.sequence import position_in_group
from shopflow.operators.validation import codes_where, feed_validate
from shopflow.sources.tables import PRODUCT_COLUMNS

RUNNING = ("PENDING", "PROCESSING")
VALUE_COLUMNS = ["name", "description", "category", "price", "stock", "weight_kg"]


def running_jobs(jobs: DataFrame) -> DataFrame:
    return jobs.filter(F.col("status").isin(*RUNNING))


def deleted_skus(products: DataFrame) -> DataFrame:
    return products.filter(F.col("deleted_at").isNotNull()).select("sku").distinct()


class ScreenedFeed(NamedTuple):
    checked: DataFrame   # every record with reasons (DELETED_SKU included)
    accepted: DataFrame  # records that pass and name no soft-deleted SKU
    new_rejects: DataFrame


def screen_feed(feed_rows: DataFrame, products: DataFrame, materialize=None) -> ScreenedFeed:
    """Validate records and reject valid ones whose SKU is soft-deleted.

    ``materialize(df, name)`` may store the checked records and return them
    read back; whatever is built from them then validates nothing again.
    """
    checked = feed_validate(feed_rows, keep=["ts", "raw_line"])
    gone = deleted_skus(products).select(F.col("sku"), F.lit(True).alias("_deleted"))
    checked = checked.join(gone, "sku", "left").withColumn(
        "reasons",
        F.when((F.size("reasons") == 0) & F.col("_deleted").isNotNull(),
               F.array(F.lit("DELETED_SKU"))).otherwise(F.col("reasons"))).drop("_deleted")
    if materialize:
        checked = materialize(checked, "checked_feed")
    accepted = checked.filter(F.size("reasons") == 0)
    rejects = checked.filter(F.size("reasons") > 0).select(
        "seq", "import_job_id", "row_number", "raw_line", "reasons")
    return ScreenedFeed(checked, accepted, rejects)


def stored_rejects(errors: DataFrame) -> DataFrame:
    """Stored rejects, one per (job, row): the first write (lowest id) wins."""
    first = errors.groupBy("import_job_id", "row_number").agg(
        F.min_by(F.struct("raw_line", "error_reason"), "id").alias("e"))
    return first.select("import_job_id", "row_number", F.col("e.raw_line").alias("raw_line"),
                        reasons_from_text(F.col("e.error_reason")).alias("reasons"))


def import_rejects(new_rejects: DataFrame, errors: DataFrame) -> DataFrame:
    """Stored rejects plus new ones for rows not stored yet (``stored`` flag)."""
    stored = stored_rejects(errors).withColumn("stored", F.lit(True))
    fresh = (new_rejects.select("import_job_id", "row_number", "raw_line", "reasons")
             .join(stored.select("import_job_id", "row_number"), ["import_job_id", "row_number"],
                   "left_anti")
             .withColumn("stored", F.lit(False)))
    return stored.unionByName(fresh)


def reject_records(rejects: DataFrame, new_rejects: DataFrame, id_base: int) -> DataFrame:
    """New rows for the import errors table, ids continuing after ``id_base``."""
    fresh = rejects.filter(~F.col("stored")).join(
        new_rejects.select("import_job_id", "row_number", "seq"), ["import_job_id", "row_number"])
    return fresh.select(next_id(id_base, F.col("seq")).alias("id"), "import_job_id", "row_number",
                        "raw_line", F.to_json("reasons").alias("error_reason"))


def feed_effects(accepted: DataFrame) -> DataFrame:
    """What accepted rows do to the catalog, one row per SKU.

    Holds the number of rows, the ``seq`` and time of the first and last row,
    and the last row's values.  Effects of separate sets of rows can be put
    together by ``combine_effects`` in any order.
    """
    return accepted.groupBy("sku").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by(F.struct("seq", "ts"), "seq").alias("first"),
        F.max_by(F.struct("seq", "ts", *VALUE_COLUMNS), "seq").alias("last"))


def combine_effects(effects: DataFrame) -> DataFrame:
    """One row per SKU from the effects of several sets of accepted rows."""
    return effects.groupBy("sku").agg(
        F.sum("n_rows").alias("n_rows"), F.min_by("first", "first.seq").alias("first"),
        F.max_by("last", "last.seq").alias("last"))


class CatalogMerge(NamedTuple):
    untouched: DataFrame  # products that no accepted row names
    changed: DataFrame    # updated and new products


def merge_effects(products: DataFrame, effects: DataFrame, id_base: int) -> CatalogMerge:
    """Merge the effects of accepted rows into the catalog by SKU.

    The last row (by ``seq``) supplies the values; every row advances the
    version (existing: ``version + n``, new: ``n - 1``).  New products get id
    ``id_base + 1 + seq`` of their first row, so ids rise with first arrival.

    The catalog is split rather than full-outer-joined: untouched products
    pass through an anti join, touched ones are merged by an inner join, and
    new SKUs come from the feed side alone.  With a feed much smaller than
    the catalog every join can broadcast, so the catalog is never shuffled,
    and a later filter (such as a search) reaches the untouched scan.
    """
    values = [F.col("last." + c).alias(c) for c in VALUE_COLUMNS]
    untouched = products.join(effects.select("sku"), "sku", "left_anti").select(PRODUCT_COLUMNS)
    updated = products.drop(*VALUE_COLUMNS).join(effects, "sku").select(
        "id", "sku", *values, (F.col("version") + F.col("n_rows")).cast("int").alias("version"),
        "deleted_at", "created_at", F.col("last.ts").alias("updated_at"))
    created = effects.join(products.select("sku"), "sku", "left_anti").select(
        next_id(id_base, F.col("first.seq")).alias("id"), "sku", *values,
        (F.col("n_rows") - 1).cast("int").alias("version"),
        F.lit(None).cast("timestamp").alias("deleted_at"),
        F.col("first.ts").alias("created_at"), F.col("last.ts").alias("updated_at"))
    return CatalogMerge(untouched, updated.select(PRODUCT_COLUMNS).unionByName(created.select(PRODUCT_COLUMNS)))


def product_upsert(products: DataFrame, accepted: DataFrame, id_base: int) -> DataFrame:
    """The whole catalog after merging accepted rows (see ``merge_effects``)."""
    merged = merge_effects(products, feed_effects(accepted), id_base)
    return merged.untouched.unionByName(merged.changed)


def import_change_preview(products: DataFrame, accepted: DataFrame) -> DataFrame:
    """What accepted rows would do to each product: its winning row, and which values that changes.

    ``changed`` is null for a new product.  A missing description equals an empty one.
    """
    last = accepted.groupBy("sku").agg(F.count("*").alias("accepted_rows"), F.max_by(
        F.struct("import_job_id", "row_number", *VALUE_COLUMNS), "seq").alias("new"))
    stored = products.select("sku", F.struct(*VALUE_COLUMNS).alias("old"))
    joined = last.join(stored, "sku", "left")

    def value(side: str, name: str) -> F.Column:
        column = F.col(f"{side}.{name}")
        return F.coalesce(column, F.lit("")) if name == "description" else column
    differs = [(~value("old", c).eqNullSafe(value("new", c)), c) for c in VALUE_COLUMNS]
    is_new = F.col("old").isNull()
    return joined.select(
        "sku", is_new.alias("is_new"), "accepted_rows", "new.import_job_id", "new.row_number",
        F.when(~is_new, codes_where(differs)).alias("changed"), F.col("old.price").alias("old_price"),
        F.col("new.price").alias("new_price"), F.col("old.stock").alias("old_stock"), F.col("new.stock").alias("new_stock"))


def import_counters(jobs: DataFrame, feed_rows: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per running job: records read, rejects stored, accepted as the difference."""
    totals = feed_rows.groupBy("import_job_id").agg(F.count(F.lit(1)).alias("_total"))
    rejected = rejects.groupBy("import_job_id").agg(F.count(F.lit(1)).alias("_rejected"))
    base = running_jobs(jobs).select(F.col("id").alias("import_job_id"))
    joined = base.join(totals, "import_job_id", "left").join(rejected, "import_job_id", "left")
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("int")
    rej = F.coalesce(F.col("_rejected"), F.lit(0)).cast("int")
    return joined.select("import_job_id", total.alias("total_rows"), (total - rej).alias("accepted_rows"),
                         rej.alias("rejected_rows"))


def product_imported_events(accepted: DataFrame, id_base: int) -> DataFrame:
    """One PENDING ProductImported outbox event per accepted row (not per SKU)."""
    return accepted.select(
        next_id(id_base, F.col("seq")).alias("id"),
        F.lit("product").alias("aggregate_type"), F.col("sku").alias("aggregate_id"),
        F.lit("ProductImported").alias("event_type"), F.lit("product-imported").alias("topic"),
        F.to_json(F.struct(F.col("sku"), F.col("import_job_id").alias("importJobId"))).alias("payload"),
        F.lit("PENDING").alias("status"), F.lit(0).alias("retry_count"),
        F.col("ts").alias("created_at"), F.lit(None).cast("timestamp").alias("processed_at"),
        "import_job_id")


def complete_jobs(jobs: DataFrame, counters: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Running jobs become COMPLETED with counters; completed_at is the time of
    the job's last record (its creation time when it has none)."""
    last = feed_rows.groupBy("import_job_id").agg(F.max("ts").alias("_last_ts"))
    done = counters.join(last, "import_job_id", "left").withColumnRenamed("import_job_id", "id")
    joined = jobs.join(done, "id", "left", ).select(
        jobs["*"], done["total_rows"].alias("_t"), done["accepted_rows"].alias("_a"),
        done["rejected_rows"].alias("_r"), F.col("_last_ts"))
    hit = F.col("_t").isNotNull()
    return joined.select(
        "id", "file_reference", "original_filename",
        F.when(hit, F.lit("COMPLETED")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_t")).otherwise(F.col("total_rows")).alias("total_rows"),
        F.when(hit, F.col("_a")).otherwise(F.col("accepted_rows")).alias("accepted_rows"),
        F.when(hit, F.col("_r")).otherwise(F.col("rejected_rows")).alias("rejected_rows"),
        "created_at",
        F.when(hit, F.coalesce(F.col("_last_ts"), F.col("created_at")))
        .otherwise(F.col("completed_at")).alias("completed_at"))


def numbered_records(records: DataFrame, jobs: DataFrame) -> DataFrame:
    """Feed rows from scanned file records: ``seq`` and ``ts`` follow their jobs' creation.

    No file has as many as 2**25 records, since each takes a byte or more of
    an upload of at most 20 MB.
    """
    placed = position_in_group(jobs.select("id", "created_at", "file_reference", F.lit(0).alias("_all")), "_all",
                               ["created_at", "file_reference", "id"], "_place", bucket=3_600_000_000)
    placed = placed.select(F.col("id").alias("import_job_id"), F.col("created_at").alias("ts"), "_place")
    seq = F.col("_place").cast("long") * 2 ** 25 + F.col("row_number")
    return records.join(placed, "import_job_id").withColumn("seq", seq).drop("_place")


def fail_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs whose file cannot be read: FAILED, and over as soon as they were created."""
    return jobs.withColumn("status", F.lit("FAILED")).withColumn("completed_at", F.col("created_at"))


def import_job_transition(jobs: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply claim / complete / fail commands by the job state machine.

    claim: PENDING -> PROCESSING.  complete: PROCESSING -> COMPLETED with its
    counters and completed_at.  fail: PROCESSING -> FAILED with completed_at.
    Anything else is a no-op.  Since each job moves at most twice (a claim,
    then one terminal command), the first claim and the first later terminal
    command are found with partial ``min`` / ``min_by`` aggregates.
    """
    state = jobs.select(F.col("id").alias("import_job_id"), "status")
    claims = (commands.filter(F.col("action") == "claim").groupBy("import_job_id")
              .agg(F.min("seq").alias("claim_seq"), F.min_by("ts", "seq").alias("claim_ts")))
    terminal = (commands.filter(F.col("action").isin("complete", "fail"))
                .join(state, "import_job_id").join(claims, "import_job_id", "left")
                .filter((F.col("status") == "PROCESSING")
                        | ((F.col("status") == "PENDING") & (F.col("seq") > F.col("claim_seq"))))
                .groupBy("import_job_id")
                .agg(F.min_by(F.struct("action", "ts", "total_rows", "accepted_rows", "rejected_rows"),
                              "seq").alias("t")))
    joined = (jobs.join(claims.withColumnRenamed("import_job_id", "id"), "id", "left")
              .join(terminal.withColumnRenamed("import_job_id", "id"), "id", "left"))
    ended = F.col("t").isNotNull()
    completed = ended & (F.col("t.action") == "complete")
    claimed = (F.col("status") == "PENDING") & F.col("claim_seq").isNotNull()
    return joined.select(
        "id", "file_reference", "original_filename",
        F.when(completed, F.lit("COMPLETED")).when(ended, F.lit("FAILED"))
        .when(claimed, F.lit("PROCESSING")).otherwise(F.col("status")).alias("status"),
        *[F.when(completed, F.col("t." + c)).otherwise(F.col(c)).alias(c)
          for c in ("total_rows", "accepted_rows", "rejected_rows")],
        "created_at",
        F.when(ended, F.col("t.ts")).otherwise(F.col("completed_at")).alias("completed_at"))


REJECT_STRUCT = "array<struct<row_number:int,raw_line:string,reasons:array<string>>>"


def import_status_report(requests: DataFrame, jobs: DataFrame, errors: DataFrame,
                         requested: str = "requested_id") -> DataFrame:
    """Status page per requested job id, with its stored rejects in row order.

    The reject list of one job is bounded by the size of one uploaded file
    (the upload limit), so gathering it into one array is safe.
    """
    wanted = requests.select(F.col(requested).alias("requested_id")).withColumn(
        "_norm", F.lower(jtrim(F.col("requested_id"))))
    wanted = wanted.withColumn("_id", F.when(is_uuid(F.col("_norm")), F.col("_norm"))).drop("_norm")
    rejects = (errors.select("import_job_id", "row_number", "raw_line",
                             reasons_from_text(F.col("error_reason")).alias("reasons"))
               .groupBy("import_job_id")
               .agg(F.sort_array(F.collect_list(F.struct("row_number", "raw_line", "reasons")))
                    .alias("rejects")))
    full = (jobs.join(rejects.withColumnRenamed("import_job_id", "id"), "id", "left")
            .withColumn("_id", F.col("id")))
    joined = wanted.join(full, "_id", "left")
    found = F.col("id").isNotNull()
    return joined.select(
        "requested_id", found.alias("found"), "status", "original_filename",
        "total_rows", "accepted_rows", "rejected_rows",
        F.when(found, F.col("status").isin(*RUNNING)).alias("in_progress"),
        F.when(found, second_label(F.col("created_at"))).alias("created_label"),
        F.when(found, second_label(F.col("completed_at"))).alias("completed_label"),
        F.when(found, F.coalesce(F.col("rejects"), F.array().cast(REJECT_STRUCT))).alias("rejects"))


def import_error_list(errors: DataFrame) -> DataFrame:
    """Every job's stored rejects with their 1-based place in row order."""
    placed = position_in_group(errors, "import_job_id", ["row_number", "id"], "position", bucket=4096)
    return placed.select("import_job_id", "row_number", "position", "raw_line",
                         reasons_from_text(F.col("error_reason")).alias("reasons"))


def import_audit_log(jobs: DataFrame) -> DataFrame:
    """A started record per claimed job, a finished record per ended job."""
    completed = F.col("status") == "COMPLETED"
    ended = F.col("status").isin("COMPLETED", "FAILED")
    started = F.struct(
        F.lit("processing_started").alias("event"), F.lit(None).cast("string").alias("result"),
        F.lit(None).cast("int").alias("total"), F.lit(None).cast("int").alias("accepted"),
        F.lit(None).cast("int").alias("rejected"), F.lit(None).cast("timestamp").alias("at"))
    finished = F.struct(
        F.lit("processing_finished").alias("event"), F.col("status").alias("result"),
        F.when(completed, F.col("total_rows")).alias("total"),
        F.when(completed, F.col("accepted_rows")).alias("accepted"),
        F.when(completed, F.col("rejected_rows")).alias("rejected"),
        F.col("completed_at").alias("at"))
    records = F.when(ended, F.array(started, finished)).when(
        F.col("status") == "PROCESSING", F.array(started)).otherwise(F.array().cast(
            "array<struct<event:string,result:string,total:int,accepted:int,rejected:int,at:timestamp>>"))
    return jobs.select(F.col("id").alias("import_job_id"), "original_filename",
                       F.inline(records)).select(
        "import_job_id", "event", "result", "original_filename", "total", "accepted", "rejected", "at")


def import_messages(outbox: DataFrame) -> DataFrame:
    """ImportRequested outbox rows as messages: ``event_id``, ``value``."""
    return outbox.filter(F.col("event_type") == "ImportRequested").select(
        F.col("id").alias("event_id"), F.col("payload").alias("value"))


def import_request_triage(messages: DataFrame, jobs: DataFrame) -> DataFrame:
    """run / rerun / skip / poison per message, the first message per job deciding."""
    raw_id = json_string_field(F.col("value"), "importJobId")
    parsed = messages.select("event_id", F.when(is_uuid(raw_id), F.lower(raw_id)).alias("import_job_id"))
    first = (parsed.filter(F.col("import_job_id").isNotNull()).groupBy("import_job_id")
             .agg(F.min("event_id").alias("_first")))
    state = jobs.select(F.col("id").alias("import_job_id"), F.col("status").alias("_status"))
    joined = parsed.join(first, "import_job_id", "left").join(state, "import_job_id", "left")
    decision = (F.when(F.col("import_job_id").isNull(), F.lit("poison"))
                .when(F.col("event_id") != F.col("_first"), F.lit("skip"))
                .when(F.col("_status") == "PENDING", F.lit("run"))
                .when(F.col("_status") == "PROCESSING", F.lit("rerun"))
                .otherwise(F.lit("skip")))
    return joined.select("event_id", "import_job_id", decision.alias("decision"))


def import_job_register(uploads: DataFrame, outbox_id_base: int = 0) -> DataFrame:
    """A PENDING job and an ImportRequested event per upload, with the job id
    derived from the file reference so a rerun gives the same ids."""
    job_id = job_id_for_file(F.col("file_reference"))
    return uploads.select(
        "file_reference", job_id.alias("import_job_id"),
        F.coalesce(jtrim(F.col("original_filename")), F.lit("")).alias("original_filename"),
        F.lit("PENDING").alias("status"), F.lit(0).alias("total_rows"),
        F.lit(0).alias("accepted_rows"), F.lit(0).alias("rejected_rows"),
        F.col("ts").alias("created_at"),
        F.lit("ImportRequested").alias("event_type"), F.lit("import-job").alias("aggregate_type"),
        F.lit("import-requested").alias("topic"), F.lit("PENDING").alias("event_status"),
        F.lit(0).alias("retry_count"),
        F.to_json(F.struct(job_id.alias("importJobId"))).alias("payload"))


def registered_jobs(registered: DataFrame) -> DataFrame:
    return registered.select(
        F.col("import_job_id").alias("id"), "file_reference", "original_filename", "status",
        "total_rows", "accepted_rows", "rejected_rows", "created_at",
        F.lit(None).cast("timestamp").alias("completed_at"))


def registered_events(registered: DataFrame, id_base: int) -> DataFrame:
    """Outbox rows for registered jobs; ids are unique and follow ``id_base``
    without a global numbering pass."""
    return registered.select(
        (F.lit(id_base) + 1 + F.monotonically_increasing_id()).alias("id"), "aggregate_type", F.col("import_job_id").alias("aggregate_id"),
        "event_type", "topic", "payload", F.col("event_status").alias("status"), "retry_count",
        "created_at", F.lit(None).cast("timestamp").alias("processed_at"))


class ImportRun(NamedTuple):
    summary: DataFrame
    products: DataFrame   # the whole catalog after the run
    jobs: DataFrame       # the whole jobs table after the run
    audit: DataFrame
    rejects: DataFrame
    effects: DataFrame    # what the accepted rows do to the catalog, per SKU
    new_errors: DataFrame
    new_events: DataFrame
    changed_jobs: DataFrame


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest value of ``column`` (0 for an empty table): one scalar to the driver."""
    return df.agg(F.max(column)).first()[0] or 0


def run_import(jobs: DataFrame, feed_rows: DataFrame, products: DataFrame, errors: DataFrame,
               id_bases: tuple[int, int, int], materialize=None) -> ImportRun:
    """Import every PENDING and PROCESSING job from its feed records.

    Returns the per-job summary, the catalog and jobs tables after the run,
    and the rows it adds to the errors, outbox and audit tables.  New ids
    follow ``id_bases`` (largest stored id of products, errors and outbox) by
    the record's ``seq``.  With ``materialize`` (see ``screen_feed``) the feed
    is read and validated once for all of these.
    """
    keep = materialize or (lambda df, name: df)
    product_base, error_base, outbox_base = id_bases
    running = running_jobs(jobs)
    todo = running.select(F.col("id").alias("import_job_id"))
    screened = screen_feed(feed_rows.join(todo, "import_job_id", "left_semi"), products, materialize)
    rejects = keep(import_rejects(screened.new_rejects, errors), "import_rejects")
    counters = keep(import_counters(running, screened.checked, rejects), "import_counters")
    effects = keep(feed_effects(screened.accepted), "feed_effects")
    merged = merge_effects(products, effects, product_base)
    emitted = screened.accepted.groupBy("import_job_id").agg(F.count(F.lit(1)).alias("events"))
    summary = (counters.join(emitted, "import_job_id", "left")
               .select("import_job_id", F.lit("COMPLETED").alias("status"), "total_rows",
                       "accepted_rows", "rejected_rows",
                       F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events")))
    changed_jobs = keep(complete_jobs(running, counters, screened.checked), "changed_jobs")
    return ImportRun(summary=summary, products=merged.untouched.unionByName(merged.changed),
                     jobs=jobs.filter(~F.coalesce(F.col("status").isin(*RUNNING), F.lit(False)))
                     .unionByName(changed_jobs),
                     audit=import_audit_log(changed_jobs), rejects=rejects, effects=effects,
                     new_errors=reject_records(rejects, screened.new_rejects, error_base),
                     new_events=product_imported_events(screened.accepted, outbox_base).drop("import_job_id"),
                     changed_jobs=changed_jobs)


def reject_reason_summary(errors: DataFrame) -> DataFrame:
    """Stored rejects per job and reason code (a row with several reasons
    counts once for each), to show which field rules a feed breaks most."""
    reasons = errors.select("import_job_id", F.explode(reasons_from_text(F.col("error_reason"))).alias("reason"))
    return reasons.groupBy("import_job_id", "reason").agg(F.count(F.lit(1)).alias("rejects"))
