"""Product feed files: upload checks and reading CSV records.

Feed files are RFC 4180 CSV with the header
``name,sku,description,category,price,stock,weight_kg``.  Fields are
positional strings: a missing field is null, an empty one is ``''``, extra
fields are ignored and nothing is trimmed.  Quoted newlines stay inside their
field, so files are not split and parallelism comes from reading many at once.

``feed_scan`` reads with Spark's own CSV reader, which makes the best of damaged
files.  ``read_whole_files`` is strict: a fault anywhere in a file sets all of
it aside, as an import must not take in half a feed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_FIELDS = ["name", "sku", "description", "category", "price", "stock", "weight_kg"]
FEED_HEADER = ",".join(FEED_FIELDS)
MAX_UPLOAD_BYTES = 20 * 1024 * 1024
HEADER_READ_BYTES = 4096

# A null marker that cannot occur in text, so empty fields read as ''.
_NO_NULL_TEXT = "\u0000\u0001no-null\u0001\u0000"

RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in FEED_FIELDS]
                          + [T.StructField("_corrupt_record", T.StringType(), True)])

# One RFC 4180 field: quoted (with doubled inner quotes) or bare.
# Repeats are possessive: a long field then needs no stack to step back into.
_FIELD = r'(?:\A|,)("(?:[^"]|"")*+"|[^,]*+)'


def record_fields(record: F.Column) -> F.Column:
    """Every field of one CSV record's text, unquoted, however many there are."""
    tokens = F.regexp_extract_all(record, F.lit(_FIELD), 1)
    return F.transform(tokens, lambda t: F.when(
        t.startswith('"'), F.regexp_replace(t.substr(F.lit(2), F.length(t) - 2), '""', '"'))
        .otherwise(t))


def path_key(path: F.Column) -> F.Column:
    """Local paths in the one form Spark reports them (``file:/...``)."""
    return F.regexp_replace(F.regexp_replace(path, r"\A/", "file:/"), r"\Afile:/+", "file:/")


def reported_path(path: F.Column) -> F.Column:
    """The plain path behind the URL-escaped one that Spark reports for a row's file."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of all feed files under ``folder`` with ``file_path`` and ``_place``.

    One task reads the records of a file in order, so ``_place`` orders them.
    """
    return (spark.read.schema(RAW_SCHEMA)
            .option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE").option("nullValue", _NO_NULL_TEXT)
            .option("encoding", "UTF-8").option("recursiveFileLookup", True)
            .csv(folder)
            .select(*FEED_FIELDS, "_corrupt_record", reported_path(F.col("_metadata.file_path")).alias("file_path"),
                    F.monotonically_increasing_id().alias("_place")))


def feed_scan(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Read those feed files under ``folder`` that a manifest names (``path``, ``import_job_id``).

    Returns one row per record: job, row number (from 1 per file), the seven
    raw fields and ``raw_line`` (the parsed fields joined by commas; quoting
    is lost).  A file of the manifest that is not there has no rows.
    """
    records = read_feed_records(spark, folder)
    manifest = files.select(path_key(F.col("path")).alias("_key"), "import_job_id")
    records = records.withColumn("_key", path_key(F.col("file_path")))
    # The reader gives null both for an empty unquoted field and for a
    # missing one.  A record with exactly seven fields has no missing field,
    # so its nulls are ''.  Any other record is flagged corrupt by the reader
    # and is split again from its text: fields past its end stay null, and
    # raw_line keeps every field, extra ones included.
    tokens = record_fields(F.regexp_replace("_corrupt_record", r"[\r\n]+\z", ""))
    odd = F.col("_corrupt_record").isNotNull()
    fields = [F.when(odd, F.try_element_at(tokens, F.lit(i + 1))).otherwise(F.coalesce(F.col(f), F.lit("")))
              .alias(f) for i, f in enumerate(FEED_FIELDS)]
    raw_line = F.when(odd, F.array_join(tokens, ",")).otherwise(
        F.concat_ws(",", *[F.coalesce(F.col(f), F.lit("")) for f in FEED_FIELDS]))
    # A file is at most one upload (20 MB), so numbering it in one task is safe.
    row_number = F.row_number().over(Window.partitionBy("import_job_id", "_key").orderBy("_place"))
    return records.join(manifest, "_key").select(
        "import_job_id", row_number.alias("row_number"), *fields, raw_line.alias("raw_line"))


def header_matches(first_line: F.Column) -> F.Column:
    """True when a header line, cleaned of BOMs, edges, case and spaces, is right."""
    cleaned = F.regexp_replace(F.lower(F.regexp_replace(
        F.regexp_replace(first_line, "\ufeff", ""), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")), " ", "")
    return F.coalesce(cleaned == FEED_HEADER, F.lit(False))


def open_stored_file(path: str) -> BinaryIO:
    """Open a file by local path or by URI, with Arrow's file systems."""
    scheme, colon, rest = path.partition("://")
    if not colon:
        return fs.LocalFileSystem().open_input_file(path.removeprefix("file:"))
    host, _, name = rest.partition("/")
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    store, base = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return store.open_input_file(f"{base.rstrip('/')}/{name}")


def _size_and_first_line(path: str | None, open_file: Callable[[str], BinaryIO]) -> tuple[int | None, str | None]:
    """Both null for a file that cannot be read; no line for an empty or too large one."""
    try:
        with open_file(path or "") as file:
            size = file.seek(0, os.SEEK_END)
            if not 0 < size <= MAX_UPLOAD_BYTES:
                return size, None
            file.seek(0)
            line = b""
            while part := file.read(HEADER_READ_BYTES):
                line += part
                if b"\n" in part or b"\r" in part:
                    break
    except OSError:
        return None, None
    return size, re.split(b"[\r\n]", line, maxsplit=1)[0].decode("utf-8", errors="replace")


def with_file_heads(files: DataFrame, open_file: Callable[[str], BinaryIO] = open_stored_file) -> DataFrame:
    """Add ``size_bytes`` and ``first_line`` of the file at ``path``, both null if it cannot be read.

    Tasks open each file themselves and read no further than its first line:
    Spark's readers stop at a missing file and pass over an empty one.
    ``open_file`` takes a path to a seekable binary file, for stores that
    Arrow cannot open; it raises ``OSError`` for a file that cannot be read.
    """
    @F.pandas_udf("size_bytes bigint, first_line string")
    def heads(paths: pd.Series) -> pd.DataFrame:
        found = [_size_and_first_line(path, open_file) for path in paths]
        return pd.DataFrame({"size_bytes": pd.array([size for size, _ in found], dtype="Int64"),
                             "first_line": pd.Series([line for _, line in found], dtype=object)})

    tasks = files.sparkSession.sparkContext.defaultParallelism
    return (files.repartition(tasks, "path").withColumn("_head", heads("path"))
            .select(*files.columns, "_head.size_bytes", "_head.first_line"))


def feed_file_check(uploads: DataFrame,
                    open_file: Callable[[str], BinaryIO] = open_stored_file) -> DataFrame:
    """First failure per uploaded file: TOO_LARGE, EMPTY, BAD_NAME, UNREADABLE,
    BAD_HEADER, else OK.

    ``uploads``: ``file_reference``, ``original_filename`` and ``path``.
    Lines end with LF, CR or both.  Invalid UTF-8 decodes to U+FFFD and so
    fails only through the header.  A missing file is UNREADABLE, its size null.
    """
    size = F.col("size_bytes")
    verdict = (F.when(size > MAX_UPLOAD_BYTES, F.lit("TOO_LARGE"))
               .when(size == 0, F.lit("EMPTY"))
               .when(~F.coalesce(F.lower(F.col("original_filename")).endswith(".csv"), F.lit(False)),
                     F.lit("BAD_NAME"))
               .when(size.isNull(), F.lit("UNREADABLE"))
               .when(~header_matches(F.col("first_line")), F.lit("BAD_HEADER"))
               .otherwise(F.lit("OK")))
    return with_file_heads(uploads, open_file).select(
        "file_reference", "original_filename", "size_bytes", verdict.alias("verdict"))


# One field and what ends it.  White space may follow a closing quote; it does not belong to the field.
_FIELD_AND_END = re.compile(r'(?:"((?:[^"]|"")*+)"[^\S\r\n\x85\xa0\u2007\u202f]*|((?!")[^,\r\n]*))(,|\r\n|\r|\n|\Z)')
_WHOLE_FILE = pa.schema([("import_job_id", pa.string()), ("fault", pa.string()), ("row_number", pa.int32()),
                         *((f, pa.string()) for f in FEED_FIELDS), ("raw_line", pa.string())])


def csv_records(text: str) -> list[list[str]] | None:
    """All records of a CSV text, or none if a quoted field does not end as it should.

    Lines end in LF, CRLF or CR; empty lines are no records.
    """
    records, fields, at, end = [], [], 0, ""
    while at < len(text) or end == ",":
        found = _FIELD_AND_END.match(text, at)
        if not found:
            return None
        quoted, plain, end = found.groups()
        fields.append(plain if quoted is None else quoted.replace('""', '"'))
        at = found.end()
        if end != ",":
            if len(fields) > 1 or fields[0] or quoted is not None:
                records.append(fields)
            fields = []
    return records


def _whole_file(path: str | None, open_file: Callable[[str], BinaryIO]) -> tuple[str | None, list[list[str]]]:
    """A fault, or the records after the header."""
    try:
        with open_file(path or "") as file:
            text = file.read().decode("utf-8")
    except OSError:
        return "UNREADABLE", []
    except UnicodeDecodeError:
        return "BAD_ENCODING", []
    records = csv_records(text)
    return ("BAD_QUOTING", []) if records is None else (None, records[1:])


def read_whole_files(files: DataFrame, open_file: Callable[[str], BinaryIO] = open_stored_file) -> DataFrame:
    """The records of every file (``import_job_id``, ``path``), or why it cannot be read.

    A file has one row with ``fault`` UNREADABLE (missing), BAD_ENCODING (not
    UTF-8) or BAD_QUOTING (an unclosed quote, or text behind a closing one), or
    else one row per record after the header: ``row_number`` from 1, the seven
    fields and ``raw_line`` with all fields, extra ones included.  A task holds
    one file at a time, which is at most one upload.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for job, path in zip(batch.column("import_job_id").to_pylist(), batch.column("path").to_pylist()):
                fault, records = _whole_file(path, open_file)
                if fault:
                    yield pa.RecordBatch.from_pylist([{"import_job_id": job, "fault": fault}], _WHOLE_FILE)
                for at in range(0, len(records), 4096):
                    yield pa.RecordBatch.from_pylist([
                        {"import_job_id": job, "row_number": number, **dict(zip(FEED_FIELDS, fields)), "raw_line": ",".join(fields)}
                        for number, fields in enumerate(records[at:at + 4096], at + 1)], _WHOLE_FILE)

    tasks = files.sparkSession.sparkContext.defaultParallelism
    fields = ", ".join(f"{f} string" for f in FEED_FIELDS)
    return files.select("import_job_id", "path").repartition(tasks, "path").mapInArrow(
        read, f"import_job_id string, fault string, row_number int, {fields}, raw_line string")
