"""Reading feed CSV files and checking uploads, on small made-up files."""

import os

from datetime import datetime, timedelta

import pytest

from shopflow.plans.import_jobs import feed_file_import, feed_upload_import
from shopflow.sources.feed_files import FEED_HEADER, MAX_UPLOAD_BYTES, csv_records, feed_file_check, feed_scan
from shopflow.sources.tables import read_table

# Made-up feed content for the tests, with odd records on purpose.
BODY = ('"Lamp","ELE-1","warm, ""bright""\nlight","Books","1","2","3","extra"\n'
        '"Mug","KIT-1"\n'
        '\n'
        ',,,,,,\n'
        ' Pad ,PAD-1,,Books,1,2,3\n')


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_scan_records(spark, tmp_path):
    path = _write(str(tmp_path), "a.csv", (FEED_HEADER + "\r\n" + BODY).encode())
    files = spark.createDataFrame([(path, "job-a")], "path string, import_job_id string")
    got = {r.row_number: r for r in feed_scan(spark, str(tmp_path), files).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1].description == 'warm, "bright"\nlight'
    assert got[1].raw_line == 'Lamp,ELE-1,warm, "bright"\nlight,Books,1,2,3,extra'
    assert got[2].sku == "KIT-1" and got[2].description is None and got[2].raw_line == "Mug,KIT-1"
    assert got[3].name == "" and got[3].raw_line == ",,,,,,"
    assert got[4].name == " Pad " and got[4].description == ""


def test_file_checks(spark, tmp_path):
    d = str(tmp_path)
    ok = _write(d, "ok.csv", ("﻿ Name, SKU,description,category,price,stock,weight_kg \n" + BODY).encode())
    bad_header = _write(d, "h.csv", b"sku,name\n1,2\n")
    latin = _write(d, "l.csv", b"n\xe9me,sku\n")
    empty = _write(d, "e.csv", b"")
    old_mac = _write(d, "c r+%é.csv", (FEED_HEADER + "\r1,2\r").encode())
    big = _write(d, "big.csv", (FEED_HEADER + "\n").encode() + b"x" * MAX_UPLOAD_BYTES)
    uploads = spark.createDataFrame([
        ("r1", "OK.CSV", ok), ("r2", "ok.txt", ok), ("r3", "h.csv", bad_header), ("r4", "l.csv", latin),
        ("r5", "e.csv", empty), ("r6", " spaced.csv ", ok), ("r7", "cr.csv", old_mac), ("r8", "big.csv", big),
        ("r9", "gone.csv", d + "/gone.csv"), ("r10", "null.csv", None)],
        "file_reference string, original_filename string, path string")
    got = {r.file_reference: r.verdict for r in feed_file_check(uploads).collect()}
    assert got == {"r1": "OK", "r2": "BAD_NAME", "r3": "BAD_HEADER", "r4": "BAD_HEADER", "r5": "EMPTY",
                   "r6": "BAD_NAME", "r7": "OK", "r8": "TOO_LARGE", "r9": "UNREADABLE", "r10": "UNREADABLE"}


def test_import_from_files_fails_only_the_job_without_one(spark, data_root, tmp_path):
    root, folder, out = f"{data_root}/sf0.001", str(tmp_path / "uploads"), str(tmp_path / "out")
    os.makedirs(folder)
    jobs = read_table(spark, root, "import_jobs")
    running = sorted(r.id for r in jobs.filter("status in ('PENDING', 'PROCESSING')").collect())
    gone, *others = running
    # Made-up uploads: a good row, a bad one and a short one, with CR line ends.
    data = (FEED_HEADER + "\rLamp,FILE-1,bright,Books,2,3,0.5\rLamp,x,bright,Books,2,3,0.5\rMug\r").encode()
    paths = [(job, _write(folder, f"{job} é.csv", data)) for job in others] + [(gone, folder + "/gone.csv")]
    files = spark.createDataFrame(paths, "import_job_id string, path string")
    got = {r.import_job_id: tuple(r)[1:] for r in feed_file_import(spark, root, files, out).collect()}
    assert got.pop(gone)[0] == "FAILED"
    assert got == {job: ("COMPLETED", 3, 1, 2, 1) for job in others}
    after = {r.id: r for r in read_table(spark, [root, out], "import_jobs").collect()}
    assert after[gone].status == "FAILED" and len(after) == jobs.count()
    new = read_table(spark, [root, out], "products").filter("sku = 'FILE-1'").collect()
    assert [r.version for r in new] == [len(others) - 1]


@pytest.mark.parametrize("text,records", [
    ("", []), ("\n\r\n\r", []), ("a", [["a"]]), ("a,", [["a", ""]]), (",\n", [["", ""]]), ('""', [[""]]), (" \n", [[" "]]),
    ("a,b\rc\r\n\nd\n", [["a", "b"], ["c"], ["d"]]),
    ('"a ""b"", \r\nc" \t,d', [['a "b", \r\nc', "d"]]),
    ('a"b, "c"', [['a"b', ' "c"']]),
    ('"a', None), ('a\n"b"c,d', None), ('"a\n"" b', None), ('"a"\u00a0,b', None)])
def test_strict_records(text, records):
    assert csv_records(text) == records


def test_uploads_with_a_fault_change_nothing(spark, data_root, tmp_path):
    root, out = f"{data_root}/sf0.001", str(tmp_path / "out")
    # Made-up feeds; all but the first two and the last are damaged behind a good record.
    good = f"{FEED_HEADER}\nLamp,%s,bright,Books,%s,3,0.5\n"
    feeds = {"1 é+.csv": good % ("UP-1", 5) + 'Mug,UP-1,"a\nb",Books,6,3,0.5,more,"x,y"\nMug,?\n', "2.csv": FEED_HEADER,
             "3.csv": good % ("UP-3", 1) + '"open', "4.csv": good % ("UP-4", 1) + '"a"b,c\n', "5.csv": good % ("UP-5", 1) + "é",
             "6.csv": None, "7.csv": good % ("UP-1", 7)}
    rows = []
    for hour, (name, text) in enumerate(feeds.items()):
        path = str(tmp_path / name)
        if text is not None:
            _write(str(tmp_path), name, text.encode("latin-1" if name == "5.csv" else "utf-8"))
        rows.append((datetime(2026, 1, 1) + timedelta(hours=hour), f"feeds/{name}", path))
    uploads = spark.createDataFrame(rows, "ts timestamp, file_reference string, path string")
    got = {r.file_reference[6:]: tuple(r)[1:] for r in feed_upload_import(spark, root, uploads, out).collect()}
    assert got == {"1 é+.csv": ("COMPLETED", 3, 2, 1), "2.csv": ("COMPLETED", 0, 0, 0), "7.csv": ("COMPLETED", 1, 1, 0),
                   **{f"{k}.csv": ("FAILED", 0, 0, 0) for k in range(3, 7)}}
    new = {r.sku: r for r in read_table(spark, [root, out], "products").filter("sku like 'UP-%'").collect()}
    assert list(new) == ["UP-1"] and (new["UP-1"].version, new["UP-1"].price) == (2, 7)
    (reject,) = spark.read.parquet(f"{out}/import_errors-added.parquet").collect()
    assert reject.raw_line == "Mug,?" and reject.row_number == 3
    assert spark.read.parquet(f"{out}/outbox_events-added.parquet").count() == 3
    assert {r.status for r in spark.read.parquet(f"{out}/import_jobs.parquet").collect()} == {"COMPLETED", "FAILED"}
