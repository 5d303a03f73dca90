"""Mbox files are cut into the same messages however their bytes are dealt to tasks."""

import io
import os
import random

import pyarrow.parquet as pq

from mailsift.plans import ingest_jobs
from mailsift.sources.mbox import messages_between, read_mbox_files

# A made-up file: text before the first message, an escaped line, an empty message, a line break at the end.
FILE = b"no message\n\nFrom a\nSubject: x\n\n>From here on\nFrom b\nFrom c\n\nbody with From inside\n\n\nFrom d\nend\n"
MESSAGES = [b"From a\nSubject: x\n\n>From here on", b"From b", b"From c\n\nbody with From inside\n\n", b"From d\nend"]


def test_ranges_never_change_the_messages():
    for size in range(1, len(FILE) + 1):
        found = [m for at in range(0, len(FILE), size) for m in messages_between(io.BytesIO(FILE), at, at + size)]
        assert [raw for _, raw in found] == MESSAGES, size
        assert all(FILE[at:].startswith(raw) for at, raw in found)
    for other in (b"", b"\n", b"only text", b"From"):
        assert list(messages_between(io.BytesIO(other), 0, 100)) == []


def test_files_hold_the_records_they_were_made_from(spark, sf001, tmp_path):
    raws = [r["raw"] for r in pq.read_table(os.path.join(sf001, "mbox_records.parquet"), columns=["raw"]).to_pylist()]
    raws = [r for r in raws if b"\nFrom " not in r]
    random.Random(3).shuffle(raws)
    (tmp_path / "sub folder").mkdir()
    for name, part in (("a.mbox", raws[::2]), ("sub folder/b.mbox", raws[1::2])):
        (tmp_path / name).write_bytes(b"".join(r + b"\n" for r in part))
    for size in (3000, 1 << 27):
        got = read_mbox_files(spark, str(tmp_path), size).orderBy("archive", "byte_offset").collect()
        assert [bytes(r["raw"]) for r in got] == [*raws[::2], *raws[1::2]]
    assert read_mbox_files(spark, str(tmp_path / "*.mbox")).count() == len(raws[::2])
    (tmp_path / "none").mkdir()
    assert read_mbox_files(spark, str(tmp_path / "none")).count() == 0


def test_import_of_files_equals_import_of_records(spark, sf0001, tmp_path):
    for name in ("emails", "mbox_records"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), tmp_path / f"{name}.parquet")
    records = pq.read_table(tmp_path / "mbox_records.parquet").to_pylist()
    for r in sorted(records, key=lambda r: (r["archive"], r["byte_offset"], r["record_id"])):
        path = tmp_path / "files" / r["archive"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with open(path, "ab") as file:
            file.write(r["raw"] + b"\n")
    columns = ["thread_id", "sender", "subject", "date", "snippet", "full_text", "raw_body", "created_at"]
    got, want = (sorted(map(repr, df.select(columns).collect())) for df in (
        ingest_jobs.import_mbox_files(spark, str(tmp_path), str(tmp_path / "files")), ingest_jobs.import_mbox_archive(spark, str(tmp_path))))
    assert got == want and len(got) > pq.read_metadata(tmp_path / "emails.parquet").num_rows
