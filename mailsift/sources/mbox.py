"""Mbox archives: raw message records to parsed header and body fields.

MIME structure (boundaries, transfer encodings, encoded words) is parsed by
Python's standard ``email`` package inside an Arrow-batched pandas UDF, one
record at a time; everything after that (choosing the body, stripping tags,
truncating, parsing dates, joining against the store) is Spark expressions.
"""

from __future__ import annotations

import base64
import codecs
import email
import fnmatch
import io
import quopri
import re
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from mailsift.session import ship_package
from mailsift.sources.files import filesystem

PARSED_TYPE = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("date_header", T.StringType()),
    T.StructField("text_body", T.StringType()),
    T.StructField("html_body", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _known_charset(name: str) -> bool:
    try:
        codecs.lookup(name)
        return True
    except LookupError:
        return False


_ENCODED_WORD = re.compile(r"=\?([^?\s*]+)(?:\*[^?\s]*)?\?([bBqQ])\?([^?\s]*)\?=")
_BETWEEN_WORDS = re.compile(r"(?<=\?=)\s+(?==\?[^?\s]+\?[bBqQ]\?[^?\s]*\?=)")


def decode_encoded_words(value: str | None) -> str | None:
    """RFC 2047 decoding of one header value.

    Each encoded word is decoded in its own charset with undecodable bytes dropped, white space between neighbouring
    words goes and all other text stays.  When a word names a charset Python does not know, the value is returned
    unchanged.
    """
    if value is None or not all(_known_charset(m[1]) for m in _ENCODED_WORD.finditer(value)):
        return value

    def decoded(word: re.Match) -> str:
        charset, kind, data = word[1], word[2].lower(), word[3].encode("utf-8")
        if kind == "q":
            raw = quopri.decodestring(data, header=True)
        else:
            data = data.rstrip(b"=")
            try:
                raw = base64.b64decode(data + b"=" * (-len(data) % 4))
            except ValueError:
                return word[0]
        return raw.decode(charset, "ignore")

    return _ENCODED_WORD.sub(decoded, _BETWEEN_WORDS.sub("", value))


def _header(msg, name: str) -> str | None:
    """First occurrence of a header, in any case; its bytes are read as UTF-8 and invalid ones dropped."""
    for key, value in msg.raw_items():
        if key.lower() == name.lower():
            return str(value).encode("utf-8", "surrogateescape").decode("utf-8", "ignore")
    return None


def _as_text(part) -> str | None:
    payload = part.get_payload(decode=True)
    if payload is None:
        return None
    return payload.decode("utf-8", "ignore")


def split_bodies(msg) -> tuple[str, str]:
    """Text and HTML bodies of a message, read as UTF-8 whatever the declared charset.

    In multipart mail every leaf not marked as an attachment is appended,
    unseparated, to the body of its type; a single-part message is text when
    declared text/plain and HTML otherwise.
    """
    if not msg.is_multipart():
        body = _as_text(msg) or ""
        if msg.get_content_type() == "text/plain":
            return body, ""
        return "", body
    plain, markup = [], []
    for part in msg.walk():
        if part.is_multipart():
            continue
        if "attachment" in str(part.get("Content-Disposition")):
            continue
        ctype = part.get_content_type()
        if ctype not in ("text/plain", "text/html"):
            continue
        body = _as_text(part)
        if body is None:
            continue
        (plain if ctype == "text/plain" else markup).append(body)
    return "".join(plain), "".join(markup)


def parse_message(raw: bytes | None) -> dict:
    """Header and body fields of one raw record (``From `` line included)."""
    if raw is None:
        return {"error": "unparseable"}
    try:
        msg = email.message_from_bytes(bytes(raw))
        mid = _header(msg, "Message-ID")
        text_body, html_body = split_bodies(msg)
        subject = _header(msg, "Subject")
        sender = _header(msg, "From")
        date = _header(msg, "Date")
        return {
            "message_id": mid,
            "subject": decode_encoded_words(subject),
            "sender": decode_encoded_words(sender),
            "date_header": date,
            "text_body": text_body,
            "html_body": html_body,
            "error": None if mid is not None else "no_message_id",
        }
    except Exception:
        return {"error": "unparseable"}


@F.pandas_udf(PARSED_TYPE)
def parse_records(raw: pd.Series) -> pd.DataFrame:
    """Arrow-batched parse of raw mbox records."""
    rows = [parse_message(r) for r in raw]
    return pd.DataFrame(rows, columns=[f.name for f in PARSED_TYPE.fields])


# Bytes of an mbox file that one task reads.
SPLIT_BYTES = 128 * 1024 * 1024


def messages_between(file: BinaryIO, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and bytes of every message of an mbox file whose ``From `` line starts from ``start`` to before ``end``.

    A message goes on past ``end`` up to the next ``From `` line, and leaves out the line break before that line or at the
    end of the file.  Text before the first message belongs to none.
    """
    at = start
    if start:
        file.seek(start - 1)
        at += len(file.readline()) - 1
    first, lines = None, []
    for line in file:
        if line.startswith(b"From "):
            if first is not None:
                yield first, b"".join(lines).removesuffix(b"\n")
            first, lines = (at, []) if at < end else (None, [])
        if first is not None:
            lines.append(line)
        elif at >= end:
            return
        at += len(line)
    if first is not None:
        yield first, b"".join(lines).removesuffix(b"\n")


class _Range(InputPartition):
    def __init__(self, path: str, start: int, end: int):
        self.path, self.start, self.end = path, start, end


class _MboxReader(DataSourceReader):
    def __init__(self, path: str, split_bytes: int):
        self.path, self.split_bytes = path, split_bytes

    def partitions(self) -> list[_Range]:
        store, path = filesystem(self.path)
        found = store.get_file_info(path)
        if found.type == fs.FileType.Directory:
            files = store.get_file_info(fs.FileSelector(path, recursive=True))
        elif found.type == fs.FileType.File:
            files = [found]
        else:
            folder, pattern = path.rsplit("/", 1)
            files = [f for f in store.get_file_info(fs.FileSelector(folder)) if fnmatch.fnmatchcase(f.base_name, pattern)]
        mail = [f for f in files if f.type == fs.FileType.File and not f.base_name.startswith(("_", "."))]
        return [_Range(f.path, at, at + self.split_bytes) for f in mail for at in range(0, f.size, self.split_bytes)] or [_Range("", 0, 0)]

    def read(self, part: _Range) -> Iterator[tuple[str, int, bytes]]:
        if part.path:
            store, _ = filesystem(self.path)
            with io.BufferedReader(store.open_input_file(part.path), 1 << 20) as file:
                for at, raw in messages_between(file, part.start, part.end):
                    yield part.path, at, raw


class MboxFiles(DataSource):
    """Spark source ``mbox``: the messages of a file, a folder or a pattern, in byte ranges of ``splitBytes``."""

    @classmethod
    def name(cls) -> str:
        return "mbox"

    def schema(self) -> str:
        return "archive string, byte_offset bigint, raw binary"

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _MboxReader(self.options["path"], int(self.options.get("splitBytes", SPLIT_BYTES)))


def read_mbox_files(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Raw mbox files to ``(record_id, archive, byte_offset, raw)`` records, ``From `` line included.

    Large files are read by several tasks, whose ranges never change the records.  The files must lie where the executors
    can open them: a shared folder or a store that Arrow knows.
    """
    ship_package(spark)
    spark.dataSource.register(MboxFiles)
    found = spark.read.format("mbox").option("splitBytes", split_bytes).load(path)
    return found.select(F.xxhash64("archive", "byte_offset").alias("record_id"), "archive", "byte_offset", "raw")
