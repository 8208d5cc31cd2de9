"""Feed archives: fetching them and opening the XML they carry.

A transport is any picklable callable ``url -> (status, body)``; the HTTP
one below is used in production, and a table of recorded answers stands
in for it offline.  Fetch tasks run on executors over a repartitioned
manifest, so the partition count bounds concurrent requests.  Bodies are
written once to storage before use, so a retried downstream task never
downloads twice.
"""

from __future__ import annotations

import io
import re
import urllib.error
import urllib.request
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpline.session import ship_package

ANSWER_SCHEMA = T.StructType([
    T.StructField("feed_date", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
])

UNZIPPED_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("feed_date", T.DateType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("xml", T.StringType()),
])


class HttpTransport:
    """GET with a timeout; any network error is status 0 and no body.
    A successful read without a status code (a ``file:`` URL) counts as 200."""

    def __init__(self, timeout: float = 10.0, headers: dict | None = None):
        self.timeout = timeout
        self.headers = headers or {}

    def __call__(self, url: str):
        req = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return (getattr(resp, "status", None) or 200), resp.read()
        except urllib.error.HTTPError as err:
            return err.code, None
        except (urllib.error.URLError, OSError, ValueError):
            return 0, None


def fetch(manifest: DataFrame, transport, concurrency: int = 4) -> DataFrame:
    """Answers ``(feed_date, url, status, body)`` for each manifest row."""
    ship_package(manifest.sparkSession)

    def run(batches):
        for pdf in batches:
            out = [transport(u) for u in pdf["url"]]
            yield pd.DataFrame({"feed_date": pdf["feed_date"], "url": pdf["url"],
                                "status": [s for s, _ in out], "body": [b for _, b in out]})

    return manifest.select("feed_date", "url").repartition(concurrency).mapInPandas(run, ANSWER_SCHEMA)


def successful(answers: DataFrame) -> DataFrame:
    """Answers with status 200 and a non-empty body; failures drop quietly."""
    return answers.where((F.col("status") == 200) & F.col("body").isNotNull() & (F.length("body") > 0))


def store_once(answers: DataFrame, path: str) -> DataFrame:
    """Write fetched answers to storage and read them back for all later use."""
    answers.write.mode("overwrite").parquet(path)
    return answers.sparkSession.read.parquet(path)


BLOCK_BYTES = 1 << 20
UNREADABLE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, EOFError, OSError, ValueError, NotImplementedError,
              RuntimeError)


def _first_member(body: bytes):
    """(name, text) of the first member, or None when the archive is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(body)) as zf:
            infos = zf.infolist()
            if not infos:
                return None
            first = infos[0]
            return first.filename, zf.read(first).decode("latin-1")
    except UNREADABLE:
        return None


def unzip_first_member(archives: DataFrame) -> DataFrame:
    """The first member of each readable successful archive, decoded as
    ISO-8859-1 and otherwise unchanged; unreadable archives are skipped.
    One archive is opened at a time inside each task."""
    ship_package(archives.sparkSession)
    ok = archives.where((F.col("status") == 200) & F.col("body").isNotNull())

    def run(batches):
        for pdf in batches:
            rows = []
            for aid, fdate, body in zip(pdf["archive_id"], pdf["feed_date"], pdf["body"]):
                got = _first_member(bytes(body))
                if got is not None:
                    rows.append((aid, fdate, got[0], got[1]))
            yield pd.DataFrame(rows, columns=["archive_id", "feed_date", "member_name", "xml"])

    return ok.select("archive_id", "feed_date", "body").mapInPandas(run, UNZIPPED_SCHEMA)


CHUNK_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("feed_date", T.DateType()),
    T.StructField("chunk", T.IntegerType()),
    T.StructField("xml", T.StringType()),
])

_ELEMENT_START = re.compile(r"<pdv[\s/>]")
_ELEMENT_END = "</pdv>"
_ROOT_END = re.compile(r"</(?!pdv>)[^>]*>\s*$")


def _is_readable(body: bytes) -> bool:
    """Whether the first member unpacks to its end with the right checksum; nothing of it is kept."""
    try:
        with zipfile.ZipFile(io.BytesIO(body)) as archive:
            members = archive.infolist()
            if not members:
                return False
            with archive.open(members[0]) as member:
                while member.read(BLOCK_BYTES):
                    pass
            return True
    except UNREADABLE:
        return False


def _chunks(body: bytes, chunk_chars: int):
    """Station-element fragments of the first member, each a well-formed
    document of whole ``<pdv>`` elements, cut after the first ``</pdv>``
    once ``chunk_chars`` characters have accumulated.  The member is
    decompressed as a stream, so no more than a chunk and a block of it is
    held at once."""
    head, tail = "<stations>", "</stations>"
    with zipfile.ZipFile(io.BytesIO(body)) as archive, archive.open(archive.infolist()[0]) as member:
        buf, started = "", False
        while True:
            block = member.read(BLOCK_BYTES)
            buf += block.decode("latin-1")
            if not started:
                first = _ELEMENT_START.search(buf)
                if first:
                    buf, started = buf[first.start():], True
                elif block:
                    buf = buf[-5:]
                    continue
                else:
                    return
            while len(buf) >= chunk_chars:
                cut = buf.find(_ELEMENT_END, max(0, chunk_chars - len(_ELEMENT_END)))
                if cut < 0:
                    break
                cut += len(_ELEMENT_END)
                yield head + buf[:cut] + tail
                buf = buf[cut:]
            if not block:
                root_end = _ROOT_END.search(buf)
                rest = buf[:root_end.start()] if root_end else buf
                if rest.strip():
                    yield head + rest + tail
                return


def readable_archives(archives: DataFrame) -> DataFrame:
    """``archive_id`` and ``feed_date`` of the successful archives that unpack to their end, also of empty ones."""
    ship_package(archives.sparkSession)
    ok = archives.where((F.col("status") == 200) & F.col("body").isNotNull())

    def run(batches):
        for pdf in batches:
            yield pdf.loc[[_is_readable(body) for body in pdf["body"]], ["archive_id", "feed_date"]]

    return ok.select("archive_id", "feed_date", "body").mapInPandas(run, "archive_id long, feed_date date")


def unzip_in_chunks(archives: DataFrame, chunk_chars: int = 16 << 20) -> DataFrame:
    """Like ``unzip_first_member`` but yields bounded fragments of whole
    station elements, so rows stay small however large an archive is.  A task
    holds one compressed archive and one fragment at a time.  An archive that
    does not unpack to its end yields no rows: it is read once to find out,
    then again for its fragments."""
    ship_package(archives.sparkSession)
    ok = archives.where((F.col("status") == 200) & F.col("body").isNotNull())

    def run(batches):
        for pdf in batches:
            for archive_id, feed_date, body in zip(pdf["archive_id"], pdf["feed_date"], pdf["body"]):
                if _is_readable(body):
                    for number, xml in enumerate(_chunks(body, chunk_chars)):
                        yield pd.DataFrame({"archive_id": [archive_id], "feed_date": [feed_date], "chunk": [number],
                                            "xml": [xml]})

    return ok.select("archive_id", "feed_date", "body").mapInPandas(run, CHUNK_SCHEMA)
