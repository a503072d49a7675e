"""Web pages in WARC records, packaged as ZIP files with an index.

Each file holds a stored member with the records, every one compressed on its own, and one
with an index line per record.  The reader finds both in the ZIP directory and fetches the
records in ranges; nothing is extracted and no file is held whole in memory.

Of pages with the same content only one is stored; the others are revisit records that refer
to it.
"""

from __future__ import annotations

import gzip
import json
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote
from zipfile import ZipFile, ZipInfo

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from ..sources.readers import table_path
from .batches import limit_batches
from .selection import BROADCAST_BYTES
from .storage import new_file, new_folder, open_file
from .zips import members, read_range

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/pages.cdxj"
MIN_SHARED_BYTES = 100  # smaller payloads are stored each time
DATE = "1970-01-01T00:00:00Z"  # of pages whose time of capture is not known
_RANGE = 8 << 20
_COMPRESSION = 1


def _record(page_id, url: str | None, html: str | None, digest: str, refers_to) -> bytes:
    payload = (html or "").encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": DATE,
        "WARC-Target-URI": url and quote(url, safe="/:?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    block = http if revisit else http + payload
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _first_pages(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) for each page whose content a page with a smaller id has."""
    known = pages.where(F.octet_length("html") >= MIN_SHARED_BYTES).select("page_id", F.sha2("html", 256).alias("digest")).checkpoint()
    firsts = (known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
              .where(F.col("n") > 1).drop("n"))
    return known.join(firsts, "digest").where(F.col("page_id") != F.col("refers_to")).distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) to ZIP files in ``folder``.

    Of pages with equal content of at least ``MIN_SHARED_BYTES`` bytes, the one with the smallest
    ``page_id`` is a response and the others revisit it.  A null ``html`` is empty, a null ``url``
    is left out, repeated rows get a record each, other columns are not read.  Gives one row
    per file, ``path`` and ``n_records``; no pages give no files.
    """
    shared_dir(pages.sparkSession)
    limit_batches(pages.sparkSession)
    revisits = _first_pages(pages).checkpoint()
    small = revisits.count() * 80 <= BROADCAST_BYTES  # two numbers and a digest each
    ready = (pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
             .join(F.broadcast(revisits) if small else revisits, ["page_id", "digest"], "left"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next((rows for rows in batches if len(rows)), None)
        if first is None:
            return
        system, path, address = new_file(folder, ".zip")
        index, at = [], 0
        with system.open_output_stream(path) as out, ZipFile(out, "w") as package:
            with package.open(ZipInfo(RECORDS), "w", force_zip64=True) as member:
                for rows in (x for part in ([first], batches) for x in part):
                    for page_id, url, html, digest, refers_to in rows.astype(object).where(rows.notna(), None).itertuples(index=False):
                        record = gzip.compress(_record(page_id, url, html, digest, refers_to), _COMPRESSION, mtime=0)
                        index.append(f"{page_id} {DATE} {json.dumps({'offset': at, 'length': len(record)})}\n")
                        at += member.write(record)
            package.writestr(ZipInfo(INDEX), "".join(index))
        yield pd.DataFrame({"path": [address], "n_records": [len(index)]})

    columns = ready.select(F.col("page_id").cast("string"), "url", "html", "digest", F.col("refers_to").cast("string"))
    return columns.mapInPandas(write, "path string, n_records long").checkpoint()


def _parsed(record: bytes) -> dict:
    """A record's identity and payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    ids = (re.search(r"-?\d+", fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return dict(zip(("page_id", "refers_to"), (found and int(found[0]) for found in ids))) | {
        "record_type": fields["WARC-Type"], "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]}


def read_archives(files: DataFrame) -> DataFrame:
    """(page_id, refers_to, record_type, digest, payload) of every record in the ZIP files that
    ``files`` lists in ``path``.  A revisit's payload is empty; its ``digest`` is that of the
    payload of the page it refers to."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for rows in batches for p in rows["path"]):
            with open_file(path) as file:
                found = {m.name: m for m in members(file) if m.method == 0}
                lines = read_range(file, found[INDEX].begin(file), found[INDEX].size).decode().splitlines()
                places = [json.loads(line.split(" ", 2)[2]) for line in lines]
                begin = found[RECORDS].begin(file)
                while places:
                    end = next((i for i, p in enumerate(places) if i and p["offset"] + p["length"] - places[0]["offset"] > _RANGE),
                               len(places))
                    part, places = places[:end], places[end:]
                    start = part[0]["offset"]
                    data = read_range(file, begin + start, part[-1]["offset"] + part[-1]["length"] - start)
                    view = memoryview(data)
                    rows = pd.DataFrame([_parsed(zlib.decompress(view[p["offset"] - start:][:p["length"]], 31)) for p in part])
                    yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})

    return (files.select("path").repartition(max(1, files.count()))  # a task for each file
            .mapInPandas(read, "page_id long, refers_to long, record_type string, digest string, payload binary"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the stored web pages, read the archives back and describe each page's record, a
    revisit by the payload of the page that it refers to."""
    files = write_archives(spark.read.parquet(table_path(root, "pages")), new_folder(spark, "archives"))
    records = read_archives(files).select(
        "page_id", "refers_to", "record_type", "digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest")).checkpoint()
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = records.where("record_type = 'response'")
    stored = responses.select(F.col("page_id").alias("refers_to"), "digest", "payload_bytes", "payload_digest").distinct()
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    return responses.select(columns).union(revisits.join(stored, ["refers_to", "digest"]).select(columns))
