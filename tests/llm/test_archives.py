"""ZIP directories of both kinds, and round trips of made-up pages through archives."""

import hashlib
import io
import zipfile

import pytest

from shoprisk.llm import archives
from shoprisk.llm.archives import archived_pages, read_archives, write_archives
from shoprisk.llm.storage import new_folder
from shoprisk.llm.zips import members, read_range

SCHEMA = "page_id long, url string, html string, digest int"


class File(io.BytesIO):
    def size(self):
        return len(self.getbuffer())


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_members_of_plain_and_64_bit_files(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    file, texts = File(), {"a/é.txt": b"x" * 50, "b": b"", "c.warc": b"PK\5\6 is no end" * 9}
    with zipfile.ZipFile(file, "w") as package:
        package.comment = b"a comment"
        for name, data in texts.items():
            package.writestr(name, data)
        package.writestr("packed", b"y" * 500, zipfile.ZIP_DEFLATED)
    found = members(file)
    assert [m.name for m in found] == [*texts, "packed"] and found[-1].method == 8
    assert {m.name: read_range(file, m.begin(file), m.size) for m in found if m.method == 0} == texts
    with pytest.raises(ValueError):
        members(File(b"no zip"))


@pytest.mark.parametrize("broadcast", [archives.BROADCAST_BYTES, 0])
def test_pages_come_back(spark, monkeypatch, broadcast):
    monkeypatch.setattr(archives, "BROADCAST_BYTES", broadcast)
    monkeypatch.setattr(archives, "_RANGE", 3000)
    long, short = "<p>é\r\n\r\n</p>" * 30, "<p>short</p>"
    pages = [(5, "http://a/b c\r\nX: y", long, 0), (9, None, long, 0), (3, "http://é", long, 0), (7, "u", short, 0), (8, "u", short, 0),
             (1, "u", None, 0), (2, "u", "", 0), (20, "u", "z" * 300_000, 0), (21, "u", "q" * 100, 0), (22, "u", "q" * 100, 0), (22, "u", "q" * 100, 0)]
    df = spark.createDataFrame(pages, SCHEMA).repartition(3)
    files = write_archives(df, new_folder(spark, "archives"))
    rows = read_archives(files).collect()
    assert sum(r.n_records for r in files.collect()) == len(rows) == len(pages)
    first = {5: 3, 9: 3, 22: 21}
    texts = {p[0]: (p[2] or "").encode() for p in pages}
    for r in rows:
        assert r.refers_to == first.get(r.page_id)
        assert r.record_type == ("revisit" if r.page_id in first else "response")
        assert bytes(r.payload) == (b"" if r.page_id in first else texts[r.page_id])
        assert r.digest == hashlib.sha256(texts[r.page_id]).hexdigest()
    assert write_archives(df.limit(0), new_folder(spark, "archives")).count() == 0


def test_stored_pages(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
        rows = archived_pages(spark, root).collect()
        assert sorted(r.page_id for r in rows) == sorted(pages)
        first = {}
        for page_id in sorted(pages):
            first.setdefault(pages[page_id], page_id)
        for r in rows:
            payload = pages[r.page_id]
            want = first[payload] if len(payload) >= 100 and first[payload] != r.page_id else None
            assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(payload), hashlib.sha256(payload).hexdigest(), want)
