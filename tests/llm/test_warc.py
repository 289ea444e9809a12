import gzip
import hashlib
import os
from base64 import b32encode

from meridian.llm import warc

# Made-up pages; some hold text that looks like an archive.
RECORD = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [(1, "http://a.example/", "<p>one</p>"), (2, "http://b.example/", "<p>one</p>"), (9, "http://a.example/", "<p>one</p>"), (3, None, None),
         (4, "http://c.example/x y\r\nWARC-Type: fake", ""), (5, "http://d.example/é", "ÄÖ\r\n\r\nü\x00"), (6, "http://e.example/", RECORD * 2),
         (7, "http://e.example/", "WARC/1."), (8, "http://e.example/", "WARC/1.WARC/1.1\r\n" + "x" * 70_000), (None, "http://f.example/", "no id"),
         (10, "http://g.example/", "twice"), (10, "http://g.example/", "twice"), (11, "u", "end\r\n\r\n")]


def expected(least_bytes):
    rows = {}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        largest = max(i for i, _, h in PAGES if (h or "") == (html or "") and i is not None) if page_id else None
        revisit = len(payload) >= least_bytes and largest != page_id
        rows[page_id] = (len(payload), b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisit else "response",
                         str(largest) if revisit else None)
    return rows


def test_pages_come_back_from_their_archives(spark, scratch):
    pages = spark.createDataFrame([(*row, "own") for row in PAGES], "page_id long, url string, html string, digest string")
    for least in (0, 5):
        warc.write_archives(pages.repartition(3), f"{scratch}/{least}", least, pages_per_file=2)
        found = warc.captures(warc.read_records(spark, f"{scratch}/{least}")).collect()
        rows = {int(about["page-id"]) if "page-id" in about else None: (r.payload_bytes, r.payload_digest, r.type, about.get("refers-to-page-id"))
                for r in found for about in [r.metadata[0].fields]}
        assert rows == expected(least)
        assert len(found) == len(rows) and all(len(r.requests) == len(r.metadata) == 1 for r in found)
        kept = {int(r.metadata[0].fields["page-id"]): bytes(r.payload).decode() for r in found if r.type == "response" and r.metadata[0].fields.get("page-id")}
        assert all(kept[page_id] == (html or "") for page_id, _, html in PAGES if page_id in kept)
        ids = {r.record_id for r in found}
        assert all(r.refers_to in ids for r in found if r.type == "revisit")


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.captures(warc.read_records(spark, f"{scratch}/none")).count() == 0


def record(kind, name, block="", **headers):
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"Content-Length: {len(block)}", "Content-Type: application/warc-fields"]
    return "\r\n".join(["WARC/1.0", *lines, *(f"WARC-{k.replace('_', '-')}: {v}" for k, v in headers.items()), "", block]) + "\r\n\r\n"


def test_links_either_way_and_broken_files(spark, scratch):
    """Archives of other programs, made up for this test: a gzip member for each record, links stated by the response, a cut end."""
    records = [record("warcinfo", "info", "software: x"), record("request", "q1"), record("response", "r1", Concurrent_To="<q1>"),
               record("metadata", "m1", "a: 1\r\nb: 2:3", Concurrent_To="<r1>"), record("response", "alone"), record("metadata", "lost", Concurrent_To="<none>")]
    os.makedirs(f"{scratch}/other")
    with open(f"{scratch}/other/a.warc.gz", "wb") as file:
        for text in [*records, record("response", "cut", "x" * 99)[:-50]]:
            file.write(gzip.compress(text.encode()))
    with gzip.open(f"{scratch}/other/b.warc.gz", "wb") as file:
        file.write((records[1] + record("response", "r2")).encode())
    found = {r.record_id: ([q.record_id for q in r.requests], [m.fields for m in r.metadata])
             for r in warc.captures(warc.read_records(spark, f"{scratch}/other")).collect()}
    assert found == {"<r1>": (["<q1>"], [{"a": "1", "b": "2:3"}]), "<alone>": ([], []), "<r2>": ([], [])}


def test_many_copies_of_one_payload(spark):
    pages = spark.range(5000).selectExpr("id page_id", "'u' url", "if(id % 3 = 0, 'crowd', cast(id div 4 as string)) digest", "10 n_bytes")
    found = warc.with_kept_copy(pages)
    assert found.count() == 5000
    assert found.where("digest = 'crowd' and kept.page_id = 4998").count() == 1667
    assert found.where("digest <> 'crowd' and kept.page_id div 4 <> page_id div 4").count() == 0
