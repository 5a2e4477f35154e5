import gzip
import hashlib
import time

import pytest

from lodgeflow.llm import jobs
from lodgeflow.llm.warc import assemble_captures, parse_records, read_archives, write_archives


def test_round_trip(spark, scratch):
    shared, tricky = "é<p>" * 50, "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 4
    pages = [(3, "http://h/x?q#f", shared), (1, "http://h/y", shared), (2, None, shared), (4, "http://h/\r\nz", tricky), (5, "u", None), (6, "u", ""),
             (7, "u", "short"), (8, "u", "short"), (None, "u", shared), (9, "big", "long " * 100_000), (7, "u", "short")]
    df = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    write_archives(df, f"{scratch}/a", "2024-01-01T00:00:00Z", records_per_file=5)
    rows = assemble_captures(read_archives(spark, f"{scratch}/a")).collect()
    assert len(rows) == len(pages)
    assert all(r["request"]["record_type"] == "request" and r["metadata"]["record_type"] == "metadata" for r in rows)
    page = lambda r: int(bytes(r["metadata"]["payload"]).split(b": ")[1]) if r["metadata"]["payload"] else None
    got = {page(r): r for r in rows}
    assert [i for i, r in got.items() if r["record_type"] == "revisit"] and {i for i, r in got.items() if r["record_type"] == "revisit"} == {2, 3}
    assert got[2]["refers_to"] == got[3]["refers_to"] == got[1]["record_id"]
    for i, _, html in pages:
        if i not in (2, 3):
            assert bytes(got[i]["payload"]).decode() == (html or "")
        assert got[i]["payload_digest"] == "sha256:" + hashlib.sha256((html or "").encode()).hexdigest()
    assert got[4]["target_uri"] == "http://h/z" and got[2]["target_uri"] is None


def test_archives_of_others():
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <r>\r\nWARC-Target-URI: a\r\n  b\r\nContent-Length: 5\r\n\r\n\xff\r\n\r\n\r\n\r\n"
    assert [r["payload"] for r in parse_records(record * 2)] == [b"\xff\r\n\r\n"] * 2
    assert next(parse_records(record))["target_uri"] == "a b"
    with pytest.raises(ValueError, match="cut off"):
        list(parse_records(record[:-8]))


def test_records_gzipped_one_by_one_and_links_from_the_response(spark, scratch):
    def record(kind, own, *headers):
        lines = "".join(f"{h}\r\n" for h in (f"WARC-Type: {kind}", f"WARC-Record-ID: {own}", *headers, "Content-Length: 1"))
        return gzip.compress(f"WARC/1.1\r\n{lines}\r\nx\r\n\r\n".encode())

    with open(f"{scratch}/one.warc.gz", "wb") as out:
        out.write(record("warcinfo", "i") + record("response", "r", "WARC-Concurrent-To: q") + record("request", "q") + record("response", "s"))
    got = {r["record_id"]: r for r in assemble_captures(read_archives(spark, scratch)).collect()}
    assert got["r"]["request"]["record_id"] == "q" and got["r"]["metadata"] is None and got["s"]["request"] is None and len(got) == 2


def test_time_grows_with_the_number_of_records():
    def seconds(records):
        bodies = (f"page {i} " * 200 for i in range(records))
        archive = b"".join(gzip.compress(f"WARC/1.1\r\nContent-Length: {len(b)}\r\n\r\n{b}\r\n\r\n".encode(), 1) for b in bodies)
        start = time.perf_counter()
        assert sum(1 for _ in parse_records(archive + b"\0" * 9)) == records
        return time.perf_counter() - start

    assert seconds(50_000) < 30 * max(seconds(5_000), 0.1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_pages(spark, data_dir, folder):
    pages = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{folder}/pages.parquet").select("page_id", "html").collect()]
    first, want = {}, {}
    for i, html in sorted(pages):
        data = (html or "").encode()
        digest = hashlib.sha256(data).hexdigest()
        original = first.setdefault(digest, i) if len(data) >= 100 else i
        want[i] = (len(data), digest, *(("response", None) if original == i else ("revisit", original)))
    assert {r[0]: tuple(r)[1:] for r in jobs.archived_pages(spark, f"{data_dir}/{folder}").collect()} == want
