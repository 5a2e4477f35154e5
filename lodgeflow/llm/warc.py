"""Web archives (WARC 1.1): writing pages as records, reading records, assembling captures."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
PIECE_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, "
    "refers_to string, payload_digest string, content_type string, http_headers string, payload binary"
)


def _lines(*headers: tuple[str, Column]) -> Column:
    """Header lines, without those whose value is null."""
    return F.concat_ws("", *[F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)) for name, value in headers])


def _record(kind: Column, record_id: Column, content_type: str, block: Column, *headers: tuple[str, Column]) -> Column:
    top = _lines(
        ("WARC-Type", kind),
        ("WARC-Record-ID", record_id),
        *headers,
        ("Content-Type", F.lit(content_type)),
        ("Content-Length", F.octet_length(block).cast("string")),
    )
    return F.concat(F.lit(f"WARC/1.1{CRLF}"), top, F.lit(CRLF), block)


def _urn(*parts: Column) -> Column:
    digest = F.md5(F.to_json(F.array(*[p.cast("string") for p in parts])))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archives(
    pages: DataFrame,
    path: str,
    date: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    least_shared_bytes: int = 100,
    records_per_file: int = 15_000,
) -> None:
    """Write a response, a request and a metadata record for each page to gzipped archives at `path`.

    Of pages with equal payloads of at least `least_shared_bytes`, the one with
    the smallest id is written in full; the others become revisit records that
    refer to it. The page's id is kept in the metadata record. A null payload is
    empty, and a null url has no target. Rows without an id are always written in
    full. Repeated rows are written as often as they come. `date` is the capture
    time, as `2024-01-31T12:00:00Z`.
    """
    payload = F.coalesce(F.col(html_column), F.lit(""))
    page = pages.select(
        F.col(id_column).alias("page"),
        F.regexp_replace(url_column, r"[\r\n]", "").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("bytes"),
        F.sha2(payload, 256).alias("digest"),
    )
    first = (
        page.where((F.col("bytes") >= least_shared_bytes) & F.col("page").isNotNull())
        .groupBy("digest")
        .agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .select("digest", "first")
    )
    rows = page.join(first, "digest", "left").withColumn("again", F.coalesce(F.col("page") > F.col("first"), F.lit(False)))
    response = _urn(F.lit("response"), F.col("page"), F.col("digest"))
    original = F.when(F.col("again"), _urn(F.lit("response"), F.col("first"), F.col("digest")))
    at = [("WARC-Target-URI", F.col("url")), ("WARC-Date", F.lit(date))]
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("bytes").cast("string"),
        F.lit(CRLF * 2),
    )
    host = F.regexp_extract("url", r"://([^/?#]*)", 1)
    target = F.regexp_extract("url", r"://[^/?#]*([^#]*)", 1)
    asked = F.concat(F.lit("GET "), F.coalesce(target, F.lit("")), F.lit(f" HTTP/1.1{CRLF}Host: "), F.coalesce(host, F.lit("")), F.lit(CRLF * 2))
    records = F.array(
        _record(
            F.when(F.col("again"), "revisit").otherwise("response"),
            response,
            "application/http; msgtype=response",
            F.concat(http, F.when(F.col("again"), "").otherwise(F.col("payload"))),
            *at,
            ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
            ("WARC-Refers-To", original),
            ("WARC-Profile", F.when(F.col("again"), REVISIT_PROFILE)),
        ),
        _record(
            F.lit("request"), _urn(F.lit("request"), F.col("page"), F.col("digest")), "application/http; msgtype=request", asked,
            *at, ("WARC-Concurrent-To", response),
        ),
        _record(
            F.lit("metadata"), _urn(F.lit("metadata"), F.col("page"), F.col("digest")), "application/warc-fields",
            _lines(("page", F.col("page").cast("string"))), *at, ("WARC-Concurrent-To", response),
        ),
    )
    (
        rows.select(F.explode(records).alias("record"))
        .write.option("lineSep", CRLF * 2)
        .option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def _inflated(data: bytes) -> Iterator[bytes]:
    """The content of an archive piece by piece, gzipped as a whole, record by record or not at all."""
    zipped, member = data[:2] == b"\x1f\x8b", None
    for start in range(0, len(data), PIECE_BYTES):
        piece = data[start : start + PIECE_BYTES]
        if not zipped:
            yield piece
            continue
        while piece:
            if member is None:
                piece = piece.lstrip(b"\0")
                if not piece:
                    break
                member = zlib.decompressobj(wbits=31)
            yield member.decompress(piece)
            piece = member.unused_data
            if member.eof:
                member = None
    if member is not None:
        raise ValueError("an archive is cut off")


class _Stream:
    """Bytes that arrive in pieces; only what has not been taken yet is held."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.held, self.at = pieces, bytearray(), 0

    def more(self) -> bool:
        piece = next(self.pieces, None)
        if piece is None:
            return False
        del self.held[: self.at]
        self.at = 0
        self.held += piece
        return True

    def take(self, size: int) -> bytes:
        while len(self.held) - self.at < size:
            if not self.more():
                raise ValueError("an archive is cut off")
        self.at += size
        return bytes(self.held[self.at - size : self.at])

    def take_until(self, mark: bytes) -> bytes:
        """What comes before `mark`; the mark is taken too."""
        searched = 0
        while (found := self.held.find(mark, self.at + searched)) < 0:
            searched = max(0, len(self.held) - self.at - len(mark) + 1)
            if not self.more():
                raise ValueError("an archive is cut off")
        return self.take(found - self.at + len(mark))[: -len(mark)]

    def skip_line_ends(self) -> bool:
        """Pass over empty lines; whether anything is left."""
        while True:
            while len(self.held) - self.at < 2:
                if not self.more():
                    return len(self.held) > self.at
            if self.held[self.at : self.at + 2] != b"\r\n":
                return True
            self.at += 2


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive, gzipped or not, their payloads split from HTTP headers."""
    stream = _Stream(_inflated(data))
    while stream.skip_line_ends():
        version, _, lines = stream.take_until(b"\r\n\r\n").decode("utf-8", "replace").partition(CRLF)
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record where one should begin: {version[:40]!r}")
        headers: dict[str, list[str]] = {}
        for line in re.sub(r"\r\n[ \t]+", " ", lines).split(CRLF):
            name, _, value = line.partition(":")
            headers.setdefault(name.strip().lower(), []).append(value.strip())
        block, http = stream.take(int(headers["content-length"][0])), None
        one = lambda name, h=headers: h.get(name, [None])[0]
        if (one("content-type") or "").startswith("application/http"):
            top, _, block = block.partition(b"\r\n\r\n")
            http = top.decode("utf-8", "replace")
        yield {
            "record_id": one("warc-record-id"),
            "record_type": one("warc-type"),
            "target_uri": one("warc-target-uri"),
            "date": one("warc-date"),
            "concurrent_to": headers.get("warc-concurrent-to", []),
            "refers_to": one("warc-refers-to"),
            "payload_digest": one("warc-payload-digest"),
            "content_type": one("content-type"),
            "http_headers": http,
            "payload": block,
        }


def read_archives(spark: SparkSession, path: str, most_bytes: int = 16_000_000) -> DataFrame:
    """One row per record of the archives at `path`, gzipped or plain.

    Each archive is read by one task and must fit in its memory as it is stored; it
    is inflated piece by piece. Records are passed on in batches of about `most_bytes`
    of payload.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, pa.list_(pa.string()) if n == "concurrent_to" else pa.binary() if n == "payload" else pa.string())
             for n in re.findall(r"(\w+) (?:array<)?(?:string|binary)", RECORD_SCHEMA)]
        )
        for batch in batches:
            for i in range(batch.num_rows):
                rows, size = [], 0
                for record in parse_records(batch.column(0)[i].as_py()):
                    rows.append(record)
                    size += len(record["payload"])
                    if size >= most_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,warc,txt}").load(path)
    return files.select("content").mapInArrow(run, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per response or revisit record, with its request and metadata records.

    Partners are found through `concurrent_to`, named by either side. `request`
    and `metadata` are structs of the partner's columns, or null where there is
    none; of several, the one with the smallest id is taken. Repeated captures
    stay. Records of other types are left out.
    """
    is_capture = F.col("record_type").isin("response", "revisit")
    captures = records.where(is_capture)
    partners = records.where(F.col("record_type").isin("request", "metadata"))
    named = captures.select(F.col("record_id").alias("capture"), F.explode("concurrent_to").alias("partner"))
    linked = partners.select(F.explode("concurrent_to").alias("capture"), F.struct("record_id", *_others(partners)).alias("partner"))
    back = named.join(partners, named["partner"] == partners["record_id"]).select(
        "capture", F.struct("record_id", *_others(partners)).alias("partner")
    )
    together = (
        linked.unionByName(back)
        .groupBy("capture")
        .agg(*[F.min(F.when(F.col("partner.record_type") == kind, F.col("partner"))).alias(kind) for kind in ("request", "metadata")])
    )
    return captures.join(together, captures["record_id"] == together["capture"], "left").drop("capture")


def _others(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "record_id"]
