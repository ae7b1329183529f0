"""WARC archives written and read by Spark tasks, with an index of byte ranges.

Writing yields one index row for each record: the archive, the record's offset and length,
its URL and payload digest.  Reading starts from the index: any selection of its rows is
sorted by place, and neighbouring records are fetched with one read.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelake.session import work_dir

#: Payloads shorter than this are stored again instead of being referred to.
SHARED_BYTES = 1000
#: Bytes between two records that are read along rather than skipped, and the longest read.
GAP, READ = 64 << 10, 8 << 20
_PAGE = "urn:page:"
_INDEX = "page_id long, url string, archive string, offset long, length long, record_type string, payload_digest string"
_RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit record that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{f'urn:uuid:{uuid.uuid4()}' if page is None else f'{_PAGE}{page}'}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_PAGE}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress("\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str | None = None, date: str = "1970-01-01T00:00:00Z", id_column: str = "page_id",
                   url: str = "url", payload: str = "html") -> DataFrame:
    """Write a record for each page below ``path`` and return the index, itself stored there.

    Of pages with equal payloads of ``SHARED_BYTES`` or more, the one with the largest id
    is a response and the others revisit it.  A null payload is empty.  Pages without an id
    are always responses, as are all that share the largest id.  An archive that a failed
    task leaves behind is in no index row.  ``path`` must not exist yet; by default it is a
    fresh folder below the shared checkpoint folder.
    """
    path = path or work_dir(pages.sparkSession, "warc")
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url).alias("url"), body.alias("payload"), F.sha1(body).alias("digest"))
    copies = rows.where(F.length("payload") >= SHARED_BYTES).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(copies, "digest", "left").select("page_id", "url", "payload", "digest", F.when(F.col("page_id") < F.col("keeper"), F.col("keeper")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = pa.fs.FileSystem.from_uri(path)
        out, at, name = None, 0, f"part-{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None:
                    files.create_dir(f"{folder}/archives")
                    out = files.open_output_stream(f"{folder}/archives/{name}", compression=None)
                data = _record(*(row[c] for c in ("page_id", "url", "payload", "digest", "refers_to")), date)
                out.write(data)
                index.append((row["page_id"], row["url"], name, at, len(data), "response" if row["refers_to"] is None else "revisit", row["digest"]))
                at += len(data)
            if index:
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*index), kinds)], [f.split()[0] for f in _INDEX.split(", ")])
        if out is not None:
            out.close()

    rows.mapInArrow(write, _INDEX).withColumn("archive", F.concat(F.lit(f"{path}/archives/"), "archive")).write.parquet(f"{path}/index")
    return pages.sparkSession.read.schema(_INDEX).parquet(f"{path}/index")


def _parse(data: bytes) -> tuple:
    text = zlib.decompress(data, wbits=31)
    head, _, rest = text.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    page = lambda name: int(value[len(_PAGE) + 1:-1]) if (value := fields.get(name, "")).startswith(f"<{_PAGE}") else None
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, size, digest, page("WARC-Refers-To"), payload if kind == "response" else None


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records of the given index rows: headers, the payload's size and digest, and the payload.

    ``payload`` is null for revisits; their size and digest are those of the full payload.
    A payload that does not match its digest fails the job.
    """
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = index.select("archive", "offset", "length").repartitionByRange(parts, "archive", "offset").sortWithinPartitions("archive", "offset")

    def fetch(archive: str, spans: list[tuple[int, int]]) -> pa.RecordBatch:
        files, name = pa.fs.FileSystem.from_uri(archive)
        start = spans[0][0]
        with files.open_input_file(name) as file:
            data = file.read_at(spans[-1][0] + spans[-1][1] - start, start)
        rows = [_parse(data[a - start:a - start + n]) for a, n in spans]
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [f.split()[0] for f in _RECORD.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, spans = None, []
        for batch in batches:
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if spans and (name != archive or offset > spans[-1][0] + spans[-1][1] + GAP or offset + length - spans[0][0] > READ):
                    yield fetch(archive, spans)
                    spans = []
                archive = name
                spans.append((offset, length))
        if spans:
            yield fetch(archive, spans)

    return places.mapInArrow(read, _RECORD)
