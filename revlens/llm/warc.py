"""Writing pages as sharded WARC archives, and reading them back.

Records are sorted by page into shards whose limits depend on the data alone, so another
run writes the same files. A task rolls to a new file when the compressed size is
reached. Files appear under temporary names, are moved to their own when complete, and
count only once the manifest lists them, so a lost executor leaves nothing half-written.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLES_PER_SHARD = 60
# Shorter payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
DATE = "2026-01-01T00:00:00Z"
MANIFEST = "shard int, file string, records long, bytes long, sha256 string, first_page long, last_page long"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{digest}')}>"


def record(page: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None) -> bytes:
    """One record with fresh headers. A revisit (``payload`` is None) has the HTTP head alone."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page}")
    head = {"WARC-Type": "response" if payload is not None else "revisit", "WARC-Record-ID": record_id(page, digest),
            "WARC-Date": DATE, "WARC-Target-URI": target, "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block), "WARC-Payload-Digest": f"sha256:{digest}",
            "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Page-ID": "" if page is None else page}
    if payload is None:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(refers_to, digest), "Refers-To-Page": refers_to}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


class _File:
    """An archive being written under a temporary name."""

    def __init__(self, folder: str, shard: int, number: int):
        self.fs, self.folder = FileSystem.from_uri(folder)
        self.shard, self.name = shard, f"{shard:06d}-{number:04d}.warc.gz"
        self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
        self.out, self.sha = self.fs.open_output_stream(self.temporary, compression=None), hashlib.sha256()
        self.records, self.bytes, self.first, self.last = 0, 0, None, None

    def add(self, data: bytes, page: int | None) -> None:
        member = gzip.compress(data, 6, mtime=0)
        self.out.write(member)
        self.sha.update(member)
        self.records, self.bytes, self.last = self.records + 1, self.bytes + len(member), page
        self.first = page if self.first is None else self.first

    def finish(self) -> dict:
        self.out.close()
        self.fs.move(self.temporary, f"{self.folder}/{self.name}")
        return {"shard": self.shard, "file": self.name, "records": self.records, "bytes": self.bytes,
                "sha256": self.sha.hexdigest(), "first_page": self.first, "last_page": self.last}


def _with_shards(pages: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Adds ``shard``: ranges of page_id with about ``shard_bytes`` of payload each."""
    total, rows = pages.agg(F.sum("payload_bytes"), F.count(F.lit(1))).first()
    shards = max(1, -(-(total or 0) // shard_bytes))
    drawn = F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < min(1.0, SAMPLES_PER_SHARD * shards / max(rows, 1)) * (1 << 30)
    sample = pages.where(drawn & F.col("page_id").isNotNull()).select("page_id").distinct()
    ids = np.sort(np.array([r[0] for r in sample.collect()], dtype=np.int64))  # some 60 numbers a shard
    limits = np.unique(ids[[len(ids) * k // shards for k in range(1, shards)]]) if len(ids) else ids

    @F.arrow_udf("int")
    def shard_of(page: pa.Array) -> pa.Array:
        known = pc.fill_null(page, -(2**63)).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(limits, known, side="right"), pa.int32())

    return pages.withColumn("shard", shard_of("page_id")), len(limits) + 1


def write_archive(pages: DataFrame, folder: str, shard_bytes: int = 32 << 20, roll_bytes: int = 8 << 20) -> DataFrame:
    """Writes ``page_id``, ``url`` and ``html`` of ``pages`` as WARC files and returns the manifest.

    Of records with equal payloads of at least 100 bytes, the one with the smallest page_id
    is a response and the others revisit it; rows that repeat that page_id are responses
    too. A null html is an empty payload, a null page_id is kept, other columns are ignored.
    ``folder`` must be new and on storage that every executor reaches.
    """
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path, recursive=True)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.cast("binary").alias("payload"),
                        F.sha2(html.cast("binary"), 256).alias("digest"), F.octet_length(html).cast("long").alias("payload_bytes"))
    repeated = (rows.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    sharded, shards = _with_shards(rows, shard_bytes)
    # Payloads move once: a row that only tells what a page refers to is sorted in front of that page.
    nothing = F.lit(None)
    marks = (sharded.join(repeated, "digest").where(~F.col("page_id").eqNullSafe(F.col("first")))
             .select("shard", "page_id", "digest", nothing.cast("string").alias("url"), nothing.cast("long").alias("payload_bytes"),
                     F.col("first").alias("refers_to"), nothing.cast("binary").alias("payload")))
    pages_only = sharded.select("shard", "page_id", "digest", "url", "payload_bytes", nothing.cast("long").alias("refers_to"), "payload")
    placed = (marks.unionByName(pages_only).repartitionById(shards, F.col("shard"))
              .sortWithinPartitions("shard", "page_id", "digest", F.desc_nulls_last("refers_to"), "url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, number, done, marked = None, 0, [], None
        for batch in batches:
            for row in zip(*batch.columns):
                shard, page, digest, url, size, refers_to, payload = (x.as_py() for x in row)
                if refers_to is not None:
                    marked = page, digest, refers_to
                    continue
                if marked and marked[:2] == (page, digest):
                    refers_to, payload = marked[2], None
                if file and (file.shard != shard or file.bytes >= roll_bytes):
                    done.append(file.finish())
                    number, file = (number + 1 if file.shard == shard else 0), None
                file = file or _File(folder, shard, number)
                file.add(record(page, url, payload, size, digest, refers_to), page)
        if file:
            done.append(file.finish())
        yield pa.RecordBatch.from_pylist(done, pa.schema([
            ("shard", pa.int32()), ("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()),
            ("sha256", pa.string()), ("first_page", pa.int64()), ("last_page", pa.int64())]))

    placed.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            head[name] = value.strip()
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        yield head, block


def read_archive(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """The records of all files in the manifest, with the payload as ``html`` on request.

    Each stored payload is hashed again; one that doesn't fit its header ends the job.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    names = [f.split()[0] for f in RECORDS.split(", ")] + ["html"] * payloads
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()] + [pa.string()] * payloads

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(folder)
        for name in (n for b in batches for n in b.column(0).to_pylist()):
            rows, held = [], 0
            with fs.open_input_stream(f"{path}/{name}", compression=None) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20) as stream:
                for head, block in read_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                    stored = head["WARC-Type"] == "response"
                    if stored and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in {name}: {head['WARC-Record-ID']}")
                    size = len(payload) if stored else int(http.rpartition(b": ")[2])
                    page, to = head["Page-ID"], head.get("Refers-To-Page")
                    rows.append((int(page) if page else None, head["WARC-Target-URI"], head["WARC-Type"], size, digest,
                                 int(to) if to else None, *[payload.decode() if stored else None] * payloads))
                    held += len(payload) * payloads
                    if len(rows) == 5000 or held > 16 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(
        read, RECORDS + ", html string" * payloads)
