"""Write web pages as WARC archives, deterministically, and read them back.

Pages are cut into shards by ranges of their id and sorted in each shard. One
task writes a shard as gzipped records and starts a new file when one has
reached ``file_bytes`` compressed. Files get temporary names; only those that
the manifest of the finished tasks lists are renamed, so what a lost or
repeated task leaves behind never counts. The same pages always give the same
bytes. The folder must be a path or URI that every executor can write to.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.workers import ship_package
from chainlens.session import materialize

FILE_BYTES = 1_000_000_000
SHARD_BYTES = 32_000_000
DATE = "2025-01-01T00:00:00Z"
MANIFEST = "name string, temporary string, records bigint, bytes bigint, sha256 string"
RECORDS = ("file string, record_type string, page_id bigint, url string, refers_to bigint, payload_digest string, "
           "payload_bytes bigint, payload binary")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, fields: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a gzip member; the same input gives the same bytes."""
    head = {"WARC-Type": kind, **fields, "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
            "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    """A page's response record, or a revisit of the page ``refers_to`` that has the same payload."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = sha1_base32(payload)

    def name(page):
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page}/{digest}')}>"

    fields = {"WARC-Record-ID": name(page_id), "WARC-Date": DATE,
              "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else f"urn:page:{page_id}",
              "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}"}
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if refers_to is None:
        return record("response", fields, http + payload)
    return record("revisit", fields | {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": name(refers_to), "Refers-To-Page-ID": str(refers_to)}, http)


def mark_revisits(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """``page_id, url, html, refers_to``: the page with the same payload and the largest id, null for that page itself.

    Payloads shorter than ``min_revisit_bytes`` never refer to others.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1(F.encode("html", "UTF-8"))
    copies = (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy(digest.alias("digest"))
              .agg(F.max("page_id").alias("last_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    # Written out, so that a payload with very many copies can be split in the join.
    copies = materialize(copies, "payload-copies")
    return (rows.withColumn("own_digest", digest).join(copies, F.col("own_digest") == F.col("digest"), "left")
            .select("page_id", "url", "html",
                    F.when(~F.col("page_id").eqNullSafe(F.col("last_id")), F.col("last_id")).alias("refers_to")))


def shard_of(pages: DataFrame, shard_bytes: int):
    """A column with the number of a page's shard: ranges of ids with about ``shard_bytes`` of html each.

    Borders come from the ids whose hash is divisible by a number that leaves about
    100 ids for each shard: few in number, and the same in every run.
    """
    size = pages.agg(F.sum(F.octet_length("html")).alias("bytes"), F.count(F.lit(1)).alias("n")).first()
    shards = max(1, -(-(size.bytes or 0) // shard_bytes))
    some = pages.select("page_id").where(F.pmod(F.xxhash64("page_id"), F.lit(max(1, size.n // (100 * shards)))) == 0)
    ids = sorted(r.page_id for r in some.where("page_id IS NOT NULL").distinct().collect())
    borders = sorted({ids[len(ids) * k // shards] for k in range(1, shards)}) if ids else []
    page = F.coalesce("page_id", F.lit(-1 << 63))
    shard = F.size(F.filter(F.array(*map(F.lit, borders)).cast("array<bigint>"), lambda border: border <= page))
    return shard.alias("shard"), len(borders) + 1


def write_warc(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES,
               min_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``page_id, url, html`` in ``folder`` and return the manifest: one row for each file.

    Other columns are ignored. A null html counts as empty, a null url becomes
    ``urn:page:<id>``, repeated rows are written as often as they occur, and an
    empty table gives an empty manifest. The manifest is written last, as the
    Parquet table ``manifest`` in the folder: without it the archive isn't complete.
    """
    spark = pages.sparkSession
    ship_package(spark)
    shard, shards = shard_of(pages, shard_bytes)
    rows = mark_revisits(pages, min_revisit_bytes).select(shard, "*")
    rows = rows.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "page_id", "url", "html")
    store, path = open_folder(folder)
    own = f"{path}/_temporary-{uuid.uuid4().hex[:12]}"
    store.create_dir(own, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        there, _ = open_folder(folder)
        attempt, out, shard, number, done = uuid.uuid4().hex[:12], None, None, 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or row["shard"] != shard or out["bytes"] >= file_bytes:
                    number = number + 1 if row["shard"] == shard else 0
                    shard = row["shard"]
                    done += close(out)
                    name = f"pages-{shard:06d}-{number:04d}.warc.gz"
                    out = {"name": name, "temporary": f"{own}/{name}.{attempt}", "records": 0, "bytes": 0}
                    out |= {"file": there.open_output_stream(out["temporary"], compression=None), "sha256": hashlib.sha256()}
                data = page_record(row["page_id"], row["url"], row["html"], row["refers_to"])
                out["file"].write(data)
                out["sha256"].update(data)
                out["bytes"] += len(data)
                out["records"] += 1
        yield pa.RecordBatch.from_pylist([*done, *close(out)], pa.schema([
            ("name", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()),
            ("sha256", pa.string())]))

    manifest = materialize(rows.mapInArrow(write, MANIFEST), "warc-manifest")

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        there, _ = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if there.get_file_info(row["temporary"]).type != fs.FileType.NotFound:  # else an earlier attempt did it
                    there.move(row["temporary"], f"{path}/{row['name']}")
            yield batch

    manifest.mapInArrow(rename, MANIFEST).drop("temporary").write.parquet(f"{folder}/manifest")
    store.delete_dir(own)
    return spark.read.parquet(f"{folder}/manifest")


def close(out: dict | None) -> list[dict]:
    """Finish a file and give its row of the manifest."""
    if out is None:
        return []
    out.pop("file").close()
    return [out | {"sha256": out["sha256"].hexdigest()}]


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archive's files, one row each; a payload that doesn't match its digest is an error.

    A revisit has no payload of its own: its digest and size are those of the page that it refers to.
    """
    ship_package(spark)
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        there, path = open_folder(folder)
        for batch in batches:
            for name in batch["name"].to_pylist():
                rows, size = [], 0
                with there.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for row in records_of(stream):
                        rows.append({"file": name, **row})
                        size += len(row["payload"] or b"")
                        if size > 8_000_000 or len(rows) >= 5_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("file", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])
    return manifest.select("name").repartition(max(1, manifest.count())).mapInArrow(read, RECORDS)


def records_of(stream) -> Iterator[dict]:
    """Parse a gzipped WARC file record by record."""
    lines = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    while lines.readline():
        fields = dict(_header(lines))
        block = io.BytesIO(lines.read(int(fields["Content-Length"])))
        lines.read(4)
        block.readline()
        http, payload, kind = dict(_header(block)), block.read(), fields["WARC-Type"]
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "response" and sha1_base32(payload) != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
        page, refers_to = fields.get("Page-ID"), fields.get("Refers-To-Page-ID")
        yield {"record_type": kind, "page_id": page and int(page), "url": fields["WARC-Target-URI"],
               "refers_to": refers_to and int(refers_to), "payload_digest": digest,
               "payload_bytes": int(http["Content-Length"]), "payload": payload if kind == "response" else None}


def _header(lines) -> Iterator[tuple[str, str]]:
    while (line := lines.readline().decode().rstrip("\r\n")):
        name, _, value = line.partition(": ")
        yield name, value
