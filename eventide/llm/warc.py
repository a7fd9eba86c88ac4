"""WARC archives of web pages, written and read by all executors.

Records are range-sorted by page id.  Every shard is written in order to files that roll
over at a compressed size.  Shard borders depend on the data alone, so the same pages always
give the same files.  Files are written under temporary names; the rows that Spark
commits name the files of the attempts that count, these are renamed, and the manifest comes
last.  An archive without a manifest is not complete.

Of pages with the same payload, the one with the largest id holds it and the others refer
to it, as long as the payload is not tiny.  Paths may be on any store that
``pyarrow.fs`` reaches from the executors.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.prefix import Prefix, running_aggregate
from eventide.session import materialize

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_SCHEMA = "shard int, file int, temporary string, name string, records long, bytes long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload string, payload_bytes long, "
    "payload_digest string, refers_to long"
)
BATCH_BYTES = 1 << 23


def open_store(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pa.fs.FileSystem.from_uri(path)


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a page that refers to another keeps only its HTTP headers."""
    payload = (html or "").encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(33, 127)))),
        "Page-Id": page_id,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers_to), "Refers-To-Page": refers_to}
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple]:
    """The rows of ``RECORD_SCHEMA`` in one uncompressed archive; checks every payload."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"a record should begin here, not {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        head, _, payload = block.partition(b"\r\n\r\n")
        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"]
        if kind == "response" and _digest(payload) != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
        page, other = fields.get("Page-Id"), fields.get("Refers-To-Page")
        yield (
            page and int(page), fields.get("WARC-Target-URI"), kind,
            payload.decode() if kind == "response" else None,
            int(head.rpartition(b"Content-Length:")[2]),
            base64.b32decode(digest.removeprefix("sha1:")).hex(), other and int(other),
        )


def with_references(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``refers_to``: the largest page id with the same payload, if it is another page."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.withColumns({"size": F.octet_length(payload), "digest": F.sha1(payload)})
    repeated = materialize(  # a stored table's size is known, so Spark can choose the join by it
        keyed.where(F.col("size") >= least_bytes).groupBy(F.col("digest").alias("same"))
        .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1"),
        "repeated-payloads",
    )
    other = F.when(F.col("keeper") != F.col("page_id"), F.col("keeper"))
    joined = keyed.join(repeated, F.col("digest") == F.col("same"), "left")
    return joined.select("page_id", "url", "html", other.alias("refers_to"))


def shard_borders(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """Page ids that divide the pages into shards of about equal size.

    They come from a sample by hash, about a hundred pages for each shard, and so are the same in
    every run.  Spark adds up the sample; only the borders are gathered.
    """
    size = F.octet_length(F.coalesce("html", F.lit(""))).cast("long")
    sized = pages.select("page_id", size.alias("size"))
    rows, total = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = -(-total // shard_bytes)
    if shards < 2:
        return np.zeros(0, np.int64)
    every = max(1, rows // (100 * shards))
    sample = sized.where(F.col("page_id").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0))
    sampled = sample.agg(F.sum("size")).first()[0]
    if not sampled:
        return np.zeros(0, np.int64)
    summed = running_aggregate(sample, [], ["page_id", "size"], {"done": Prefix("sum", F.col("size"))})

    def shard(done: Column) -> Column:
        return F.least(F.floor(done * shards / sampled), F.lit(shards - 1))

    cuts = summed.where(shard(F.col("done") - F.col("size")) < shard(F.col("done"))).select("page_id").distinct()
    return np.sort(cuts.toArrow()["page_id"].to_numpy())


def write_archives(
    pages: DataFrame, path: str, file_bytes: int = 1 << 28, shard_bytes: int = 1 << 29,
    least_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives below a new folder; return the manifest.

    Null payloads are empty ones, and null urls are left out.  Rows with the same id
    and payload are all written.  Payloads below ``least_bytes`` are always written in
    full.  ``date`` is the capture date of all records.
    """
    spark = pages.sparkSession
    store, root = open_store(path)
    if store.get_file_info(root).type != pa.fs.FileType.NotFound:
        raise FileExistsError(path)
    temporary = f"{root}/_temporary-{uuid.uuid4().hex}"
    store.create_dir(temporary, recursive=True)
    borders = shard_borders(pages, shard_bytes)

    @F.arrow_udf("int")
    def shard_of(ids: pa.Array) -> pa.Array:
        found = np.searchsorted(borders, ids.fill_null(np.iinfo(np.int64).min).to_numpy())
        return pa.array(found, pa.int32())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = open_store(path)[0]
        attempt, files, out = uuid.uuid4().hex, [], None
        for batch in batches:
            columns = (batch[c] for c in ("shard", "page_id", "url", "html", "refers_to"))
            for shard, *page in zip(*columns):
                if out is None:
                    name = f"part-{shard.as_py():05d}-{len(files):04d}.warc.gz"
                    files.append([shard.as_py(), len(files), f"{temporary}/{attempt}-{name}", name, 0, 0])
                    out = target.open_output_stream(files[-1][2], compression=None)
                out.write(gzip.compress(record(*(v.as_py() for v in page), date), 6, mtime=0))
                files[-1][4] += 1
                files[-1][5] = out.tell()
                if out.tell() >= file_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        names = [f.split()[0] for f in FILE_SCHEMA.split(", ")]
        kinds = [pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        columns = list(zip(*files)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = open_store(path)[0]
        for batch in batches:
            for old, name in zip(batch["temporary"].to_pylist(), batch["name"].to_pylist()):
                if target.get_file_info(old).type != pa.fs.FileType.NotFound:  # else an earlier try moved it
                    target.move(old, f"{root}/{name}")
            yield batch.drop_columns(["temporary"])

    sorted_pages = (
        with_references(pages.select("page_id", "url", "html"), least_bytes)
        .withColumn("shard", shard_of("page_id")).repartitionById(len(borders) + 1, "shard")
        .sortWithinPartitions("page_id", "url", "html")
    )
    written = materialize(sorted_pages.mapInArrow(write, FILE_SCHEMA), "archive-files")
    final = FILE_SCHEMA.replace("temporary string, ", "")
    written.mapInArrow(rename, final).write.parquet(f"{path}/manifest")
    store.delete_dir(temporary)  # this run's own folder, with files of attempts that failed
    return spark.read.parquet(f"{path}/manifest")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records that the manifest below a folder lists, with the columns of ``RECORD_SCHEMA``.

    A record that refers to another page has no payload, but its size and digest.
    """
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(path)
        for batch in batches:
            for name in batch["name"].to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw:
                    rows, size = [], 0
                    for row in read_records(gzip.GzipFile(fileobj=raw)):
                        rows.append(row)
                        size += len(row[3] or "")
                        if size >= BATCH_BYTES:
                            yield packed(rows)
                            rows, size = [], 0
                    if rows:
                        yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.parquet(f"{path}/manifest")
    spread = files.repartition(max(1, files.count()), "name")
    return spread.mapInArrow(read, RECORD_SCHEMA)
