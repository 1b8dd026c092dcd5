"""Web archives (WARC 1.1) written in shards, and read back.

Records are sorted by id and cut into shards of about equal size at bounds that
depend on the data alone, so the same pages always give the same files. Each
record is a gzip member of its own, and a file ends when its compressed size
reaches the limit. Tasks write under temporary names and report what they wrote;
only the files of successful attempts get their final names, and the manifest,
written last, makes them count. A lost executor leaves nothing but temporary
files, which the commit removes.

Of records with the same payload the one with the largest id holds it; the
others are `revisit` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import read_table
from basketlens.session import checkpoint_dir

CELLS = 1 << 14
"""Equal ranges of ids whose sizes are counted to place the shard bounds; a range is never cut."""
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WRITTEN = "shard long, roll long, temporary string, records long, bytes long, first long, last long"
READ = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"


def _record_id(key: int | None) -> str:
    return f"<urn:record:{'' if key is None else key}>"


def _key(record_id: str) -> int | None:
    key = record_id.rpartition(":")[2].rstrip(">")
    return int(key) if key else None


def warc_record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. The HTTP header tells the payload's length in revisits too."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    sha1 = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(key), "WARC-Date": date,
              "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": sha1(payload), "WARC-Block-Digest": sha1(block)}
    if url is not None:
        fields["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers_to)}
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _shards(pages: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Adds the shard of every row, from 0 in the order of ids, and their number."""
    low, high = pages.agg(F.min("id"), F.max("id")).first()
    low, width = low or 0, max(1, -(-((high or 0) - (low or 0) + 1) // CELLS))
    cell = F.coalesce(F.floor((F.col("id") - low) / width), F.lit(0))
    sizes = {r["cell"]: r["n"] for r in pages.groupBy(cell.alias("cell")).agg(F.sum(F.octet_length("payload") + 500).alias("n")).collect()}
    rows, shard, held = [], 0, 0
    for at in sorted(sizes):
        if held and held + (sizes[at] or 0) > shard_bytes:
            shard, held = shard + 1, 0
        held += sizes[at] or 0
        rows.append((at, shard))
    if not rows:
        return pages.withColumn("shard", F.lit(0).cast("long")), 1
    places = pages.sparkSession.createDataFrame(rows, "cell long, shard long")
    return pages.withColumn("cell", cell).join(F.broadcast(places), "cell").drop("cell"), shard + 1


def _repeats(pages: DataFrame, least: int) -> DataFrame:
    """`id` and `refers_to` of every row whose payload, of `least` bytes or more, a larger id has too."""
    digests = pages.filter(F.octet_length("payload") >= least).select("id", F.sha1(F.col("payload").cast("binary")).alias("digest"))
    holders = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return digests.join(holders, "digest").filter("id <> refers_to").select("id", "refers_to").distinct()


def write_archives(pages: DataFrame, key: str, url: str, payload: str, path: str, date: str = "1970-01-01T00:00:00Z",
                   least: int = 1000, shard_bytes: int = 32 << 20, file_bytes: int = 256 << 20) -> None:
    """Writes one record per row under the folder `path`, a URI that pyarrow can open and all executors share.

    A null payload counts as empty and a null url is left out. Rows with equal
    ids are written each. `least` is the size from which equal payloads are
    stored once, `file_bytes` the compressed size at which a file ends.
    """
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"), F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    repeats = _repeats(rows, least).select("id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("payload"), "refers_to")
    # A row that names the holder comes just before the pages of its id, so no join moves the payloads.
    merged, shards = _shards(rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(repeats), shard_bytes)
    ordered = merged.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "id", F.col("payload").isNotNull())
    files, root = pyarrow.fs.FileSystem.from_uri(path)
    scratch = f"temporary-{uuid.uuid4().hex}"
    files.create_dir(f"{root}/{scratch}", recursive=True)

    def write(batches):
        store, root = pyarrow.fs.FileSystem.from_uri(path)
        out, about, done, holder = None, None, [], (None, None)

        def close():
            out.close()
            done.append(tuple(about))

        for batch in batches:
            for shard, one, address, text, refers_to in zip(*[batch.column(c).to_pylist() for c in ("shard", "id", "url", "payload", "refers_to")]):
                if text is None:
                    holder = (one, refers_to)
                    continue
                if out is None or about[0] != shard or about[4] >= file_bytes:
                    roll = about[1] + 1 if about and about[0] == shard else 0
                    if out is not None:
                        close()
                    name = f"{scratch}/{shard:06d}-{roll:04d}-{uuid.uuid4().hex}"
                    out, about = store.open_output_stream(f"{root}/{name}", compression=None), [shard, roll, name, 0, 0, one, one]
                record = warc_record(one, address, text.encode("utf-8", "replace"), holder[1] if holder[0] == one and one is not None else None, date)
                out.write(record)
                about[3], about[4], about[6] = about[3] + 1, about[4] + len(record), one
        if out is not None:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string() if i == 2 else pa.int64()) for i in range(7)],
                                         [f.split()[0] for f in WRITTEN.split(", ")])

    manifest = []
    for row in sorted(ordered.mapInArrow(write, WRITTEN).collect()):
        name = f"pages-{row['shard']:06d}-{row['roll']:04d}.warc.gz"
        files.move(f"{root}/{row['temporary']}", f"{root}/{name}")
        manifest.append({"file": name} | {k: row[k] for k in ("records", "bytes", "first", "last")})
    with files.open_output_stream(f"{root}/{scratch}/manifest") as out:
        out.write("".join(json.dumps(m) + "\n" for m in manifest).encode())
    files.move(f"{root}/{scratch}/manifest", f"{root}/manifest.jsonl")
    files.delete_dir(f"{root}/{scratch}")


def warc_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a compressed archive."""
    source = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    while line := source.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, source.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the files that the manifest names.

    `payload_bytes` and `payload_digest` (SHA-1, hexadecimal) are those of the
    full payload, in revisits too, whose own `payload` is null. A stored payload
    that doesn't match its digest raises an error.
    """
    store, root = pyarrow.fs.FileSystem.from_uri(path)
    with store.open_input_stream(posixpath.join(root, "manifest.jsonl")) as file:
        names = [(json.loads(line)["file"],) for line in file.read().decode().splitlines()]

    def read(batches):
        store, root = pyarrow.fs.FileSystem.from_uri(path)
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], [f.split()[0] for f in READ.split(", ")])
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for fields, block in warc_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length:")[2])
                    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    whole = fields["warc-type"] == "response"
                    if whole and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                        raise ValueError(f"{name}: payload of {fields['warc-record-id']} is damaged")
                    refers_to = None if whole else _key(fields["warc-refers-to"])
                    rows.append((_key(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], refers_to, size, digest,
                                 payload.decode() if whole else None))
                    held += len(payload)
                    if held > 8 << 20 or len(rows) >= 5000:
                        yield pack(rows)
                        rows, held = [], 0
            yield pack(rows)

    files = spark.createDataFrame(names, "file string")
    return files.repartition(max(1, len(names))).mapInArrow(read, READ)


def page_archives(spark: SparkSession, source: str) -> DataFrame:
    """Writes all pages to web archives and returns every record as read back."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, source, "pages"), "page_id", "url", "html", path)
    return read_archives(spark, path).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
