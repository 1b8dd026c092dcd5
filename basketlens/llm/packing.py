"""Documents packed into training sequences of one length.

Texts are encoded, cut where they exceed a sequence, and placed by the
sum-of-squares rule: of all open sequences (and a new one), a piece goes where
the squared numbers of open sequences per free space sum up to the least
afterwards. That keeps a stock of every free space, so later pieces find one
that they fill.

Each task packs runs of its own texts, long pieces first. The few sequences that
a run leaves open are then packed among each other, over all tasks.
"""

from __future__ import annotations

import math
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import pieces, read_table, tidy, tokenizer_file
from basketlens.llm.token_files import shared_encoder
from basketlens.llm.words import slices
from basketlens.session import checkpoint_dir, cut_lineage

RUN_TOKENS = 8 << 20
"""Tokens that a task holds and packs at once."""

BROADCAST_ROWS = 1_000_000
"""Up to so many moved sequences are sent to every task."""


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and how full each sequence gets.

    Pieces are taken from the longest to the shortest, equal ones in their order.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)  # open sequences per free space
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    n = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        before, after = count[size:], count[: capacity - size + 1]
        # Moving a sequence from one free space to another changes the sum by 2 (after - before + 1);
        # a full sequence is no longer open, and a new one comes from nowhere.
        change = 2 * (after - before + 1)
        change[0] = 1 - 2 * before[0]
        change[before == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * after[-1] + 1 if size < capacity else 0
        space = size + int(change.argmin())
        if space == capacity:
            chosen, n = n, n + 1
        else:
            chosen = free[space].pop()
            count[space] -= 1
        sequence[i], offset[i] = chosen, capacity - space
        if space > size:
            free[space - size].append(chosen)
            count[space - size] += 1
    return sequence, offset, np.bincount(sequence, lengths, n).astype(np.int64)


def _cut(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of texts with so many ids: text, number within it, and length."""
    parts = -(-counts // capacity)
    owner = np.repeat(np.arange(len(counts)), parts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    return owner, number, np.minimum(capacity, counts[owner] - number * capacity)


def _merge_open(packed: DataFrame, capacity: int) -> DataFrame:
    """Where sequences that aren't full go when packed among each other: `sequence`, `target`, `shift`."""
    left = packed.filter(F.col("filled") < capacity).select("sequence", "filled").distinct()
    groups = max(1, math.ceil(left.count() / 200_000))

    def join(batches):
        table = pa.Table.from_batches(batches, pa.schema([("sequence", pa.int64()), ("filled", pa.int64())])).sort_by("sequence")
        if len(table):
            names = table["sequence"].to_numpy()
            into, shift, _ = place(table["filled"].to_numpy(), capacity)
            first = np.zeros(into.max() + 1, np.int64)
            first[into[shift == 0]] = names[shift == 0]  # a merged sequence keeps the name of its first part
            yield pa.RecordBatch.from_pydict({"sequence": names, "target": first[into], "shift": shift})

    return left.repartition(groups, F.xxhash64("sequence")).mapInArrow(join, "sequence long, target long, shift long")


def pack_documents(docs: DataFrame, key: str, text: str, tokenizer: str, path: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Encodes and packs every text; returns one row per piece, with its ids and its place.

    Columns: `key`, `piece` (from 0), `start` (ids of the text before it), `ids`,
    `length`, `sequence` and `offset` (its place there). Each text ends with
    `end_id`; null and empty texts have that id alone. Only texts longer than
    `capacity` are cut, into full pieces and a rest. Pieces fill their sequence
    from 0 without gaps. Rows with equal or null keys are documents of their own;
    other columns are not read. The encoded pieces are written under `path`, which
    must not exist, so that no text is encoded twice.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def packed(run, first):
        keys, ids, counts = (np.concatenate(c) if i else pa.concat_arrays(c) for i, c in enumerate(zip(*run)))
        owner, number, length = _cut(counts, capacity)
        sequence, offset, filled = place(length, capacity)
        bounds = np.r_[0, np.cumsum(length)].astype(np.int32)
        columns = {"key": keys.take(pa.array(owner)), "piece": number.astype(np.int32), "start": number * capacity,
                   "ids": pa.ListArray.from_arrays(bounds, ids), "length": length,
                   "sequence": first + sequence, "offset": offset, "filled": filled[sequence]}
        return pa.RecordBatch.from_pydict(columns), len(filled)

    @tidy
    def encode(batches):
        encoder = shared_encoder(definition.value)
        first, run, held = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for at, some in slices(batch.column("text"), 4 << 20):
                ids, counts = encoder.encode(some, end_id)
                run.append((batch.column("key").slice(at, len(some)), ids, counts))
                held += len(ids)
                if held >= RUN_TOKENS:
                    out, used = packed(run, first)
                    yield from (out.slice(i, 2000) for i in range(0, len(out), 2000))
                    first, run, held = first + used, [], 0
        if run:
            out, _ = packed(run, first)
            yield from (out.slice(i, 2000) for i in range(0, len(out), 2000))

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    schema = "key long, piece int, start long, ids array<int>, length long, sequence long, offset long, filled long"
    rows.coalesce(pieces(rows, "text", 16 << 20)).mapInArrow(encode, schema).write.parquet(path)
    written = docs.sparkSession.read.schema(schema).parquet(path)
    moved = cut_lineage(_merge_open(written, capacity))
    if moved.count() <= BROADCAST_ROWS:  # else both sides are shuffled by sequence
        moved = F.broadcast(moved)
    return written.join(moved, "sequence", "left").select(
        "key", "piece", "start", "ids", "length", F.coalesce("target", "sequence").alias("sequence"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: each piece's place and the checksum of its ids."""
    path = f"{checkpoint_dir(spark)}/packed-{uuid.uuid4().hex}"
    packed = pack_documents(read_table(spark, source, "documents"), "doc_id", "text", tokenizer_file(), path)
    kept = ["key", "piece", "start", "length", "sequence", "offset"]

    def sums(batches):
        for batch in batches:
            ids = batch.column("ids")
            data, cuts = np.ascontiguousarray(ids.values.to_numpy()).view(np.uint8), 4 * ids.offsets.to_numpy().astype(np.int64)
            crc = [zlib.crc32(data[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(crc, pa.int64())], [*kept, "crc"])

    return packed.mapInArrow(sums, "key long, piece int, start long, length long, sequence long, offset long, crc long").select(
        F.col("key").alias("doc_id"), "piece", "start", "length", F.col("crc").alias("ids_crc32"), F.col("sequence").alias("sequence_id"), "offset")
