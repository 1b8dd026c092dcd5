"""Near-duplicate groups from SimHash fingerprints.

A fingerprint has a bit set where more than half of the text's shingle hashes
have it. Texts link when their fingerprints differ in few bits, and groups are
what links reach.

Links are found by the generalised pigeonhole principle. The 64 bits are dealt
into parts, bits that vary together into the same one. Part i gets a threshold
t_i, and the sum of all t_i + 1 is one more than the allowed distance. Two
fingerprints within that distance are then within t_i in at least one part, so
it is enough to look up every value within t_i of a fingerprint's own part. A
dynamic program over the estimated number of look-ups and candidates chooses the
thresholds; candidates are compared over all 64 bits.

Equal fingerprints count once throughout, and a look-up value shared by many of
them yields a spanning forest of their links instead of all pairs.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import read_table, tidy
from basketlens.llm.words import SPACES, flatten, slices, word_spans
from basketlens.operators.density import connected_components
from basketlens.session import cut_lineage

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
SMALL_RUN = 256
"""Look-up values with at most so many fingerprints are compared pair by pair."""
CANDIDATE_COST = 0.02
"""Cost of comparing two fingerprints, when storing one under a look-up value costs 1."""


def _shingle_hashes(texts: pa.Array, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of `size` words joined by a space, and each text's number of them."""
    flat = flatten(texts)
    start, end, counts = word_spans(flat)
    keep = ~SPACES[flat.data]
    gaps = end[end < len(keep)]
    gaps = gaps[~keep[gaps]]
    keep[gaps] = True
    joined = LOWER[flat.data]
    joined[gaps] = 0x20
    place = np.cumsum(keep) - 1
    start, end = place[start], place[end - 1] + 1
    shingles = np.where(counts, np.maximum(counts - size + 1, 1), 0)
    first = np.arange(int(shingles.sum())) + np.repeat(np.cumsum(counts) - counts - np.cumsum(shingles) + shingles, shingles)
    last = first + np.repeat(np.minimum(counts, size), shingles) - 1
    raw, digest = joined[keep].tobytes(), xxhash.xxh64_intdigest
    hashes = [digest(raw[a:b], seed) for a, b in zip(start[first].tolist(), end[last].tolist())]
    return np.array(hashes, np.uint64), shingles


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text the bits that more than half of its hashes have; 0 without hashes."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    full = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint64)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        most = 2 * np.add.reduceat(bits, starts, axis=0, dtype=np.uint32).astype(np.int64) > counts[full, None]
        out[full] = np.packbits(most, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int, seed: int = 42) -> DataFrame:
    """`id` and 64-bit `fingerprint` of every text; null, empty and blank texts get 0."""
    @tidy
    def hashed(batches):
        for batch in batches:
            for at, run in slices(batch.column("text")):
                prints = _majority(*_shingle_hashes(run, shingle, seed)).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(run)), pa.array(prints)], ["id", "fingerprint"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(hashed, "id long, fingerprint long")


def _bit_shares(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for every two bits how often both are set."""
    def shares(batches):
        both, n = np.zeros((64, 64)), 0
        for batch in batches:
            raw = np.ascontiguousarray(batch.column("fingerprint").to_numpy()).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            both, n = both + bits.T @ bits, n + len(bits)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(4097), "n": np.r_[both.ravel(), float(n)]})

    rows = prints.select("fingerprint").mapInArrow(shares, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    sums = np.zeros(4097)
    for row in rows:
        sums[row["cell"]] = row["n"]
    return int(sums[-1]), sums[:-1].reshape(64, 64) / max(sums[-1], 1)


def _bit_parts(both: np.ndarray, parts: int) -> list[list[int]]:
    """Deals the bits into parts of nearly equal size, correlated ones together."""
    p = np.diag(both)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both - np.outer(p, p)) / np.outer(spread, spread)
    free, dealt = list(range(64)), []
    for i in range(parts):
        size = len(free) // (parts - i)
        part = [max(free, key=lambda b: related[b, free].sum())]
        free.remove(part[0])
        while len(part) < size:
            part.append(max(free, key=lambda b: related[b, part].sum()))
            free.remove(part[-1])
        dealt.append(sorted(part))
    return dealt


def plan_lookups(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits, each with the threshold that makes the search cheapest.

    The cost of a threshold is the values looked up and stored, and the
    candidates they are expected to meet, from how often each bit is set.
    """
    p = np.diag(both)
    plans = []
    for parts in range(1, distance + 2):
        dealt = _bit_parts(both, parts)
        best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in dealt:
            near = np.array([1.0])  # chance that two fingerprints differ in 0, 1, ... bits of the part
            for q in 2 * p[bits] * (1 - p[bits]):
                near = np.convolve(near, [1 - q, q])
            reached: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in best.items():
                for t in range(-1, distance - spent + 1):
                    values = sum(comb(len(bits), d) for d in range(t + 1))
                    new = cost + n * values + CANDIDATE_COST * n * n * near[: t + 1].sum()
                    if spent + t + 1 not in reached or new < reached[spent + t + 1][0]:
                        reached[spent + t + 1] = (new, [*chosen, t])
            best = reached
        cost, chosen = best[distance + 1]
        plans.append((cost, [(b, t) for b, t in zip(dealt, chosen) if t >= 0]))
    return min(plans, key=lambda x: x[0])[1]


def _lookups(plan: list[tuple[list[int], int]]):
    """Emits every fingerprint under its own value of each part and under those within the threshold."""
    def emit(batches):
        for batch in batches:
            for at in range(0, len(batch), 5000):
                prints = batch.column("fingerprint").slice(at, 5000).to_numpy().view(np.uint64)
                for i, (bits, t) in enumerate(plan):
                    mask = np.uint64(sum(1 << b for b in bits))
                    flips = np.array([sum(1 << b for b in c) for d in range(t + 1) for c in combinations(bits, d)], np.uint64)
                    for some in np.array_split(flips, len(flips) // 200 + 1):
                        value = (prints & mask)[:, None] ^ some
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(value.size, i, np.int8)), pa.array(value.ravel().view(np.int64)),
                             pa.array(np.repeat(prints, len(some)).view(np.int64)), pa.array(np.tile(some == 0, len(prints)))],
                            ["part", "value", "fingerprint", "own"])
    return emit


def _forest(prints: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints which links among them connect, fewer than there are of these."""
    left, found = prints, []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= distance
            if near.any():
                found.append((np.full(int(near.sum()), one, np.uint64), left[near]))
                reached += list(left[near])
                left = left[~near]
    return found


def _linked(distance: int):
    """Links among the fingerprints of each look-up value; values arrive sorted."""
    def runs(part: np.ndarray, value: np.ndarray, prints: np.ndarray, own: np.ndarray):
        first = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (part[1:] != part[:-1])])
        sizes = np.diff(np.r_[first, len(value)])
        behind = np.repeat(first + sizes, sizes) - np.arange(len(value)) - 1  # rows of the run after this one
        at = np.flatnonzero(np.repeat(sizes <= SMALL_RUN, sizes))
        pairs = []
        for step in range(1, SMALL_RUN):
            at = at[behind[at] >= step]
            if not len(at):
                break
            near = at[(np.bitwise_count(prints[at] ^ prints[at + step]) <= distance) & (own[at] | own[at + step])]
            pairs.append((prints[near], prints[near + step]))
        for i in np.flatnonzero(sizes > SMALL_RUN):
            pairs += _forest(np.unique(prints[first[i] : first[i] + sizes[i]]), distance)
        return [np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (zip(*pairs) if pairs else ((), ()))]

    def links(batches):
        held: list[np.ndarray] | None = None
        for batch in batches:
            new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "value", "fingerprint", "own")]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            # The last value may go on in the next batch.
            whole = int(np.flatnonzero(np.r_[True, (held[1][1:] != held[1][:-1]) | (held[0][1:] != held[0][:-1])])[-1]) if len(held[1]) else 0
            if whole:
                yield from out([h[:whole] for h in held])
                held = [h[whole:] for h in held]
        if held and len(held[0]):
            yield from out(held)

    def out(columns):
        part, value, prints, own = columns
        a, b = runs(part, value, prints.view(np.uint64), own)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])
    return links


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (src, dst) between distinct fingerprints at most `distance` bits apart.

    Enough of them to connect all that links connect; not every pair within a
    dense group is listed. `prints` has distinct values in `fingerprint`.
    """
    plan = plan_lookups(*_bit_shares(prints), distance)
    found = prints.select("fingerprint").mapInArrow(_lookups(plan), "part byte, value long, fingerprint long, own boolean")
    return (found.repartition("part", "value").sortWithinPartitions("part", "value")
            .mapInArrow(_linked(distance), "src long, dst long"))


def duplicate_groups(docs: DataFrame, key: str, text: str, shingle: int = 4, distance: int = 4) -> DataFrame:
    """`id`, `fingerprint` and `component` (smallest id of the group) of every text.

    Texts whose fingerprints differ in at most `distance` bits are in one
    group, as are those that such links connect. Texts without words have
    fingerprint 0 and link like any other. Ids must not be null; repeated ids
    give repeated rows.
    """
    prints = cut_lineage(fingerprints(docs, key, text, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    links = fingerprint_links(distinct, distance)
    groups = connected_components(distinct.select(F.col("fingerprint").alias("id")), links)
    named = distinct.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint")
    smallest = named.groupBy("label").agg(F.min("first").alias("component"))
    component = named.join(smallest, "label").select("fingerprint", "component")
    return prints.join(component, "fingerprint").select("id", "fingerprint", "component")


def document_groups(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, four bits."""
    groups = duplicate_groups(read_table(spark, source, "documents"), "doc_id", "text")
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))
