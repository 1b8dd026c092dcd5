"""Finding benchmark items, edited ones too, in training texts.

Rare word sequences of an item are its seeds: of every few consecutive ones, the
one that the whole corpus has least often. So any stretch copied without change
holds a seed, and common phrases start no search. Around every seed that a text
holds, a Smith-Waterman alignment of words scores how much of the item is there,
with words replaced, added or left out.

The items are a stated set that goes to every task in blocks of bounded size;
texts are never moved or cut.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import read_table, tidy
from basketlens.llm.words import PUNCTUATION, chain, slices, word_hashes

BLOCK_BYTES = 16 << 20
"""Text of the items that are sent to all tasks at once."""
FOUND = "item long, score double, first_word long, last_word long, item_words long"


def _grams(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the `size` words from each place on, and whether they lie in one text."""
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    grams = words[: len(words) - size + 1]
    for i in range(1, size):
        grams = chain(grams, words[i : len(words) - size + 1 + i])
    text = np.repeat(np.arange(len(counts)), counts)
    return grams, text[: len(grams)] == text[size - 1 :]


class Known:
    """Sorted hashes with a bitmap before them, which turns most others away."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.bits = np.zeros(1 << 22, bool)
        self.bits[self.hashes >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known hashes, and their numbers."""
        at = np.flatnonzero(self.bits[hashes >> np.uint64(42)])
        number = np.minimum(np.searchsorted(self.hashes, hashes[at]), max(len(self.hashes) - 1, 0))
        real = self.hashes[number] == hashes[at] if len(self.hashes) else np.zeros(0, bool)
        return at[real], number[real]


@dataclass
class Items:
    """Words of the benchmark items of one block, one after another."""

    names: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def _items(names: list[int], texts: list[str | None]) -> Items:
    words, counts = word_hashes(pa.array([t or "" for t in texts], pa.string()), PUNCTUATION)
    return Items(np.array(names), words, np.cumsum(counts) - counts, counts)


def _gram_counts(docs: DataFrame, known: Known, size: int) -> np.ndarray:
    """How often the corpus has each known word sequence."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @tidy
    def count(batches):
        found = np.zeros(len(shared.value.hashes), np.int64)
        for batch in batches:
            for _, run in slices(batch.column("text"), 4 << 20):
                grams, whole = _grams(*word_hashes(run, PUNCTUATION), size)
                found += np.bincount(shared.value.find(grams[whole])[1], minlength=len(found))
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"gram": some, "n": found[some]})

    counts = np.zeros(len(known.hashes), np.int64)
    for row in docs.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[row["gram"]] = row["n"]
    return counts


def _seeds(items: Items, docs: DataFrame, size: int, stretch: int) -> tuple[Known, list[np.ndarray]]:
    """Seeds, and for each the items' places (in `items.words`) that have it."""
    grams, whole = _grams(items.words, items.lengths, size)
    at = np.flatnonzero(whole)
    known = Known(grams[at])
    number = np.searchsorted(known.hashes, grams[at])
    often = _gram_counts(docs, known, size)[number]
    text = np.repeat(np.arange(len(items.lengths)), items.lengths)[at]
    chosen = np.zeros(len(at), bool)
    place = np.arange(len(at))
    begins = np.searchsorted(text, text)
    ends = np.searchsorted(text, text, "right")
    for i in place:
        if i == begins[i] or i + stretch <= ends[i]:
            window = slice(i, min(i + stretch, ends[i]))
            if not chosen[window][often[window] == often[window].min()].any():
                chosen[i + int(often[window].argmin())] = True
    seeds = Known(grams[at[chosen]])
    owners: list[list[int]] = [[] for _ in seeds.hashes]
    for where, seed in zip(at[chosen].tolist(), np.searchsorted(seeds.hashes, grams[at[chosen]]).tolist()):
        owners[seed].append(where)
    return seeds, [np.array(o) for o in owners]


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman alignment of two word sequences: score, first and last aligned place in `text`.

    An equal word counts 1; a replaced, added or missing one takes 1 off.
    """
    place = np.arange(len(text) + 1)
    row, origin = np.zeros(len(text) + 1, np.int64), place.copy()
    best = (0, 0, -1)
    for word in item:
        step = np.where(text == word, 1, -1)
        options = np.stack([row[:-1] + step, row[1:] - 1, np.zeros(len(text), np.int64)])
        way = options.argmax(axis=0)
        new = np.r_[0, options.max(axis=0)]
        came = np.r_[0, np.choose(way, [origin[:-1], origin[1:], place[1:]])]
        # Added words: the best value to the left, less one for each step.
        lifted = new + place
        leader = np.maximum.accumulate(np.where(lifted >= np.maximum.accumulate(lifted), place, 0))
        origin, row = came[leader], new[leader] - (place - leader)
        top = int(row.argmax())
        if row[top] > best[0]:
            best = (int(row[top]), int(origin[top]), top - 1)
    return best


def find_items(docs: DataFrame, key: str, text: str, benchmark: DataFrame, item: str, item_text: str,
               seed_words: int = 3, stretch: int = 3, min_share: float = 0.5, min_words: int = 8) -> DataFrame:
    """Benchmark items that texts hold, one row per text and item.

    `score` is the alignment's score divided by the item's words: 1 for a whole
    copy. Items score `min_share` at least, and `min_words` words (or all, in
    shorter items). `first_word` and `last_word` number the aligned words of the
    text from 0; words are runs without ASCII punctuation, case aside. Null or
    wordless texts and items match nothing, items of fewer than `seed_words`
    words neither. Rows with equal keys are searched each.
    """
    searched = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = searched.select("key").schema
    for field in FOUND.split(", "):
        schema = schema.add(*field.split())
    sized = benchmark.select(F.col(item).cast("long").alias("item"), F.col(item_text).alias("text"), F.octet_length(item_text).alias("bytes"))
    blocks = max(1, -(-(sized.agg(F.sum("bytes")).first()[0] or 0) // BLOCK_BYTES))
    result = None
    for block in range(blocks):
        rows = sized.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item").collect()
        items = _items([r["item"] for r in rows], [r["text"] for r in rows])
        seeds, owners = _seeds(items, searched, seed_words, stretch)
        shared = docs.sparkSession.sparkContext.broadcast((items, seeds, owners))
        found = searched.mapInArrow(_search(shared, seed_words, min_share, min_words), schema)
        result = found if result is None else result.unionByName(found)
    return result.withColumnsRenamed({"key": key, "item": item})


def _search(shared, size: int, min_share: float, min_words: int):
    @tidy
    def search(batches):
        items, seeds, owners = shared.value
        for batch in batches:
            found = []
            for at, run in slices(batch.column("text"), 4 << 20):
                words, counts = word_hashes(run, PUNCTUATION)
                stops = np.cumsum(counts)
                grams, whole = _grams(words, counts, size)
                places, seed = seeds.find(grams)
                real = whole[places]
                found += [(at + doc, *hit) for doc, hit in _aligned(items, owners, words, stops, places[real], seed[real], min_share, min_words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array([f[0] for f in found], pa.int64())),
                 *[pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.int64()), 1)]],
                ["key", *[f.split()[0] for f in FOUND.split(", ")]])
    return search


def _aligned(items: Items, owners, words, stops, places, seeds, min_share, min_words):
    """Best alignment of each text with each item whose seeds it holds."""
    windows: dict[tuple[int, int], list[list[int]]] = {}
    texts = np.searchsorted(stops, places, "right")
    for place, seed, doc in zip(places.tolist(), seeds.tolist(), texts.tolist()):
        begin = int(stops[doc - 1]) if doc else 0
        for where in owners[seed].tolist():
            one = int(np.searchsorted(items.starts + items.lengths, where, "right"))
            length = int(items.lengths[one])
            start = place - (where - int(items.starts[one]))
            low, high = max(begin, start - length // 2), min(int(stops[doc]), start + length + length // 2)
            known = windows.setdefault((doc, one), [])
            if known and low <= known[-1][1]:
                known[-1][0], known[-1][1] = min(low, known[-1][0]), max(high, known[-1][1])
            else:
                known.append([low, high])
    for (doc, one), ranges in windows.items():
        item = items.words[items.starts[one] : items.starts[one] + items.lengths[one]]
        score, first, last = max((align_at(item, words, low, high) for low, high in ranges), key=lambda x: (x[0], -x[1]))
        if score >= max(min_share * len(item), min(min_words, len(item))):
            begin = int(stops[doc - 1]) if doc else 0
            yield doc, (int(items.names[one]), score / len(item), first - begin, last - begin, len(item))


def align_at(item: np.ndarray, words: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    score, first, last = align(item, words[low:high])
    return score, first + low, last + low


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Documents that hold benchmark items, whole or edited."""
    return find_items(read_table(spark, source, "documents"), "doc_id", "text", read_table(spark, source, "benchmark"), "item_id", "text")
