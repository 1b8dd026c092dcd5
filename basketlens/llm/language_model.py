"""Scoring texts with an n-gram model learned from the same corpus.

The model is a weighted backoff automaton. Its states are the word sequences
(up to `order` words) that occur in the training texts. From a state, a word
that was seen after it leads on with the sequence's own probability; any other
word first takes the failure arc to the state with one word less, at the cost
of that arc's weight. The path of a text starts behind an end sign and ends
with one.

Probabilities are smoothed with a Dirichlet prior: of the n-grams that follow
a context seen c times, `prior` counts are spread like the next shorter model.
Single words give up a part of their counts, set from the number of words seen
once and twice, to the one class of words that training never saw.

How the counts travel: texts are dealt into blocks. Each block asks for the
counts of its distinct n-grams, sorted by hash, and adds its own training
counts. Each range of hashes is summed in one task, which answers every block
with the totals in the order asked. So a frequent word costs a range one entry
per block, and no model is held in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import crc_remainder, pieces, read_table
from basketlens.llm.words import chain, slices, word_hashes

ONE = np.uint64(1)
END = np.uint64(0xE4E)
ASKED = "block long, gram int, range int, keys binary, counts binary"
TOLD = "block long, gram int, range int, counts binary, tokens long, types long, once long, twice long"
SCORED = "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _sequences(texts: pa.Array, order: int):
    """N-gram hashes of a run of texts.

    Slot 0 of every text is the end sign before it. Returns the hashes for
    1..order words, which of them lie whole in their text, and each text's
    number of slots.
    """
    words, counts = word_hashes(texts)
    slots = counts + 2
    stops = np.cumsum(slots)
    single = np.full(int(slots.sum()), END, np.uint64)
    inner = np.ones(len(single), bool)
    inner[stops - 1] = inner[stops - slots] = False
    single[inner] = words & ~ONE
    place = np.arange(len(single)) - np.repeat(stops - slots, slots)
    grams, whole = [single], [place > 0]
    for n in range(1, order):
        longer = np.zeros_like(single)
        longer[1:] = chain(grams[-1][:-1], single[1:]) & ~ONE
        grams.append(longer)
        whole.append(place >= n)
    return grams, whole, slots


def _distinct(block: pa.Table, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct n-grams of a block with their training counts, for 1..order words."""
    seen: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(order)]
    text, train = block["text"].combine_chunks(), block["train"].to_numpy().astype(np.uint64)
    for at, run in slices(text, 2 << 20):
        grams, whole, slots = _sequences(run, order)
        learn = np.repeat(train[at : at + len(run)], slots)
        for n in range(order):
            # The lowest bit, which no hash uses, says whether the place is one to learn from.
            keys = np.sort((grams[n] | learn)[whole[n]])
            first = np.flatnonzero(np.r_[True, keys[1:] >> ONE != keys[:-1] >> ONE])[: len(keys)]
            seen[n].append((keys[first] & ~ONE, np.add.reduceat(keys & ONE, first)))
    return [_summed(*map(np.concatenate, zip(*parts))) if len(parts) > 1 else parts[0] for parts in seen]


def _places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of every wanted hash in sorted distinct hashes that hold them all."""
    bits = len(keys).bit_length() + 1
    shift = np.uint64(64 - bits)
    at = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << shift)[wanted >> shift]
    late = np.flatnonzero(keys[at] != wanted)
    while len(late):
        at[late] += 1
        late = late[keys[at[late]] != wanted[late]]
    return at


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])[: len(keys)]
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _packed(values: np.ndarray) -> bytes:
    """Equal byte places together, which shuffles compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64)[:, 0]


def _range_cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of `ranges` equal ranges of hashes begins and ends in sorted keys."""
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    return np.r_[0, np.searchsorted(keys, edges), len(keys)]


def _asking(order: int, ranges: int):
    def ask(block: pa.Table) -> pa.Table:
        name, rows = block["block"][0].as_py(), []
        for n, (keys, counts) in enumerate(_distinct(block, order)):
            cuts = _range_cuts(keys, ranges)
            rows += [(name, n, r, _packed(np.diff(keys[a:b], prepend=np.uint64(0))), _packed(counts[a:b])) for r, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                        names=["block", "gram", "range", "keys", "counts"])
    return ask


def _tell(asked: pa.Table) -> pa.Table:
    """Adds up what all blocks asked of one range and answers each in its own order."""
    keys = [np.cumsum(_unpacked(k), dtype=np.uint64) for k in asked["keys"].to_pylist()]
    flat = np.concatenate(keys)
    counts = np.concatenate([_unpacked(c) for c in asked["counts"].to_pylist()])
    distinct, totals = _summed(flat, counts)
    answers = [_packed(totals[np.searchsorted(distinct, k)]) for k in keys]
    n = len(keys)
    figures = [int(totals.sum()), int((totals > 0).sum()), int((totals == 1).sum()), int((totals == 2).sum())]
    return pa.table([asked["block"], asked["gram"], asked["range"], pa.array(answers, pa.binary()),
                     *[pa.array([f] * n, pa.int64()) for f in figures]],
                    names=["block", "gram", "range", "counts", "tokens", "types", "once", "twice"])


def _traversal(order: int, prior: float):
    def score(block: pa.Table, told: pa.Table) -> pa.Table:
        if not block.num_rows:
            return pa.table([[]] * 6, schema=_scored_schema())
        rank = np.lexsort((told["range"].to_numpy(), told["gram"].to_numpy()))
        gram, answers = told["gram"].to_numpy(), told["counts"].to_pylist()
        known = [np.concatenate([_unpacked(answers[i]) for i in rank if gram[i] == n]) for n in range(order)]
        tokens, types, once, twice = (int(told[c].to_numpy()[gram == 0].sum()) for c in ("tokens", "types", "once", "twice"))
        given_up = once / (once + 2 * twice) if twice else 0.5
        keys = [k for k, _ in _distinct(block, order)]
        out = []
        for _, run in slices(block["text"].combine_chunks(), 2 << 20):
            grams, whole, slots = _sequences(run, order)
            count = [np.zeros(len(grams[0]), np.uint64) for _ in range(order)]
            for n in range(order):
                asked = whole[n] | (n == 0)
                count[n][asked] = known[n][_places(keys[n], grams[n][asked])]
            c, scored = count[0].astype(float), whole[0]
            weight = np.where(c > 0, c - given_up, max(given_up * types, 1)) / max(tokens, 1)
            for n in range(1, order):
                context = np.r_[0.0, count[n - 1][:-1].astype(float)] * whole[n]
                weight = (count[n] + prior * weight) / (context + prior)
            base = np.log10((c + 1) / (tokens + types + 1))
            starts = np.cumsum(slots) - slots
            add = lambda x: np.add.reduceat(x * scored, starts)
            out.append((slots - 1, add(count[0] > 0).astype(np.int64), np.full(len(slots), tokens), add(base), add(np.log10(weight))))
        return pa.table([block["id"], *[np.concatenate(c) for c in zip(*out)]], schema=_scored_schema())
    return score


def _scored_schema() -> pa.Schema:
    return pa.schema([("id", pa.int64()), *[(c, pa.int64()) for c in ("n_tokens", "n_known", "train_tokens")],
                      ("base_score", pa.float64()), ("score", pa.float64())])


def score_texts(docs: DataFrame, key: str, text: str, train: Column, order: int = 2, prior: float = 8.0,
                block_bytes: int = 9 << 20, range_bytes: int = 18 << 20) -> DataFrame:
    """Log10 probability of every text under the model of the texts where `train` holds.

    Returns one row per row of `docs`: `id` (the key), `n_tokens` (words and
    the end), `n_known` (of them, seen in training), `train_tokens`,
    `base_score` (single words, one added to each count) and `score`. A null
    text counts as empty: it has the end alone. A null `train` counts as
    false. Repeated rows are learned and scored each; other columns are not
    read. With no training text every word has the unseen class's weight.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    blocks, ranges = pieces(docs, "text", block_bytes), pieces(docs, "text", range_bytes)
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    asked = dealt.groupBy("block").applyInArrow(_asking(order, ranges), ASKED)
    told = asked.groupBy("range", "gram").applyInArrow(_tell, TOLD)
    return dealt.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(_traversal(order, prior), SCORED)


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """Scores all documents with a model of six sevenths of them; the rest is marked held_out."""
    docs = read_table(spark, source, "documents")
    scored = score_texts(docs, "doc_id", "text", crc_remainder("doc_id", 7) != 2)
    return scored.select(F.col("id").alias("doc_id"), (crc_remainder("id", 7) == 2).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")
