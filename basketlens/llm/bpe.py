"""Byte-pair encoding of whole texts, and back.

The tokenizer is read from a `tokenizer.json` of the kind that lower-cases,
splits on a pattern, maps bytes to letters and marks the end of each word. Each
distinct word is merged once: the symbols of many words lie in one flat array,
and each round looks up all neighbouring pairs by binary search in the sorted
pair keys and merges, in every word at once, the pair of the lowest rank.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import read_table, tidy, tokenizer_file

KNOWN_WORDS = 250_000
"""Encoded words a worker keeps; beyond that it keeps the half it met first, which are mostly the frequent ones."""

_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+"


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable ones for themselves, the rest from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Bpe:
    """Merge table and vocabulary of one tokenizer."""

    def __init__(self, definition: str):
        whole = json.loads(definition)
        model, end = whole["model"], whole["model"]["end_of_word_suffix"]
        vocabulary = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        self.names = [""] * (max(*vocabulary.values(), *self.special.values()) + 1)
        for name, i in [*vocabulary.items(), *self.special.items()]:
            self.names[i] = name
        self.size = len(self.names)
        letters = byte_letters()
        self.inner = np.array([vocabulary.get(c, -1) for c in letters])
        self.last = np.array([vocabulary.get(c + end, -1) for c in letters])
        pairs = [(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs])
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        self.known: dict[str, bytes] = {}

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; pairs that don't merge get the number of merges."""
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.rank_of[at], len(self.keys))

    def merge(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as little-endian unsigned 32-bit integers."""
        raw = [w.encode() for w in words]
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum([len(w) for w in raw])
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        word = np.repeat(np.arange(len(raw)), np.diff(ends, prepend=0))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        never = len(self.keys)
        while len(symbols):
            rank = np.full(len(symbols), never)
            rank[:-1] = np.where(word[:-1] == word[1:], self.ranks(symbols[:-1], symbols[1:]), never)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[first, len(word)])
            best = np.repeat(np.minimum.reduceat(rank, first), lengths)
            over = best == never
            if over.any():
                done.append((word[over], symbols[over]))
                symbols, word, rank, best = (x[~over] for x in (symbols, word, rank, best))
            joins = (rank == best) & (len(symbols) > 0)
            # In a run of overlapping pairs (aaa) every second one, from the left, is merged.
            starts = joins & ~np.r_[False, joins[:-1]][: len(joins)]
            place = np.arange(len(joins))
            joins &= (place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0
            symbols[joins] = self.merged[rank[joins]]
            stay = ~np.r_[False, joins[:-1]][: len(joins)]
            symbols, word = symbols[stay], word[stay]
        order = np.argsort(np.concatenate([w for w, _ in done]), kind="stable")
        ids = np.concatenate([s for _, s in done])[order].astype("<u4").tobytes()
        cuts = 4 * np.cumsum(np.bincount(np.concatenate([w for w, _ in done]), minlength=len(raw)))
        return [ids[a:b] for a, b in zip([0, *cuts.tolist()], cuts.tolist())]

    def words(self, text: str) -> list[str]:
        """The parts of a text that are encoded each on its own; special tokens stay whole."""
        found: list[str] = []
        for part in self.splitter.split(text) if "<|" in text else [text]:
            if part in self.special:
                found.append(part)
            else:
                part = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                found += self.finder.findall(part.lower())
        return found

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.finder = regex.compile(_WORD)
        run: list[list[str]] = []
        held = 0
        for i, text in enumerate(texts):
            run.append(self.words(text))
            held += len(run[-1])
            if held > 200_000 or i == len(texts) - 1:
                yield from self._encoded(run)
                run, held = [], 0

    def _encoded(self, run: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > KNOWN_WORDS:
            self.known = dict(islice(self.known.items(), KNOWN_WORDS // 2))
        self.known.update({name: np.array(i, "<u4").tobytes() for name, i in self.special.items()})
        new = list(set().union(*run).difference(self.known))
        if new:
            self.known.update(zip(new, self.merge(new)))
        for words in run:
            yield b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _columns_added(df: DataFrame, column: str, new: dict[str, tuple[str, pa.DataType]], work) -> DataFrame:
    """`df` with columns whose values `work` makes, list by list, from another one's."""
    schema = df.drop(*new).schema
    kept = list(schema.names)
    for name, (kind, _) in new.items():
        schema = schema.add(name, kind)

    @tidy
    def batches(parts):
        for part in parts:
            for at in range(0, len(part), 2000):
                some = part.slice(at, 2000)
                values = [pa.array(v, arrow) for v, (_, arrow) in zip(work(some.column(column).to_pylist()), new.values())]
                yield pa.RecordBatch.from_arrays([*[some.column(n) for n in kept], *values], [*kept, *new])

    return df.mapInArrow(batches, schema)


def _model(df: DataFrame, tokenizer: str):
    with open(tokenizer, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(Bpe(file.read()))


def encode_texts(docs: DataFrame, text: str, tokenizer: str, ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Adds the token ids of a text as one binary of little-endian unsigned 32-bit integers.

    `tokenizer` is the path of the definition. `decoded` names a column for the
    text that the ids stand for, if wanted. Null and empty texts get no ids. All
    other columns and all rows stay; columns named like the new ones are
    replaced.
    """
    model = _model(docs, tokenizer)

    def work(texts):
        coded = list(model.value.encode([t or "" for t in texts]))
        return [coded, map(model.value.decode, coded)] if decoded else [coded]

    new = {ids: ("binary", pa.binary())} | ({decoded: ("string", pa.string())} if decoded else {})
    return _columns_added(docs, text, new, work)


def decode_ids(docs: DataFrame, ids: str, tokenizer: str, text: str = "decoded") -> DataFrame:
    """Adds the text of token ids: the tokens' names with one space between them."""
    model = _model(docs, tokenizer)
    return _columns_added(docs, ids, {text: ("string", pa.string())}, lambda rows: [[model.value.decode(r or b"") for r in rows]])


def document_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Encodes and decodes every document; returns the token count and digests of ids and decoded text."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return encode_texts(docs, "text", tokenizer_file(), decoded="decoded").select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
