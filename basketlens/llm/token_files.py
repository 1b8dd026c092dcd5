"""Token ids in ORC files that readers can cut and skip.

Rows lie in ascending order of their key over all files. ORC stores ids with
run-length encoding and keeps, for every stripe and every few thousand rows,
the smallest and largest key and a Bloom filter of the keys: a reader takes
stripes in parallel and passes over those that can't hold a wanted key. Every
row has the number of its file part and the ids before it in that part, so its
place in the whole stream needs only the sums of the parts.
"""

from __future__ import annotations

import json
import os
import string
import uuid
import zlib
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.tables import pieces, read_table, tidy, tokenizer_file
from basketlens.llm.words import flatten, slices
from basketlens.session import checkpoint_dir

KNOWN_WORDS = 600_000
"""Encoded words a worker keeps; beyond that it keeps the half it met first, which are mostly the frequent ones."""

SIGNS = "".join(c for c in string.punctuation if c != "'")
"""Signs that form a unit of their own behind letters; an apostrophe may not."""

LATIN = regex.compile("[A-Za-zÀ-ÖØ-öø-įı-ſ]+")
"""Letters that stay single letters when normalised; the dotted capital I does not."""


class WordEncoder:
    """A public tokenizer that marks word ends and never joins words across white space.

    The library is asked once per distinct word, many words in a call. Letters
    alone are one unit to such a tokenizer, and so are the signs behind them,
    which lets "word" serve "Word," too.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.units = Tokenizer.from_str(self.tokenizer.to_str())  # for words of letters: no need to look for units in them
        self.units.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        self.ends = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends[[i for name, i in self.tokenizer.get_vocab().items() if name.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.letters: dict[str, bool] = {}
        self.spaced = regex.compile(r"\P{White_Space}+")

    @staticmethod
    def _ids(tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<i4")

    def _is_letter(self, sign: str) -> bool:
        """Whether the tokenizer itself takes a character, once normalised, for letters alone."""
        if sign not in self.letters:
            normal = self.tokenizer.normalizer.normalize_str(sign) if self.tokenizer.normalizer else sign
            self.letters[sign] = sign.isalpha() and len(self.tokenizer.pre_tokenizer.pre_tokenize_str(f"a{normal}a")) == 1
        return self.letters[sign]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Words of all texts, empty ones among them, and where each text's words begin and end."""
        data = flatten(texts).data
        if ((data >= 0x1C) & (data <= 0x1F)).any():  # signs that Arrow takes for white space
            words = [self.spaced.findall(t or "") for t in texts.to_pylist()]
            return pa.array([w for some in words for w in some], pa.string()), np.cumsum([0, *map(len, words)])
        split = pc.utf8_split_whitespace(texts.fill_null(""))
        return split.values, split.offsets.to_numpy()

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, each with `end` behind them, and the number of each text's ids."""
        if len(self.known) > KNOWN_WORDS:
            self.known = dict(islice(self.known.items(), KNOWN_WORDS // 2))
        words, bounds = self._words(texts)
        coded = words.dictionary_encode()
        distinct, place = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        self._learn({w for w in distinct if w not in self.known})
        raw = [self.known[w] for w in distinct]
        length = np.array([len(r) // 4 for r in raw], np.int64)
        begin = np.cumsum(length) - length
        length = length[place]
        stops = np.r_[0, np.cumsum(length)]
        ids = np.frombuffer(b"".join(raw), "<i4")[np.arange(stops[-1]) + np.repeat(begin[place] - stops[:-1], length)]
        return np.insert(ids, stops[bounds[1:]], end), np.diff(stops[bounds]) + 1

    def _learn(self, words: set[str]) -> None:
        split, units, other = [], set(), []
        for word in words:
            low = word.lower() if word.isascii() else word
            letters = low.rstrip(SIGNS)
            if letters.isalpha() and (low.isascii() or LATIN.fullmatch(letters) or all(map(self._is_letter, letters))):
                signs = low[len(letters) :]
                units |= {letters, signs} if signs else {letters}
                split.append((word, letters, signs))
            else:
                other.append(word)
        for at in range(0, len(other), 5_000):
            some = other[at : at + 5_000]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update((word, np.array(e.ids, "<i4").tobytes()) for word, e in zip(some, found, strict=True))
        new = list(units.difference(self.known))
        for at in range(0, len(new), 50_000):
            some = new[at : at + 50_000]
            ids = self._ids(self.units, " ".join(some))
            stops = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            raw = ids.tobytes()
            self.known.update(zip(some, (raw[a:b] for a, b in zip([0, *stops], stops)), strict=True))
        known = self.known
        for word, letters, signs in split:
            known[word] = known[letters] + known[signs] if signs else known[letters]


_encoders: dict[str, WordEncoder] = {}


def shared_encoder(definition: str) -> WordEncoder:
    """The encoder that all tasks of one worker use for a tokenizer."""
    return _encoders.get(definition) or _encoders.setdefault(definition, WordEncoder(definition))


def write_token_files(docs: DataFrame, key: str, text: str, tokenizer: str, path: str, end_id: int,
                      part_bytes: int = 32 << 20) -> None:
    """Writes every text's token ids, then `end_id`, to ORC files under `path`, in the order of `key`.

    Columns: `key` (long), `ids` (array of int), `n_ids`, `part` and
    `part_start` (ids before this row in its part). Null and empty texts have
    the end id alone. Rows with equal keys stay, in any order; null keys come
    first. Other columns are not read. `path` must not exist.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    @tidy
    def encode(batches):
        encoder = shared_encoder(definition.value)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, run in slices(batch.column("text"), 4 << 20):
                values, counts = encoder.encode(run, end_id)
                stops = np.cumsum(counts)
                ids = pa.ListArray.from_arrays(np.r_[0, stops].astype(np.int32), values)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(at, len(run)), ids, pa.array(counts), pa.array(np.full(len(run), part)), pa.array(start + stops - counts)],
                    ["key", "ids", "n_ids", "part", "part_start"])
                start += int(stops[-1])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    (rows.repartitionByRange(pieces(rows, "text", part_bytes), "key").sortWithinPartitions("key")
     .mapInArrow(encode, "key long, ids array<int>, n_ids long, part long, part_start long")
     .write.option("orc.bloom.filter.columns", "key").option("orc.create.index", "true")
     .option("orc.row.index.stride", "5000").option("orc.stripe.size", str(16 << 20)).option("compression", "zstd")
     .orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of token files; filters on `key` skip stripes that can't hold it."""
    return spark.read.schema("key long, ids array<int>, n_ids long, part long, part_start long").orc(path)


def part_starts(files: DataFrame) -> DataFrame:
    """Ids before each part: one row per part, from the count column alone."""
    sums = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))


def ids_checksum(files: DataFrame) -> DataFrame:
    """Per row the crc32 of its ids as little-endian 32-bit integers."""
    def sums(batches):
        for batch in batches:
            ids = batch.column("ids")
            values, cuts = np.ascontiguousarray(ids.values.to_numpy()).view(np.uint8), 4 * ids.offsets.to_numpy().astype(np.int64)
            crc = [zlib.crc32(values[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("key", "n_ids", "part", "part_start")], pa.array(crc, pa.int64())],
                                             ["key", "n_ids", "part", "part_start", "ids_crc32"])

    return files.mapInArrow(sums, "key long, n_ids long, part long, part_start long, ids_crc32 long")


def document_token_files(spark: SparkSession, source: str) -> DataFrame:
    """Writes all documents' tokens to ORC files and returns each one's place and checksum as read back."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, source, "documents"), "doc_id", "text", tokenizer_file(), path, end_id=1)
    files = read_token_files(spark, path)
    return ids_checksum(files).join(part_starts(files), "part").select(
        F.col("key").alias("doc_id"), (F.col("before") + F.col("part_start")).alias("start"),
        F.col("n_ids").alias("n_tokens"), "ids_crc32")
