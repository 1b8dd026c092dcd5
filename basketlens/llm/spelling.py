"""Spelling variants: words one letter apart, grouped under their most frequent form.

Two words at edit distance 1 agree in one half: the edit leaves either the first
or the last letters alone. The letters of the other half, as a multiset, differ
in at most two places of its binary vector (the second "e" is a place of its
own). So the places are dealt into parts, and every choice of parts that may
differ gives a signature of the rest. Words that share one are compared in full.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import tidy
from basketlens.llm.words import slices
from basketlens.session import cut_lineage

LETTER = "[A-Za-z\u00C0-\u00FF]"


def lower_ascii(text: str) -> str:
    """The text with A-Z, and no other letters, in lower case."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, text: str, min_letters: int, min_count: int) -> DataFrame:
    """`word` and its number `n` over all texts, for words of enough letters that occur often enough.

    Words are the longest runs of letters; only A-Z count as their lower-case
    letters. Null and empty texts have none. Words are counted in the tasks
    first, so a frequent word is sent once per task and run of texts.
    """
    word = re.compile(f"{LETTER}{{{min_letters},}}")

    @tidy
    def count(batches):
        for batch in batches:
            for _, some in slices(batch.column(0), 4 << 20):
                found = Counter(word.findall(lower_ascii("\n".join(filter(None, some.to_pylist())))))
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _rest(letters: str, parts: int) -> list[str]:
    """The places of a multiset of letters, dealt into parts."""
    out, last, seen = [""] * parts, "", 0
    for letter in sorted(letters):
        seen = seen + 1 if letter == last else 1
        out[(ord(letter) + seen) % parts] += letter
        last = letter
    return out


def signatures(word: str, longer: bool) -> Iterator[str]:
    """Signatures of a word as one side of a pair: the longer one, or the other.

    Words that differ in one letter share a signature either way round.
    """
    for shorter, parts, differ in ((len(word), 4, 2), (len(word) - longer, 2, 1)):
        half = shorter // 2
        for side, same, other in (("<", word[:half], word[half:]), (">", word[len(word) - half :], word[: len(word) - half])):
            places = _rest(other, parts)
            for left_out in combinations(range(parts), differ):
                yield f"{differ}{shorter}{side}{same}|" + "|".join(["*" if i in left_out else p for i, p in enumerate(places)])


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every pair of distinct words at edit distance 1: `word`, `n`, `near`, `near_n`."""
    def signed(longer: bool, word: str, n: str) -> DataFrame:
        def sign(batches):
            for batch in batches:
                for at in range(0, len(batch), 5_000):
                    some = batch.slice(at, 5_000)
                    found = [[xxhash.xxh3_64_intdigest(s) - (1 << 63) for s in signatures(w, longer)] for w in some.column(0).to_pylist()]
                    place = np.repeat(np.arange(len(found)), [len(f) for f in found])
                    yield pa.RecordBatch.from_arrays([pa.array(chain.from_iterable(found), pa.int64()), *some.take(pa.array(place)).columns], ["signature", word, n])

        return words.select("word", "n").mapInArrow(sign, f"signature long, {word} string, {n} long")

    apart = F.length("word") - F.length("near")
    pairs = signed(True, "word", "n").join(signed(False, "near", "near_n"), "signature").filter(
        ((apart == 1) | (apart == 0) & (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    ways = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways)).distinct()


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The form that each word is a variant of: `word`, `form`, `root`, `n`, `n_near`, `form_n`.

    `words` has each `word` once, with its number `n`. `form` is the most frequent
    word at edit distance 1 (the first in code-point order on ties) if it occurs
    at least `ratio` times as often, else null. `root` follows forms to the last.
    Null words are left out, and other columns aren't read.
    """
    words = cut_lineage(words.filter("word IS NOT NULL").select("word", "n"))
    best = F.min(F.struct(-F.col("near_n"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    enough = -F.col("best.col1") >= ratio * F.col("n")
    found = cut_lineage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.col1")).alias("form_n")))
    # Every step up multiplies the count by `ratio` at least, and every join below doubles the steps taken.
    most = found.agg(F.max("n") / F.greatest(F.min("n"), F.lit(1))).first()[0] or 1
    roots = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, math.log(most, ratio)) + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
