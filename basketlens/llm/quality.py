"""Quality rules whose limits follow each language and source.

Counts of symbols, repeated lines and repeated word windows come from the whole
text. For each language and source, mergeable quantile sketches give the middle
half of every share; a text far above its own kind is dropped. So a source of
tables may have more symbols than one of prose.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import read_table
from basketlens.llm.words import SPACES, chain, flatten, mix, slices, spans, word_spans
from basketlens.session import cut_lineage

SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["symbols", "repeated_lines", "repeated_words", "word_length"]


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(marks)][bounds])


def _counts(texts: pa.Array) -> list[np.ndarray]:
    flat = flatten(texts)
    data, bounds, sums = flat.data, flat.bounds, flat.sums(keep_case=True)
    start, end, n_words = word_spans(flat)
    inside = ~SPACES[data]
    chars = _per_text(inside & (data & 0xC0 != 0x80), bounds)

    # Lines: equal ones of a text get equal keys.
    breaks = np.union1d(np.flatnonzero(data == 0x0A) + 1, bounds)
    first, last = breaks[:-1], breaks[1:]
    filled = np.r_[0, np.cumsum(inside)]
    worded = filled[last] > filled[first]
    first, last = first[worded], last[worded]
    last = last - (data[last - 1] == 0x0A)
    text = np.searchsorted(bounds, first, "right") - 1
    keys = mix(spans(sums, first, last) + text.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    again = order[1:][keys[order][1:] == keys[order][:-1]]
    dup_lines = np.bincount(text[again], minlength=len(texts))

    # Windows of three words that occur more than once in their text.
    word = spans(sums, start, end)
    text = np.repeat(np.arange(len(texts)), n_words)
    covered = np.zeros(len(word), bool)
    if len(word) > 2:
        keys = mix(chain(chain(word[:-2], word[1:-1]), word[2:]) + text[2:].astype(np.uint64))
        at = np.flatnonzero(text[:-2] == text[2:])
        ranked = np.sort(keys[at])
        twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
        if len(twice):
            at = at[twice[np.minimum(np.searchsorted(twice, keys[at]), len(twice) - 1)] == keys[at]]
            for i in range(3):
                covered[at + i] = True
    repeated = np.bincount(text[covered], minlength=len(texts))
    return [n_words, chars, _per_text(SYMBOL[data], bounds), dup_lines, repeated]


def text_counts(docs: DataFrame, text: str) -> DataFrame:
    """Replaces the text by its counts; all rows and other columns stay.

    `n_words`, `word_chars` (characters in words), `n_symbols`, `n_dup_lines`
    (lines with a word, equal to an earlier one) and `n_repeat_words` (words in
    three-word windows that occur more than once). A null text has no words.
    """
    schema = docs.drop(text, *COUNTS).schema
    kept = list(schema.names)
    for name in COUNTS:
        schema = schema.add(name, "long")

    def count(batches):
        for batch in batches:
            for at, run in slices(batch.column(text)):
                found = [pa.array(c.astype(np.int64)) for c in _counts(run)]
                yield pa.RecordBatch.from_arrays([*[batch.column(c).slice(at, len(run)) for c in kept], *found], [*kept, *COUNTS])

    return docs.mapInArrow(count, schema)


def _shares() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {"symbols": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), "repeated_lines": F.col("n_dup_lines") / words,
            "repeated_words": F.col("n_repeat_words") / words, "word_length": F.col("word_chars") / words}


def adaptive_limits(counted: DataFrame, kind: list[str], margin: float, least: dict[str, float], accuracy: int = 1000) -> DataFrame:
    """Highest accepted share of each measure for every kind of text.

    The limit lies `margin` times the middle half's width above its upper end,
    and never under `least`, so kinds that hardly vary don't lose texts for
    trifles.
    """
    limits = counted.groupBy(*kind).agg(*[F.percentile_approx(share, [0.25, 0.75], accuracy).alias(name) for name, share in _shares().items()])
    return limits.select(*kind, *[
        F.greatest(F.col(n)[1] + margin * (F.col(n)[1] - F.col(n)[0]), F.lit(least[n])).alias(f"{n}_limit") for n in SHARES])


def judge_texts(docs: DataFrame, text: str, kind: list[str], min_words: int = 50, max_repeated: float = 0.5, margin: float = 3.0,
                least: dict[str, float] | None = None) -> DataFrame:
    """Counts of every text, `base_failed` and the verdict `kept`.

    A text fails the base rules with under `min_words` words or over
    `max_repeated` of its words in repeated windows. Of the others those are
    kept whose shares stay within the limits of their kind (`kind`: columns such
    as language and source; nulls are a kind of their own). Limits are learned
    from the texts that pass the base rules.
    """
    least = {"symbols": 0.03, "repeated_lines": 0.02, "repeated_words": 0.3, "word_length": 12.0} | (least or {})
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    counted = cut_lineage(text_counts(docs, text).withColumn("base_failed", failed))
    limits = adaptive_limits(counted.filter(~F.col("base_failed")), kind, margin, least)
    limits = limits.select(*[F.col(c).alias(f"{c}_of_limit") for c in kind], *[f"{n}_limit" for n in SHARES])
    same = [F.col(c).eqNullSafe(F.col(f"{c}_of_limit")) for c in kind]
    within = F.lit(True)
    for name, share in _shares().items():
        within &= F.coalesce(share <= F.col(f"{name}_limit"), F.lit(True))
    judged = counted.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & within)
    return judged.drop(*[f"{c}_of_limit" for c in kind])


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Judges every document by the limits of its language and source."""
    docs = read_table(spark, source, "documents").select("doc_id", "lang", "source", "text")
    return judge_texts(docs, "text", ["lang", "source"]).select(
        "doc_id", *COUNTS, "base_failed", "kept", *[f"{n}_limit" for n in SHARES])
