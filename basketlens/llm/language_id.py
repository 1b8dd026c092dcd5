"""Language of a text by cross-parsing against labelled text.

Every language has a suffix automaton of words from labelled texts: it accepts
exactly the letter runs that occur in them. A text is cut greedily into the
longest runs an automaton accepts, and the language that needs the fewest runs
per letter wins. Runs start and end with a word, whose edges count as letters,
so each distinct word is parsed once and its counts are added up.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.tables import crc_remainder, read_table, tidy

EDGE = "\n"
KNOWN_WORDS = 200_000
"""Parsed words a worker keeps; beyond that it keeps the half it met first, which are mostly the frequent ones."""


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every substring of `text`; state 0 starts."""
    moves: list[dict[str, int]] = [{}]
    longest, shorter, last = [0], [-1], 0
    for letter in text:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        shorter.append(0)
        at = last
        while at >= 0 and letter not in moves[at]:
            moves[at][letter] = new
            at = shorter[at]
        if at >= 0:
            old = moves[at][letter]
            if longest[old] == longest[at] + 1:
                shorter[new] = old
            else:
                split = len(moves)
                moves.append(dict(moves[old]))
                longest.append(longest[at] + 1)
                shorter.append(shorter[old])
                shorter[old] = shorter[new] = split
                while at >= 0 and moves[at].get(letter) == old:
                    moves[at][letter] = split
                    at = shorter[at]
        last = new
    return moves


class Parser:
    """Suffix automata of all languages as one transition table over a common alphabet."""

    def __init__(self, words: dict[str, list[str]]):
        self.names = sorted(words)
        letters = sorted({c for some in words.values() for w in some for c in w} | {EDGE})
        self.codes = np.zeros(0x110000, np.uint16)  # 0: a letter that no labelled text has
        self.codes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        number = {c: i + 1 for i, c in enumerate(letters)}
        tables, self.roots, size = [], [], 1
        for name in self.names:
            moves = suffix_automaton(EDGE + EDGE.join(words[name]) + EDGE)
            table = np.zeros((len(moves), len(letters) + 1), np.int32)
            for state, out in enumerate(moves):
                for letter, to in out.items():
                    table[state, number[letter]] = to + size
            tables.append(table)
            self.roots.append(size)
            size += len(moves)
        self.table = np.concatenate([np.zeros((1, len(letters) + 1), np.int32), *tables])
        self.index: dict[str, int] = {}
        self.runs = np.zeros((0, len(self.names)), np.float32)

    def parse(self, words: list[str]) -> np.ndarray:
        """Runs that each language needs for each word."""
        marked = EDGE + EDGE.join(words) + EDGE
        codes = self.codes[np.frombuffer(marked.encode("utf-32-le"), np.uint32)]
        lengths = np.array([len(w) for w in words]) + 2  # both edges
        first = np.cumsum(lengths - 1) - (lengths - 1)
        order = np.argsort(-lengths, kind="stable")
        first, lengths = first[order], lengths[order]
        roots = np.array(self.roots, np.int32)
        state = np.tile(roots, (len(words), 1))
        runs = np.ones((len(words), len(roots)), np.float32)
        for step in range(int(lengths[0])):
            live = int(np.searchsorted(-lengths, -step, "left"))
            letter = codes[first[:live] + step][:, None]
            to = self.table[state[:live], letter]
            cut = to == 0
            runs[:live] += cut
            again = self.table[roots, letter]
            state[:live] = np.where(cut, np.where(again, again, roots), to)
        out = np.empty_like(runs)
        out[order] = runs
        return out

    def total(self, texts: list[list[str]]) -> np.ndarray:
        """Runs that each language needs for each text, given as words."""
        if len(self.index) > KNOWN_WORDS:
            self.index = dict(islice(self.index.items(), KNOWN_WORDS // 2))
            self.runs = self.runs[: len(self.index)]
        new = list(set().union(*texts).difference(self.index))
        for at in range(0, len(new), 20_000):
            some = new[at : at + 20_000]
            self.index.update(zip(some, range(len(self.index), len(self.index) + len(some))))
            self.runs = np.concatenate([self.runs, self.parse(some)])
        sums = np.zeros((len(texts), len(self.names)))
        full = [i for i, t in enumerate(texts) if t]
        if full:
            rows = np.array([self.index[w] for i in full for w in texts[i]])
            counts = np.array([len(texts[i]) for i in full])
            sums[full] = np.add.reduceat(self.runs[rows], np.cumsum(counts) - counts, axis=0, dtype=np.float64)
        return sums


def learn_parser(labelled: DataFrame, text: str, language: str, key: str, texts: int = 600, letters: int = 40_000) -> Parser:
    """Automata from at most `texts` texts of each language and at most `letters` letters of their words.

    The texts are those with the smallest hashes of `key`; the most frequent
    words count first, so a few wrong labels do little. Rows without text or
    language are left out.
    """
    known = labelled.filter(F.col(text).isNotNull() & F.col(language).isNotNull())
    # Four times the wanted share by hash, so that no task gets more than a few times the sample.
    share = {r[language]: 4 * texts / r["n"] for r in known.groupBy(language).agg(F.count("*").alias("n")).collect()}
    few = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col(language)] if share else F.lit(1.0)
    known = known.filter(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < few * (1 << 30))
    some = Window.partitionBy("language").orderBy(F.pmod(F.xxhash64("key"), F.lit(1 << 30)), "key")
    sample = (known.select(F.col(language).alias("language"), F.col(key).alias("key"), F.col(text).alias("text"))
              .withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= texts))
    words = (sample.select("language", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word"))
             .groupBy("language", "word").count())
    frequent = Window.partitionBy("language").orderBy(F.desc("count"), "word")
    before = frequent.rowsBetween(Window.unboundedPreceding, 0)
    chosen = words.withColumn("letters", F.sum(F.length("word") + 1).over(before)).filter(F.col("letters") <= letters)
    learned: dict[str, list[str]] = {}
    for row in chosen.select("language", "word").collect():
        learned.setdefault(row["language"], []).append(row["word"])
    return Parser({name: sorted(words) for name, words in learned.items()})


def identify_languages(docs: DataFrame, text: str, parser: Parser, language: str = "lang_pred", score: str = "lang_score", fit: tuple[str, str] | None = None) -> DataFrame:
    """Adds the language of each text and how sure it is, from 0 to 1.

    The score is the language's share when every run a language needs divides
    its weight by e; it is 1 / languages where all need as many, and of equal
    languages the first by name is taken. Texts that are null or have no
    letter get `und` and 0, as does every text if nothing was learned. Rows
    and other columns stay; columns named like the new ones are replaced.

    The score compares languages only. `fit` names two more columns, for the runs
    that the found language needs and the letters they cover: many runs per
    letter mean that the text is in none of the languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)
    docs_schema = docs.drop(language, score, *(fit or ())).schema
    kept = list(docs_schema.names)
    schema = docs_schema.add(language, "string").add(score, "double")
    for column in fit or ():
        schema = schema.add(column, "double")

    @tidy
    def predict(batches):
        find, own = regex.compile(r"\p{L}+").findall, shared.value
        for batch in batches:
            names, scores, needed, letters = [], [], [], []
            for at in range(0, len(batch), 500):
                words = [find(t.lower()) if t else [] for t in batch.column(text).slice(at, 500).to_pylist()]
                if own.names:
                    runs = own.total(words)
                    weight = np.exp(runs.min(axis=1, keepdims=True) - runs)
                    best = weight.argmax(axis=1)
                    share = weight.max(axis=1) / weight.sum(axis=1)
                names += [own.names[best[i]] if w and own.names else "und" for i, w in enumerate(words)]
                scores += [float(share[i]) if w and own.names else 0.0 for i, w in enumerate(words)]
                if fit:
                    needed += runs.min(axis=1).tolist() if own.names else [0.0] * len(words)
                    letters += [float(sum(map(len, w)) + len(w)) for w in words]
            more = [pa.array(needed, pa.float64()), pa.array(letters, pa.float64())] if fit else []
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(names, pa.string()), pa.array(scores, pa.float64()), *more],
                                             [*kept, language, score, *(fit or ())])

    return docs.mapInArrow(predict, schema)


def held_out(key: str = "doc_id") -> Column:
    return crc_remainder(key, 5) == 0


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predicts every document's language from the labels of four fifths of them."""
    docs = read_table(spark, source, "documents")
    parser = learn_parser(docs.filter(~held_out()), "text", "lang", "doc_id")
    found = identify_languages(docs.select("doc_id", "text"), "text", parser, score="score")
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
