"""Corpus operators on small built texts, against plain implementations.

All texts, pages and benchmark items are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from basketlens.llm import bpe, decontaminate, language_id, language_model, quality, simhash, token_files
from basketlens.llm.tables import tokenizer_file

R = random.Random(5)
WORDS = ["".join(R.choice("abcdeé") for _ in range(R.randrange(1, 9))) for _ in range(80)]


def prose(n: int) -> str:
    return "".join(R.choice(WORDS) + R.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n))


TEXTS = [None, "", " \n\t ", "Word", "a a a a a a", "The <|endoftext|> it's 2024's\x1ctest Ünï ΣΑΣ é", "x" * 3000, "no space 漢字 🙂 end"]
TEXTS += [prose(R.randrange(1, 200)) for _ in range(30)]
TEXTS += [TEXTS[-1], TEXTS[-1], TEXTS[-2].upper(), prose(20_000)]


@pytest.fixture(scope="module")
def docs(spark):
    # `ids`, `key` and `n_words` clash with names the operators use.
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, key int, n_words int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def words(text, lower=True):
    text = text or ""
    text = text.translate({c: c + 32 for c in range(65, 91)}) if lower else text
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_model_scores_match_a_plain_model(docs, empty):
    train = F.col("doc_id") % 3 != 0
    got = {r["id"]: r for r in language_model.score_texts(docs, "doc_id", "text", train, block_bytes=20_000, range_bytes=30_000).collect()}
    single, pairs, ahead = Counter(), Counter(), Counter()
    sequences = {i: [None, *words(t), None] for i, t in enumerate(TEXTS)}
    for i, s in sequences.items():
        if i % 3:
            single.update(s[1:])
            pairs.update(zip(s, s[1:]))
            ahead.update(s[:-1])
    tokens, types = sum(single.values()), len(single)
    once, twice = (sum(n == k for n in single.values()) for k in (1, 2))
    given = once / (once + 2 * twice)
    for i, s in sequences.items():
        score = base = 0.0
        for before, word in zip(s, s[1:]):
            p = (single[word] - given if single[word] else given * types) / tokens
            score += math.log10((pairs[before, word] + 8 * p) / ((single[before] if before in ahead or single[before] else 0) + 8))
            base += math.log10((single[word] + 1) / (tokens + types + 1))
        assert got[i]["n_tokens"] == len(s) - 1 and got[i]["train_tokens"] == tokens
        assert got[i]["n_known"] == sum(single[w] > 0 for w in s[1:])
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] == pytest.approx(score)
    assert language_model.score_texts(empty, "doc_id", "text", train).count() == 0
    assert language_model.score_texts(docs, "doc_id", "text", F.lit(False)).filter("isnan(score) or score is null").count() == 0


def test_token_ids_match_the_library(docs, empty, spark, tmp_path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_file())
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    rows = bpe.encode_texts(docs, "text", tokenizer_file(), decoded="again").collect()
    for r in rows:
        assert np.frombuffer(r["ids"], "<u4").tolist() == want[r["doc_id"]]
        assert r["again"] == library.decode(want[r["doc_id"]], skip_special_tokens=False)
    assert len(rows) == len(TEXTS) and bpe.encode_texts(empty, "text", tokenizer_file()).count() == 0

    token_files.write_token_files(docs, "doc_id", "text", tokenizer_file(), str(tmp_path / "t"), end_id=1, part_bytes=20_000)
    files = token_files.read_token_files(spark, str(tmp_path / "t"))
    start = 0
    for r in files.join(token_files.part_starts(files), "part").orderBy("key").collect():
        assert r["ids"] == [*want[r["key"]], 1] and r["before"] + r["part_start"] == start
        start += r["n_ids"]
    token_files.write_token_files(empty, "doc_id", "text", tokenizer_file(), str(tmp_path / "e"), end_id=1)
    assert token_files.read_token_files(spark, str(tmp_path / "e")).count() == 0


def test_groups_match_all_pairs(docs, empty):
    prints = {}
    for i, t in enumerate(TEXTS):
        w = words(t)
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k : k + 4]), 42) for k in range(max(len(w) - 3, 1))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    for r in simhash.duplicate_groups(docs, "doc_id", "text").collect():
        assert r["fingerprint"] % 2**64 == prints[r["id"]] and r["component"] == group[r["id"]]
    assert simhash.duplicate_groups(empty, "doc_id", "text").count() == 0


def test_lookups_find_every_close_pair(spark):
    r = random.Random(3)
    base = [r.getrandbits(64) for _ in range(60)]
    near = [b ^ sum(1 << k for k in r.sample(range(64), 4)) for b in base]
    family = [base[0] ^ (1 << k) ^ (1 << j) for k in range(40) for j in range(k)]  # many under one look-up value
    prints = sorted({*base, *near, *family})
    rows = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p
    for link in simhash.fingerprint_links(rows, 4).collect():
        a, b = link["src"] % 2**64, link["dst"] % 2**64
        assert (a ^ b).bit_count() <= 4
        group[root(a)] = root(b)
    assert all(root(a) == root(b) for a, b in zip(base, near)) and len({root(p) for p in [base[0], *family]}) == 1


def test_edited_benchmark_items_are_found(spark, empty):
    item = "what is the name of the long river that flows past the old mill near seven green hills".split()
    edited = [w if i % 6 else "changed" for i, w in enumerate(item)]
    texts = [prose(300) + " ".join(item).upper() + ", " + prose(300), prose(50) + " ".join(edited), " ".join(edited[:5]) + prose(90), prose(400), None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.find_items(rows, "doc_id", "text", items, "item_id", "text").collect()}
    assert set(found) == {0, 1} and found[0]["score"] == 1.0 and 0.5 <= found[1]["score"] < 1
    assert found[0]["last_word"] - found[0]["first_word"] + 1 == len(item)
    assert decontaminate.find_items(empty, "doc_id", "text", items, "item_id", "text").count() == 0
    assert decontaminate.find_items(rows, "doc_id", "text", items.filter("false"), "item_id", "text").count() == 0


def test_languages_of_held_out_texts(spark, docs):
    syllables = {"one": ["ka", "to", "mi", "ru"], "two": ["schl", "ung", "er", "ach"], "three": ["eau", "oi", "ent", "ill"]}
    r = random.Random(2)
    text = lambda name: " ".join("".join(r.choice(syllables[name]) for _ in range(r.randrange(1, 4))) for _ in range(15))
    rows = spark.createDataFrame([(i, text(n), n) for i, n in enumerate(list(syllables) * 30)], "doc_id long, text string, lang string")
    parser = language_id.learn_parser(rows.filter("doc_id < 60"), "text", "lang", "doc_id")
    found = language_id.identify_languages(rows.filter("doc_id >= 60"), "text", parser)
    assert found.filter("lang = lang_pred and lang_score > 0.5").count() == 30
    odd = {r["doc_id"]: r for r in language_id.identify_languages(docs, "text", parser).collect()}
    assert len(odd) == len(TEXTS) and all(odd[i]["lang_pred"] == "und" and odd[i]["lang_score"] == 0 for i in (0, 1, 2))
    nothing = language_id.learn_parser(rows.filter("false"), "text", "lang", "doc_id")
    assert language_id.identify_languages(rows, "text", nothing).filter("lang_pred <> 'und'").count() == 0


def test_quality_counts_and_verdicts(docs, empty, spark):
    got = {r["doc_id"]: r for r in quality.text_counts(docs, "text").collect()}
    for i, t in enumerate(TEXTS):
        w, lines = words(t, lower=False), [x for x in (t or "").split("\n") if words(x)]
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + d for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for d in range(3)}
        want = len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated)
        assert tuple(got[i][c] for c in quality.COUNTS) == want
    r = random.Random(4)
    text = lambda: " ".join("".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(60))
    rows = spark.createDataFrame([(i, text(), None if i % 2 else "en") for i in range(40)] + [(99, text().replace(" ", " ### "), "en"), (100, None, None)], "doc_id long, text string, lang string")
    dropped = {x["doc_id"] for x in quality.judge_texts(rows, "text", ["lang"]).filter("not kept").collect()}
    assert dropped == {99, 100}
    assert quality.judge_texts(empty, "text", ["ids"]).count() == 0
