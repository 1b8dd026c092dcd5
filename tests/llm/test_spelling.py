"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from basketlens.llm.spelling import count_words, spelling_variants

R = random.Random(4)


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(count: dict[str, int]) -> set:
    found = {w: [v for v in count if near(w, v)] for w in count}
    form = {w: min(vs, key=lambda v: (-count[v], v)) for w, vs in found.items() if vs}
    form = {w: v for w, v in form.items() if count[v] >= 10 * count[w]}
    rows = set()
    for w, n in count.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(found[w]), count.get(form.get(w))))
    return rows


def test_variants_equal_all_comparisons(spark):
    words = {"".join(R.choices("abé", k=R.randint(1, 8))) for _ in range(500)}
    # Made-up misspellings of one word, each rarer than the last, with one edit at every place.
    words |= {"receive", "recieve", "receve", "receivee", "xreceive", "receiva", "recxeve", "aaaaaaaa", "aaaaaaaaa"}
    count = {w: 10 ** R.randrange(7) for w in words}
    rows = [(w, n, "x", 1) for w, n in count.items()]
    df = spark.createDataFrame([*rows, (None, 5, "x", 1)], "word string, n long, near string, root int").repartition(4)
    assert set(map(tuple, spelling_variants(df).collect())) == plain(count)


def test_counted_words(spark):
    texts = [None, "", "1 2 3", "Straße STRASSE strasse, über-straße", "ÜBER über uber" * 3, "x" * 5000 + "!", "x" * 5000, "ends", "here"]
    df = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    want = Counter()
    for t in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        want.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lower) if len(w) >= 4)
    got = count_words(df, "text", 4, 2).collect()
    assert {r["word"]: r["n"] for r in got} == {w: n for w, n in want.items() if n >= 2}


def test_no_words(spark):
    assert spelling_variants(count_words(spark.createDataFrame([], "text string"), "text", 7, 2)).collect() == []
