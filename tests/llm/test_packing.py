"""Packed sequences: every id in its place, no gaps, and hardly a sequence too many."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketlens.llm.packing import pack_documents, place
from basketlens.llm.tables import tokenizer_file

R = random.Random(8)


def test_pieces_go_where_the_squares_become_smallest():
    capacity, lengths = 12, np.array([R.randint(1, 12) for _ in range(400)])
    sequence, offset, filled = place(lengths, capacity)
    spaces: list[int] = []  # free space of every sequence, by number
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        def squares(chosen):
            after = [*spaces, capacity]
            after[chosen] -= lengths[i]
            if chosen < len(spaces):
                after.pop()
            return sum(after.count(g) ** 2 for g in range(1, capacity + 1))
        fits = [j for j, g in enumerate([*spaces, capacity]) if g >= lengths[i]]
        assert squares(sequence[i]) == min(map(squares, fits))
        if sequence[i] == len(spaces):
            spaces.append(capacity)
        assert offset[i] == capacity - spaces[sequence[i]]
        spaces[sequence[i]] -= lengths[i]
    assert filled.tolist() == [capacity - g for g in spaces]


@pytest.mark.parametrize("parts", [1, 7])
def test_packed_documents(spark, tmp_path, parts):
    texts = [None, "", " \n", "İstanbul ÄÖ क़", "a " * 100, "b " * 63, "word " * 5000, *(" ".join(R.choices(["ant", "bee", "Cat's", "12,5"], k=R.randrange(90))) for _ in range(150))]
    texts += texts[-3:]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "id long, text string, ids string, sequence int").repartition(parts)
    rows = pack_documents(df, "id", "text", tokenizer_file(), str(tmp_path / "packed"), end_id=0, capacity=64).collect()
    encoder = Tokenizer.from_file(tokenizer_file())
    encoder.no_truncation()
    encoder.no_padding()
    found: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r["key"], r["piece"])):
        ids = found.setdefault(r["key"], [])
        assert r["start"] == len(ids) == 64 * r["piece"] and r["length"] == len(r["ids"]) <= 64
        ids += r["ids"]
    assert found == {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence"], 0)
        ends[r["sequence"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.03 * sum(ends.values()) / 64 + 2


def test_no_documents(spark, tmp_path):
    none = spark.createDataFrame([], "id long, text string")
    assert pack_documents(none, "id", "text", tokenizer_file(), str(tmp_path / "packed")).collect() == []
