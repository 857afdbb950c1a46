"""Repeated passages against a search through all windows of all documents."""

import hashlib
import random
import re

import numpy as np
import pytest

from dialyflow.llm import fm_index, repeated_passages

DOCS = "doc_id long, text string, anchor string, version int, spans string"


def frame(spark, rows):
    """Documents with more columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, "own", None, None) for row in rows], DOCS)


def expected(rows, length):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    owner = {}
    for i, own in words:
        for k in range(len(own) - length + 1) if i is not None else ():
            window = tuple(own[k:k + length])
            owner[window] = min(i, owner.get(window, i))
    out = []
    for i, own in words:
        gone = set()
        for k in range(len(own) - length + 1) if i is not None else ():
            if owner[tuple(own[k:k + length])] < i:
                gone.update(range(k, k + length))
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        out.append((i, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def documents():
    """Made-up texts that share passages in other surroundings, and odd ones."""
    chance = random.Random(6)

    def prose(n):
        return [f"{chance.choice('abcdefgh')}{chance.randrange(60)}" for _ in range(n)]

    passages = [prose(n) for n in (9, 10, 11, 30, 80)]
    rows = [(-5, None), (-4, ""), (-3, " \n\t"), (900, "x " * 3000), (901, "y x " * 40 + "x " * 500),
            (902, " é " * 30), (903, "  é" * 31 + " "), (None, " ".join(passages[4]))]
    for i in range(120):
        words = prose(chance.randrange(40))
        for _ in range(chance.randrange(4)):
            at = chance.randrange(len(words) + 1)
            words[at:at] = chance.choice(passages)
        rows.append((i, chance.choice([" ", "\n", "  "]).join(words)))
    return [*rows, rows[20], (3, "a document stored under a number in use " + " ".join(passages[3]))]


@pytest.mark.parametrize("length, crowd", [(10, 1 << 20), (10, 100), (3, 1000), (17, 0)])
def test_passages_equal_brute_force(spark, length, crowd):
    rows = documents()
    got = repeated_passages.without_repeated_passages(frame(spark, rows), length, crowd)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows, length)


def test_no_documents(spark):
    assert repeated_passages.without_repeated_passages(frame(spark, [])).count() == 0


@pytest.mark.parametrize("depth", [2, 3, 5, 8, 9])
def test_index_finds_every_phrase(depth):
    chance = random.Random(depth)
    text = np.array([chance.randrange(5) for _ in range(700)])
    index, circle = fm_index.FMIndex(text, depth), np.tile(text, 2)
    for _ in range(100):
        size = chance.randint(1, depth)
        phrase = [chance.randrange(5) for _ in range(size)]
        low, high = np.array([0]), np.array([len(text)])
        for symbol in reversed(phrase):
            low, high = index.extended(np.array([symbol]), low, high)
        places = {k for k in range(len(text)) if circle[k:k + size].tolist() == phrase}
        assert set(index.order[low[0]:high[0]].tolist()) == places
        if size == depth and places:
            low, high = index.shortened(low)
            assert set(index.order[low[0]:high[0]].tolist()) == {
                k for k in range(len(text)) if circle[k:k + size - 1].tolist() == phrase[:-1]}
