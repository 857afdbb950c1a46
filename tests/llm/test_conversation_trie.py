"""The prefix trie of conversations against a dictionary of all their beginnings."""

import hashlib
import random
import zlib

import numpy as np
import pytest

from dialyflow.llm import conversation_trie, parentheses

TURNS = "conv_id long, turn long, role string, text string, key string, depth int"


def frame(spark, rows):
    """Turns with two more columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, "own", None) for row in rows], TURNS)


def expected(rows):
    own = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = {}, {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        path = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
        ends.setdefault(path, []).append(c)
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(n) == len(node) + 1 for n in below),
                    sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in members) for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                    hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()))
    return sorted(out, key=str)


def conversations(seed):
    """Made-up turns: few texts, so that many conversations begin alike, and some are equal."""
    chance = random.Random(seed)
    rows = [(None, 1, "user", "no number"), (7, None, None, "first"), (7, 1, "user", None), (8, 0, "", ""),
            (250, 0, "user", "x" * 5000), (250, 0, "user", "x" * 5000)]
    for c in range(100, 240):
        rows += [(c, t, "user" if t % 2 else "assistant", chance.choice(["a", "bb", "ççç"]))
                 for t in range(chance.choice([1, 2, 3, 7, 9]))]
    rows += [(c, t, "user", "same") for c in range(300, 340) for t in range(8)]
    return rows


@pytest.mark.parametrize("shards", [1, 7, 60])
def test_trie_equals_all_beginnings(spark, shards):
    rows = conversations(shards)
    turns = conversation_trie.with_shared_openings(conversation_trie.ordered_turns(frame(spark, rows)))
    got = [tuple(r) for r in conversation_trie.prefix_trie(turns, shards).collect()]
    assert sorted(got, key=str) == expected(rows)


def test_no_conversations(spark):
    turns = conversation_trie.ordered_turns(frame(spark, []))
    assert conversation_trie.prefix_trie(conversation_trie.with_shared_openings(turns)).count() == 0


def test_closing_parentheses_of_deep_and_wide_trees():
    chance = random.Random(4)
    for bias in (0.5, 0.97):
        steps, depth = [True], 1
        while len(steps) < 20000:
            steps.append(depth == 1 or chance.random() < bias)
            depth += 1 if steps[-1] else -1
        steps += [False] * depth
        open_, closes = [], {}
        for at, step in enumerate(steps):
            if step:
                open_.append(at)
            else:
                closes[open_.pop()] = at
        tree = parentheses.Parentheses(np.array(steps))
        assert tree.closes().tolist() == [closes[at] for at in sorted(closes)]
        values = np.array([chance.randrange(10**6) for _ in closes])
        ends = tree.subtree_ends()
        least = parentheses.least_within(values, ends)
        for node in chance.sample(range(len(values)), 200):
            assert least[node] == values[node:ends[node]].min()
