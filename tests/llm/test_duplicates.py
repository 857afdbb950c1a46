"""Exact duplicates, near duplicates and repeated lines against brute force."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from dialyflow.llm import exact_dedup, graph, line_dedup, near_duplicates

DOCS = "doc_id long, text string, kept string, content string"


def frame(spark, rows):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "own", None) for row in rows], DOCS)


def test_exact_duplicates_keep_the_longest_text_then_the_smallest_id(spark):
    rows = [(4, "a b"), (2, "ab"), (3, "a\tb"), (9, None), (7, ""), (8, " \n"), (5, "AB"), (6, "ab ")]
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(frame(spark, rows)).collect()}
    assert {k: (r["keep_id"], r["group_size"], r["kept"]) for k, r in got.items()} == {
        4: (3, 3, False), 2: (3, 3, False), 3: (3, 3, True), 9: (8, 3, False), 7: (8, 3, False), 8: (8, 3, True),
        5: (5, 1, True), 6: (6, 1, True)}
    assert got[4]["text_sha256"] == hashlib.sha256(b"ab").hexdigest()


def test_exact_duplicates_survive_hash_collisions(spark):
    rows = [(1, "x"), (2, "y"), (3, "x "), (4, "y")]
    weak = exact_dedup.exact_duplicates(frame(spark, rows), lambda content: F.lit(b"same"))
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in weak.collect()} == {
        1: (3, 2), 3: (3, 2), 2: (2, 2), 4: (2, 2)}


def test_components_of_paths_and_loops(spark):
    order = random.Random(1).sample(range(100, 140), 40)
    edges = [*zip(order, order[1:]), (7, 3), (3, 7), (5, 5)]
    got = {r["node"]: r["component"] for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(set(order) - {100}, 100), 7: 3}


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def expected_components(rows, width, percent):
    sets = {i: shingles(text, width) for i, text in rows}
    component = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both, either = len(sets[i] & sets[j]), len(sets[i] | sets[j])
            if i < j and both and 100 * both >= percent * either:
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {i: (len(sets[i]), c) for i, c in component.items()}


def test_near_duplicates_equal_brute_force(spark):
    chance = random.Random(2)
    bases = [[f"w{chance.randrange(400)}" for _ in range(60)] for _ in range(4)]
    rows = [(900, None), (901, ""), (902, " \n "), (903, "One two"), (904, "one  TWO"), (905, "one")]
    for i in range(150):
        words = list(chance.choice(bases))
        for _ in range(chance.randrange(7)):
            words[chance.randrange(60)] = f"x{chance.randrange(30)}"
        rows.append((i, " ".join(words)))
    rows.append(rows[-1])
    got = near_duplicates.near_duplicates(frame(spark, rows), width=3, percent=85).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected_components(rows, 3, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_pruning_keeps_pairs_that_may_be_similar():
    assert near_duplicates.least_matches(24, 0.8, 1e-4) < 24 * 0.8
    bands, rows = near_duplicates.banding(0.8, 1e-4)
    assert (1 - 0.8 ** rows) ** bands <= 1e-4


def one_word_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def shared_width(a, b):
    """Characters that two lists one word apart share, with a blank behind each word."""
    same = min(a, b, key=len) if len(a) != len(b) else [x for x, y in zip(a, b) if x == y]
    return sum(len(word) + 1 for word in same)


@pytest.mark.parametrize("long_line", [300, 10])
def test_repeated_lines_equal_brute_force(spark, monkeypatch, long_line):
    monkeypatch.setattr(line_dedup, "LONG_LINE", long_line)
    chance = random.Random(3)
    bases = [[chance.choice("abcdefgh") for _ in range(chance.randint(4, 13))] for _ in range(20)]
    lines = []
    for _ in range(240):
        words = list(chance.choice(bases))
        for _ in range(chance.choice([0, 1, 1, 2])):
            place = chance.randrange(len(words))
            words[place:place + chance.randrange(2)] = chance.choice([[], ["z"], ["a"], ["long"]])
        lines.append(words or ["a"])
    docs = [(k // 3, "\n".join(map(" ".join, lines[k:k + 3]))) for k in range(0, 240, 3)]
    expected = set()
    for k, words in enumerate(lines):
        for other in lines[:k]:
            if words == other or one_word_apart(words, other) and shared_width(words, other) >= 18:
                expected.add((k // 3, k % 3))
    found = line_dedup.repeated_lines(frame(spark, [*docs, (500, None), (501, "")])).collect()
    assert {(r["doc_id"], r["line_no"]) for r in found} == expected


def test_case_and_white_space_do_not_hide_repeated_lines(spark):
    rows = [(1, "one line of six short words\na b c d e f g h i j k l"), (2, " One\tline of  SIX short words\r"),
            (3, "A  b\tc d E f g h i other k l")]
    found = line_dedup.repeated_lines(frame(spark, rows)).collect()
    assert {(r["doc_id"], r["like_doc_id"], r["like_line_no"]) for r in found} == {(2, 1, 0), (3, 1, 1)}


def test_short_lines_and_lines_without_blanks_repeat(spark):
    # A banner made up for the test.
    page = "本网站使用饼干来改善您的浏览体验并分析网站流量请点击同意"
    rows = [(1, f"Menu\n{page}\nsubscribe to our weekly newsletter\nanother"), (2, "menu\n\nother"), (3, page),
            (4, page.replace("点", "按")), (5, "subscribe to our monthly newsletter"), (6, "averyveryverylongword"),
            (7, "averyveryverylongword too"), (8, "使用饼干"), (9, "使用饼"), (10, "another verylongwordthatdiffers")]
    found = line_dedup.repeated_lines(frame(spark, rows)).collect()
    assert {(r["doc_id"], r["line_no"], r["like_line_no"]) for r in found} == {
        (2, 0, 0), (3, 0, 1), (4, 0, 1), (5, 0, 2), (7, 0, 0)}


def test_long_lines_share_the_same_variants_by_either_way(spark, monkeypatch):
    lines = spark.createDataFrame([(k, " ".join(f"w{k * i % 7}" for i in range(k)), k) for k in range(1, 30)],
                                  "line long, content string, n int")

    def sharing():
        groups = {}
        for line, at, variant in line_dedup._variants(lines, 0).collect():
            groups.setdefault(variant, set()).add((line, at))
        return {frozenset(group) for group in groups.values()}

    in_one_piece = sharing()
    assert sum(map(len, in_one_piece)) == sum(k + 1 for k in range(1, 30))
    monkeypatch.setattr(line_dedup, "LONG_LINE", 0)
    assert sharing() == in_one_piece


def test_texts_of_very_many_repeated_lines(spark):
    started = time.monotonic()
    rows = [(1, "the same line again and again\n" * 200000 + "last")]
    kept = line_dedup.without_repeated_lines(frame(spark, rows)).collect()
    assert [r["text"] for r in kept] == ["the same line again and again\nlast"]
    assert time.monotonic() - started < 120


def test_texts_lose_repeated_lines_only(spark):
    line = "this line has more than five words"
    rows = [(1, f"{line}\nshort"), (2, f"own words\n\n{line}\nshort"), (3, line), (4, None), (5, "")]
    kept = line_dedup.without_repeated_lines(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "kept", "content"]
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {
        1: f"{line}\nshort", 2: "own words\n", 4: None, 5: ""}


def test_empty_tables(spark):
    nothing = frame(spark, [])
    for operator in (exact_dedup.exact_duplicates, near_duplicates.near_duplicates, line_dedup.repeated_lines):
        assert operator(nothing).count() == 0
