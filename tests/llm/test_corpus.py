"""Language, tokens, toxicity, licenses, mixing, vectors, archives and the pipeline."""

import gzip
import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dialyflow.llm import arrow_text, bpe, language, licenses, mixture, neighbours, tables, toxicity, warc

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_language_of_held_out_documents(spark, small):
    docs = tables.read(spark, small, "documents")
    right = (language.identify_job(spark, small).where("held_out").join(docs, "doc_id")
             .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0])
    assert right > 0.97


def test_language_of_odd_texts(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 !?", "x"), (4, "the cat and the dog", "x"), (4, "the cat and the dog", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    samples = {"en": b"the cat sat on the mat and the dog ran", "de": b"der hund und die katze auf der matte"}
    got = [(r["doc_id"], r["lang_pred"]) for r in language.identify(docs, samples).orderBy("doc_id").collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    assert {r["lang_pred"] for r in language.identify(docs, {}).collect()} == {"und"}
    assert language.identify(docs.limit(0), samples).count() == 0


def test_phrases_are_longest_matches():
    model = language.automaton(b"abcab")
    text = np.frombuffer(b"abcabxcabb", np.uint8)
    assert language.phrases(text, np.array([0, 10]), model).tolist() == [4]  # abcab, x, cab, b


def test_tokens_equal_the_tokenizer_library():
    reference, own = Tokenizer.from_file(VOCABULARY), bpe.Encoder(open(VOCABULARY).read())
    chance = random.Random(4)
    parts = ["the ", "'s", "'ll", "'", "  ", "\n", "\t ", "ing", "1000", "é", "日本", " ", "\U0001f600", "=", "½",
             "<|endoftext|>", "unbelievable", "X", " ", "\x85", "á"]
    texts = ["", *("".join(chance.choices(parts, k=chance.randrange(12))) for _ in range(3000))]
    for text, packed in zip(texts, own.encode_all(texts), strict=True):
        ids = reference.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed, "<u4").tolist() == ids and own.encode(text) == packed
        assert own.decode(packed) == reference.decode(ids, skip_special_tokens=False)


def alike_for_weak_hashes():
    """Two words that every polynomial hash modulo 2^64 takes for the same."""
    word = "a"
    while len(word) < 2048:
        word += word.translate({ord("a"): "b", ord("b"): "a"})
    return word, word.translate({ord("a"): "b", ord("b"): "a"})


def test_pieces_are_told_apart_by_content(monkeypatch):
    own, texts = bpe.Encoder(open(VOCABULARY).read()), [*alike_for_weak_hashes(), "so be it"]
    for _ in range(2):
        assert [own.decode(ids) for ids in own.encode_all(texts)] == texts
        monkeypatch.setattr(arrow_text, "span_hashes", lambda data, starts, ends: np.zeros(len(starts), np.uint64))


def test_different_words_have_different_hashes():
    chance = random.Random(8)
    known = {"".join(chance.choices("ab\0é", k=chance.randrange(1, 40))) for _ in range(20000)}
    known |= {*alike_for_weak_hashes(), "x" * 1024, "x" * 1025, "x" * 5000}
    text = np.frombuffer(" ".join(known).encode(), np.uint8)
    found = arrow_text.words(text, np.array([0, len(text)]), arrow_text.word_bytes())
    assert len(np.unique(found.hashes)) == len(known)


def test_tokens_round_trip_through_tables(spark):
    texts = {1: None, 2: "", 3: "some text\n" * 300, 4: "ends with '"}
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, ids string")
    back = bpe.decode(bpe.encode(docs, VOCABULARY), VOCABULARY)
    assert {r["doc_id"]: r["text"] for r in back.collect()} == {k: v or "" for k, v in texts.items()}


def test_toxicity_of_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    scored = (toxicity.score_job(spark, root).where("held_out")
              .join(tables.read(spark, root, "labels").select("doc_id", "toxic"), "doc_id").toPandas())
    toxic, clean = (scored[scored.toxic == t].score.to_numpy() for t in (1, 0))
    assert (np.sign(toxic[:, None] - clean) + 1).mean() / 2 > 0.95
    assert (scored.predicted == scored.toxic).mean() > 0.97


def test_nearest_examples_are_exact():
    chance = np.random.default_rng(5)
    vectors = np.abs(chance.normal(size=(300, 12))) * (chance.random((300, 12)) < 0.3)
    vectors = toxicity._weighted(vectors, np.ones(12))
    peaks = np.array([vectors[k:k + toxicity.BLOCK_ROWS].max(axis=0) for k in range(0, 300, toxicity.BLOCK_ROWS)])
    examples = toxicity.Examples(None, None, vectors, peaks, None, None, None)
    _, cosines = toxicity.nearest_examples(vectors[:50], examples, 7)
    assert np.allclose(cosines, -np.sort(-vectors[:50] @ vectors.T, axis=1)[:, :7])


def test_toxicity_without_words_or_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["score"] for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()} == {0.0}


def test_licenses(spark):
    texts = {1: "Released under the MIT-License, MIT  license", 2: "CC BY-NC 4.0", 3: None, 4: "mit der license",
             5: "GNU General Public License, version 3, or the Apache\nLicense", 6: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in licenses.scan(docs).collect()}
    assert [(p["start"], p["label"]) for p in rows[1]["phrases"]] == [(3, "mit"), (5, "mit")]
    assert [(d["start"], d["stop"], d["label"]) for d in rows[2]["detections"]] == [(0, 5, "cc-by-nc")]
    assert {d["label"] for d in rows[5]["detections"]} == {"gpl", "apache"}
    assert [(rows[k]["n_words"], rows[k]["detections"]) for k in (3, 4, 6)] == [(0, []), (3, []), (0, [])]


def test_licenses_by_their_own_text_and_short_names(spark):
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": {"mit"},
        "Permission is hereby granted, free of charge, to any person or organization obtaining": {"boost"},
        "Copyright (c) 2001, X. All rights reserved.\n\nRedistribution and use in source and binary forms, with": {"bsd"},
        "All rights reserved. Licensed under the Apache License, Version 2.0": {"apache"},
        "Copyright X. All rights reserved.": {"proprietary"}, "GPLv3": {"gpl"}, "(GPL-2.0-only)": {"gpl"},
        "LGPL-2.1": {"lgpl"}, "under AGPL-3.0-or-later": {"agpl"}, "SPDX-License-Identifier: MIT": {"mit"},
        "with the permission of the author": set()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: {d["label"] for d in r["detections"]} for r in licenses.scan(docs).collect()}
    assert [found[k] for k in range(len(texts))] == list(texts.values())


def test_mixture_meets_its_targets(spark, small):
    rows = mixture.mix(tables.read(spark, small, "documents"))
    assert rows.where("taken > 2 * size or taken < 0").count() == 0
    sources = rows.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                         F.first("source_size").alias("size")).collect()
    total = sum(r["size"] for r in sources)
    assert math.isclose(sum(r["target"] for r in sources), 1.5 * total, rel_tol=1e-9)
    assert all(abs(r["taken"] - r["target"]) <= 32 and r["target"] <= 2 * r["size"] + 1e-6 for r in sources)


def test_small_sources_keep_their_share_of_a_large_mix(spark):
    sizes = {"huge": 5 * 10 ** 9, "large": 10 ** 9, "some": 30_000, "few": 900, "one": 1, None: 40}
    rows = [(source, size, 1.5 * size) for source, size in sizes.items()]
    goals = spark.createDataFrame(rows, "source string, source_size long, target double")
    for block in (1, 16):
        got = {r["source"]: r for r in mixture.apportion(goals, block, 2.0).collect()}
        assert all(abs(r["quota"] - r["target"]) <= block for r in got.values())
        assert abs(sum(r["quota"] - r["target"] for r in got.values())) <= block


def highest_quotients(goals, block, max_repeats):
    """Words per source when every quotient is listed."""
    seats = round(sum(target for _, _, target in goals) / block)
    claims = sorted((-target / (2 * k - 1), source, k) for source, size, target in goals
                    for k in range(1, int(size * max_repeats // block) + 1))
    won = [source for _, source, _ in claims[:seats]]
    return {source: won.count(source) * block for source, _, _ in goals}


def test_blocks_go_to_the_highest_quotients(spark):
    chance = random.Random(8)
    for top in (1.0, 2.0):
        sizes = [chance.choice([3, 20, 150, 900]) + chance.randrange(9) for _ in range(40)]
        goals = [(f"s{i:02}", size, size * (2.0 if i % 8 else top) * 0.9999) for i, size in enumerate(sizes)]
        table = spark.createDataFrame(goals, "source string, source_size long, target double")
        got = {r["source"]: r["quota"] for r in mixture.apportion(table, 7, 2.0).collect()}
        assert got == highest_quotients(goals, 7, 2.0)


def test_mixture_of_odd_rows(spark):
    rows = [(1, "a b c", None), (2, None, None), (3, "", "s"), (4, "d e " * 40, "s"), (4, "d e " * 40, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixture.mix(docs, min_block=1).collect()
    assert len(got) == 5 and {r["doc_id"] for r in got if r["size"] == 0 and r["taken"] == 0} == {2, 3}
    assert mixture.mix(docs.limit(0)).count() == 0


def test_vectors_found_with_factor_one_are_exact(spark):
    chance = np.random.default_rng(6)
    vectors = chance.normal(size=(900, 8)).astype("float32")
    vectors[100:400] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [None] * 8), (2080, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd + rows[:2], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5, factor=1.0, shard_rows=250, block_rows=20)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    exact = vectors.astype(float)
    for query in range(0, 900, 20):
        scores = (exact * exact[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != query]
        assert got.pop(query) == order[:5]
    assert not got


def test_archives_return_what_was_written(spark, tmp_path):
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 60
    pages = {1: page, 2: page, 3: "short", 4: "short", 5: None, 6: page + "!"}
    rows = [(k, f"http://x/ {k}" if k != 3 else None, html) for k, html in pages.items()]
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    found = {}
    for r in warc.captures(warc.read_archives(spark, path)).collect():
        assert [part["record_type"] for part in r["requests"] + r["metadata"]] == ["request", "metadata"]
        found[int(bytes(r["metadata"][0]["payload"]).split()[1])] = r["capture"]
    assert {k: c["record_type"] for k, c in found.items()} == {**dict.fromkeys(pages, "response"), 1: "revisit"}
    assert found[1]["refers_to"] == found[2]["record_id"]
    for k in (2, 3, 4, 5, 6):
        body = (pages[k] or "").encode()
        assert bytes(found[k]["payload"]) == body and found[k]["payload_digest"] == f"sha1:{hashlib.sha1(body).hexdigest()}"


def test_captures_of_archives_written_elsewhere(spark, tmp_path):
    # Archives made up for the test: whichever record names which, a capture is one row.
    links = {"response 1": ["request 1"], "request 1": [], "metadata 1": ["response 1"],
             "response 2": ["request 2", "metadata 2"], "request 2": [], "metadata 2": [],
             "response 3": [], "request 3": ["response 3"], "metadata 3": ["request 3"], "metadata 3b": ["response 3"],
             "request 4": ["response 4"], "metadata 4": ["response 4"], "resource 5": [], "warcinfo 6": []}
    folder = tmp_path / "archives"
    folder.mkdir()
    for copy in range(2):
        with gzip.open(folder / f"{copy}.warc.gz", "wb") as file:
            for name, others in links.items():
                block = f"{name} {copy}".encode()
                named = "".join(f"WARC-Concurrent-To: {other}\r\n" for other in others)
                file.write(f"WARC/1.0\r\nWARC-Type: {name.split()[0]}\r\nWARC-Record-ID: {name}\r\n{named}"
                           f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")
    records = warc.read_archives(spark, str(folder))
    found = set()
    for r in warc.captures(records).collect():
        parts = [r["capture"]] * (r["capture"] is not None) + r["requests"] + r["metadata"]
        assert all(bytes(part["payload"]).decode().startswith(part["record_id"]) for part in parts)
        assert all(part["payload_sha1"] == hashlib.sha1(part["payload"]).hexdigest() for part in parts)
        found.add(tuple(part["record_id"] for part in parts))
    assert found == {("response 1", "request 1", "metadata 1"), ("response 2", "request 2", "metadata 2"),
                     ("response 3", "request 3", "metadata 3", "metadata 3b"), ("request 4", "metadata 4"), ("resource 5",)}
    assert warc.captures(records.where("false")).count() == 0


def test_archived_pages_equal_plain_python(spark, tmp_path):
    chance = random.Random(5)
    bodies = ["a" * 999, "b" * 1000, "é" * 500, "c" * 70000, "", None, "\r\n\r\n" * 300]
    pages = {k: chance.choice(bodies) for k in range(60)}
    rows = [(k, f"http://x/{k}" if k % 7 else None, html) for k, html in pages.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    expected = set()
    for k, html in pages.items():
        body = (html or "").encode()
        last = max(other for other, text in pages.items() if (text or "") == (html or ""))
        again = len(body) >= 1000 and last != k
        expected.add((k, len(body), hashlib.sha1(body).hexdigest(), "revisit" if again else "response", last if again else None))
    got = warc.archive_job(spark, str(tmp_path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_pipeline_stages_keep_the_columns_of_documents(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = tables.read(spark, root, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = tables.written(stage(spark, docs, root), name)
        assert docs.columns == columns and docs.count() > 0
    assert corpus_pipeline.encode_tokens(spark, docs, root).where("n_tokens > 0").count() > 0
