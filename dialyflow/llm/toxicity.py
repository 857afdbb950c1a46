"""Toxicity scores from the nearest labelled examples by TF-IDF cosine."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialyflow.llm import arrow_text, tables

STEMS = (4, 5, 6, 7, 8)
BLOCK_ROWS = 64
SHARPNESS = 8


class Examples(NamedTuple):
    """Labelled examples as unit vectors over the chosen terms, in blocks."""

    terms: np.ndarray
    """Sorted hashes of the chosen terms; a last coordinate counts all words."""
    rarity: np.ndarray
    vectors: np.ndarray
    peaks: np.ndarray
    """Highest weight of each term in each block of ``BLOCK_ROWS`` examples."""
    doc_ids: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray
    """How many labelled documents an example speaks for."""


def _letters() -> np.ndarray:
    table = np.zeros(256, bool)
    table[ord("a"):ord("z") + 1] = table[128:] = True
    return table


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(texts, hashes): every word and its stems of a few bytes, in lower-cased texts.

    Stems bring together the forms of a word in languages that inflect it.
    """
    data = arrow_text.lower_ascii()[data]
    starts, ends = arrow_text.word_spans(data, offsets, _letters())
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = np.searchsorted(offsets, starts, "right") - 1
    hashes = np.stack([arrow_text.span_hashes(data, starts, end)
                       for end in (ends, *(np.minimum(starts + k, ends) for k in STEMS))])
    hashes ^= arrow_text.mixed(np.array([0, *STEMS], np.uint64))[:, None]
    real = np.stack([np.ones(len(starts), bool), *(ends - starts > k for k in STEMS)])
    return np.broadcast_to(text, hashes.shape)[real], hashes[real]


def _counts(data: np.ndarray, offsets: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Texts by terms, and the number of words last."""
    text, hashes = term_hashes(data, offsets)
    n, width = len(offsets) - 1, len(terms) + 1
    seen = np.zeros(1 << 16, bool)
    seen[terms & np.uint64(0xFFFF)] = True
    likely = seen[hashes & np.uint64(0xFFFF)]
    text, hashes = text[likely], hashes[likely]
    place = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
    own = terms[place] == hashes if len(terms) else np.zeros(0, bool)
    table = np.bincount(text[own] * width + place[own], minlength=n * width).reshape(n, width)
    starts, _ = arrow_text.word_spans(arrow_text.lower_ascii()[data], offsets, _letters())
    table[:, -1] = np.diff(np.searchsorted(starts, offsets))
    return table


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    weights = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * rarity
    length = np.sqrt((weights ** 2).sum(axis=1, keepdims=True))
    return weights / np.where(length > 0, length, 1)


def learn(docs: DataFrame, labels: DataFrame, per_label: int = 2000, n_terms: int = 256,
          min_documents: int = 5) -> Examples:
    """Examples from ``labels`` (doc_id, toxic 0 or 1) and their texts in ``docs``.

    The sample is bounded: at most ``per_label`` documents of each label, picked by
    a hash of doc_id. Its ``n_terms`` terms that tell the labels apart best, by the
    standardised difference of their document frequencies, span the vectors.
    """
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    totals = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    picked = known.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_label)
    # At most 2 * per_label rows of two numbers each.
    sample = tables.written(docs.select("doc_id", "text").join(F.broadcast(picked.drop("rank")), "doc_id")
                            .dropDuplicates(["doc_id"]), "examples")

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for first, data, offsets in arrow_text.slices(batch.column("text")):
                text, hashes = term_hashes(data, offsets)
                pairs = np.unique(np.stack((text.astype(np.uint64), hashes)), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs[1].view(np.int64)), pa.array(toxic[first + pairs[0].astype(np.int64)].astype(np.int64))],
                    ["term", "toxic"])

    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    share = F.col("documents") / F.lit(max(n_toxic + n_other, 1))
    gap = F.col("toxic") / F.lit(max(n_toxic, 1)) - (F.col("documents") - F.col("toxic")) / F.lit(max(n_other, 1))
    best = (sample.mapInArrow(distinct_terms, "term long, toxic long").groupBy("term")
            .agg(F.count(F.lit(1)).alias("documents"), F.sum("toxic").alias("toxic"))
            .where(F.col("documents") >= min_documents)
            .orderBy(F.desc(F.abs(gap) / F.sqrt(share * (1 - share) + 1e-9)), "term").limit(n_terms).collect())
    found = sorted((row["term"] & ((1 << 64) - 1), row["documents"]) for row in best)
    terms = np.array([term for term, _ in found], np.uint64)
    documents = np.array([n for _, n in found] + [n_toxic + n_other], float)
    rarity = 1 + np.log((n_toxic + n_other + 1) / (documents + 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in arrow_text.slices(batch.column("text")):
                rows = batch.slice(first, len(offsets) - 1)
                counts = _counts(data, offsets, terms).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("toxic").cast(pa.int64()),
                     pa.array([row.tobytes() for row in counts], pa.binary())], ["doc_id", "toxic", "counts"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = sample.mapInArrow(count, f"doc_id {id_type}, toxic long, counts binary").collect()
    counts = np.array([np.frombuffer(row["counts"], np.int32) for row in rows]).reshape(len(rows), len(terms) + 1)
    vectors = _weighted(counts, rarity)
    # Like examples share blocks, so that the peaks of a block say much about it.
    ids = np.array([row["doc_id"] for row in rows])
    order = np.lexsort((ids, vectors.max(axis=1), vectors.argmax(axis=1))) if len(rows) else np.zeros(0, int)
    vectors, toxic = vectors[order], np.array([row["toxic"] for row in rows], int)[order]
    peaks = np.array([vectors[k:k + BLOCK_ROWS].max(axis=0) for k in range(0, len(vectors), BLOCK_ROWS)])
    votes = np.array([totals[t] / sizes[t] for t in toxic.tolist()])
    return Examples(terms, rarity, vectors, peaks, ids[order], toxic, votes)


def nearest_examples(texts: np.ndarray, examples: Examples, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, cosines) of the ``k`` examples nearest to each text vector, exactly.

    A block's peaks bound the cosine that any of its examples can reach. Each text
    takes its blocks in falling order of that bound and stops once it is under the
    k-th best cosine found.
    """
    k = min(k, len(examples.vectors))
    bounds = texts @ examples.peaks.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best, rows = np.full((len(texts), k), -1.0), np.zeros((len(texts), k), np.int64)
    alive = np.arange(len(texts))
    for turn in range(order.shape[1]):
        blocks = order[alive, turn]
        going = bounds[alive, blocks] > best[alive, -1]
        alive, blocks = alive[going], blocks[going]
        if not len(alive):
            break
        for block in np.unique(blocks):
            own = alive[blocks == block]
            start = block * BLOCK_ROWS
            cosines = texts[own] @ examples.vectors[start:start + BLOCK_ROWS].T
            members = np.broadcast_to(np.arange(start, start + cosines.shape[1]), cosines.shape)
            cosines = np.concatenate((best[own], cosines), axis=1)
            members = np.concatenate((rows[own], members), axis=1)
            top = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
            best[own] = np.take_along_axis(cosines, top, axis=1)
            rows[own] = np.take_along_axis(members, top, axis=1)
    return rows, best


def score(docs: DataFrame, examples: Examples, k: int = 25) -> DataFrame:
    """One row per document: doc_id, score, evidence.

    The ``k`` nearest examples vote with a power of their cosine, each for as many
    labelled documents as it stands for; ``score`` is the share of votes for toxic,
    an estimate of its probability. ``evidence`` lists the three nearest examples.

    Texts without a word, NULL included, have no neighbours and get the share of
    toxic labels; without any example that is 0. Repeated rows score alike; columns
    other than doc_id and text are ignored.
    """
    total = examples.votes.sum()
    prior = float((examples.votes * examples.toxic).sum() / total) if total else 0.0
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in arrow_text.slices(batch.column("text")):
                n = len(offsets) - 1
                scores, evidence = np.full(n, prior), [[] for _ in range(n)]
                vectors = _weighted(_counts(data, offsets, examples.terms), examples.rarity)
                able = np.flatnonzero(vectors.any(axis=1)) if total else np.zeros(0, int)
                if len(able):
                    rows, cosines = nearest_examples(vectors[able], examples, k)
                    votes = cosines.clip(0, 1) ** SHARPNESS * examples.votes[rows] + 1e-12
                    scores[able] = (votes * examples.toxic[rows]).sum(axis=1) / votes.sum(axis=1)
                    for row, near in zip(able, examples.doc_ids[rows[:, :3]].tolist(), strict=True):
                        evidence[row] = near
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, n), pa.array(scores.clip(0, 1)),
                     pa.array(evidence, pa.list_(batch.schema.field("doc_id").type))], ["doc_id", "score", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {id_type}, score double, evidence array<{id_type}>")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_job(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labels outside ``held_out``."""
    docs, labels = tables.read(spark, root, "documents"), tables.read(spark, root, "labels")
    own = held_out(F.col("doc_id"))
    return (score(docs, learn(docs.where(~own), labels.where(~own)))
            .select("doc_id", own.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                    "evidence"))
