"""Near duplicates by MinHash bands, sequential Bayesian pruning and exact checks."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyflow.llm import arrow_text, graph, tables

SET = ["n_shingles", "set_1", "set_2"]
COMPARED_AT_ONCE = 24


def banding(similarity: float, miss: float, rows: int = 6) -> tuple[int, int]:
    """(bands, rows): enough bands that a pair at ``similarity`` shares one, but for ``miss``."""
    bands = 1
    while (1 - similarity ** rows) ** bands > miss:
        bands += 1
    return bands, rows


def least_matches(compared: int, similarity: float, miss: float) -> int:
    """Fewest equal hashes of ``compared`` with which a pair stays a candidate.

    With a uniform prior, m equal hashes of n leave a chance of
    P(Binomial(n + 1, similarity) <= m) that the pair is at least that similar.
    """
    below = 0.0
    for m in range(compared + 1):
        below += comb(compared + 1, m) * similarity ** m * (1 - similarity) ** (compared + 1 - m)
        if below >= miss:
            return m
    return compared


def _signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        products = factors[:, None] * shingles[None, start:start + 2048]
        np.minimum(lowest, products.min(axis=1), out=lowest)
    return (lowest >> np.uint64(32)).astype(np.uint32)


def _sketches(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """Per document its set's size and fingerprint, MinHash signature and band hashes."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = arrow_text.mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
        salt = arrow_text.mixed(np.arange(1, bands + 1, dtype=np.uint64))
        for batch in batches:
            for first, data, offsets in arrow_text.slices(batch.column("text")):
                found = arrow_text.words(data, offsets, arrow_text.word_bytes())
                n = len(offsets) - 1
                sizes, one, two = (np.zeros(n, np.int64) for _ in range(3))
                signatures = np.zeros((n, bands * rows), np.uint32)
                for k in range(n):
                    own = arrow_text.shingles(found, k, width)
                    sizes[k] = len(own)
                    if len(own):
                        one[k] = own.sum().view(np.int64)
                        two[k] = arrow_text.mixed(own).sum().view(np.int64)
                        signatures[k] = _signature(own, factors)
                keys = np.broadcast_to(salt, (n, bands)).copy()
                for row in signatures.reshape(n, bands, rows).transpose(2, 0, 1):
                    keys = arrow_text.mixed(keys * np.uint64(31) + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, n), pa.array(sizes), pa.array(one), pa.array(two),
                     pa.array([row.tobytes() for row in signatures], pa.binary()),
                     pa.ListArray.from_arrays(np.arange(0, n * bands + 1, bands, dtype=np.int32),
                                              pa.array(keys.ravel().view(np.int64)))],
                    ["doc_id", *SET, "signature", "bands"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {id_type}, n_shingles long, set_1 long, set_2 long, signature binary, bands array<long>")


def _shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, shingles: every document's full set, sorted."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in arrow_text.slices(batch.column("text")):
                found = arrow_text.words(data, offsets, arrow_text.word_bytes())
                sets = [arrow_text.shingles(found, k, width).view(np.int64) for k in range(len(offsets) - 1)]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(sets)),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets)))], ["doc_id", "shingles"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, shingles array<long>")


def _both_sides(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b) with ``column`` of ``values`` for either side, as left and right."""
    for side, name in (("a", "left"), ("b", "right")):
        pairs = pairs.join(values.select(F.col("doc_id").alias(side), F.col(column).alias(name)), side)
    return pairs.select("a", "b", "left", "right")


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    kind = f"a {pairs.schema['a'].dataType.simpleString()}, b {pairs.schema['b'].dataType.simpleString()}"

    def plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.stack([np.frombuffer(x, np.uint32) for x in batch.column(c).to_pylist()])
                           if len(batch) else np.zeros((0, 1), np.uint32) for c in ("left", "right"))
            alive, matches = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            for start in range(0, left.shape[1], COMPARED_AT_ONCE):
                stop = min(start + COMPARED_AT_ONCE, left.shape[1])
                matches[alive] += (left[alive, start:stop] == right[alive, start:stop]).sum(axis=1)
                alive = alive[matches[alive] >= least_matches(stop, percent / 100, miss)]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                left, right = left.values.to_numpy(), right.values.to_numpy()
                common = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    survivors = _both_sides(pairs, classes, "signature").mapInArrow(plausible, kind)
    return _both_sides(survivors, sets, "shingles").mapInArrow(similar, kind)


def _labelled(ids: DataFrame, links: DataFrame) -> DataFrame:
    """``ids`` (doc_id, ...) with component, a document without links being its own."""
    found = graph.components(links).select(F.col("node").alias("doc_id"), "component")
    return ids.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def _unsettled(members: DataFrame, sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may still be similar enough.

    Looks only at buckets whose members don't all hang together yet. Two sets that
    are similar enough share one of their rarest shingles, those among the first
    n - ceil(similarity * n) + 1 by frequency; the places where it stands also bound
    how much they can have in common. From each shingle's largest component no search
    starts, so a large group that hangs together isn't compared with itself.
    """
    labelled = _labelled(members, links)
    mixed = (labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("band"))
    open_ids = tables.written(labelled.join(mixed, "band").select("doc_id", "component").distinct(), "unsettled")
    rows = (sets.join(open_ids, "doc_id")
            .select("doc_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")))
    counts = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("frequency")).where("frequency > 1")
    ranked = (rows.join(counts, "shingle").groupBy("doc_id", "component", "n")
              .agg(F.array_sort(F.collect_list(F.struct("frequency", "shingle"))).alias("common")))
    # Shingles of no other set come first by frequency; they only shift the places.
    alone = F.col("n") - F.size("common")
    length = F.col("n") - F.ceil(F.col("n") * percent / F.lit(100)) + 1 - alone
    postings = tables.written(
        ranked.withColumn("alone", alone).where(length > 0)
        .select("doc_id", "component", "n", "alone",
                F.posexplode(F.slice("common", F.lit(1), length.cast("int"))).alias("at", "entry"))
        .select("doc_id", "component", "n", (F.col("alone") + F.col("at")).alias("at"), "entry.shingle"), "postings")
    sizes = postings.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = (sizes.groupBy("shingle").agg(F.max_by("component", "size").alias("largest"),
                                            F.count(F.lit(1)).alias("parts")).where("parts > 1"))
    asking = (postings.join(largest, "shingle").where("component != largest")
              .select("shingle", *(F.col(c).alias(f"my_{c}") for c in ("doc_id", "component", "n", "at"))))
    most = F.least(F.col("n") - F.col("at"), F.col("my_n") - F.col("my_at"))
    needed = (F.col("n") + F.col("my_n")) * percent
    return (asking.join(postings, "shingle")
            .where((F.col("component") != F.col("my_component")) & (most * (100 + percent) >= needed))
            .select(F.least("doc_id", "my_doc_id").alias("a"), F.greatest("doc_id", "my_doc_id").alias("b"))
            .distinct())


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, miss: float = 1e-4) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    A document's set holds its distinct shingles of ``width`` lower-case words.
    Documents are linked when their sets have at least ``percent`` % of their union
    in common; ``component_id`` is the smallest doc_id reachable over links, and that
    document is ``kept``.

    Documents with equal sets form one class from the start. Classes that share a
    MinHash band are candidates. First each is compared with the one it shares most
    bands with among the smallest of its buckets; then the pairs that are still apart
    are searched by rare shingles. Signatures are compared in batches, and a pair is
    dropped once the chance that it is similar enough falls under ``miss``; survivors
    are confirmed on full sets. ``miss`` bounds either chance to lose a pair.

    NULL, empty and blank texts have size 0 and no links. ``doc_id`` names a document:
    repeated rows get equal results. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    bands, rows = banding(percent / 100, miss)
    sketches = tables.written(_sketches(docs, width, bands, rows), "sketches")
    classes = tables.written(
        sketches.where("n_shingles > 0").groupBy(*SET)
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("bands").alias("bands")),
        "classes")
    exploded = classes.select("doc_id", F.explode("bands").alias("band"))
    crowded = exploded.groupBy("band").agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = tables.written(exploded.join(crowded, "band").select("band", "doc_id", "head"), "members")
    wanted = members.select("doc_id").distinct()
    sets = tables.written(_shingle_sets(docs.join(wanted, "doc_id", "left_semi"), width)
                          .dropDuplicates(["doc_id"]), "shingle_sets")

    first = (members.where("doc_id != head").groupBy("doc_id", "head").agg(F.count(F.lit(1)).alias("shared"))
             .groupBy(F.col("doc_id").alias("b")).agg(F.max_by("head", "shared").alias("a")).select("a", "b"))
    links = tables.written(_confirmed(first, classes, sets, percent, miss), "links")
    rest = _unsettled(members, sets, links, percent)
    links = links.union(_confirmed(rest, classes, sets, percent, miss))

    named = _labelled(classes.select("doc_id", *SET), links).select(*SET, "component")
    return (sketches.select("doc_id", *SET).join(named, SET, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all documents: 3-word shingles, 85% of the union in common."""
    return near_duplicates(tables.read(spark, root, "documents"), width=3, percent=85)
