"""Passages that an earlier document has already, found with full-text indexes and cut."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyflow.llm import arrow_text, tables
from dialyflow.llm.fm_index import FMIndex

WINDOWS_A_STRETCH = 64
WORDS_AN_INDEX = 1 << 20
DOC = ["doc_id", "version"]


def sequence_hashes(words: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A hash of every ``width`` consecutive word hashes."""
    if len(words) < width:
        return words[:0]
    found, reach = arrow_text.mixed(words + np.uint64(seed)), 1
    while 2 * reach <= width:
        found = arrow_text.mixed(found[:-reach] * np.uint64(arrow_text.BASE) + found[reach:])
        reach *= 2
    rest = width - reach
    return arrow_text.mixed(found[:-rest] * np.uint64(arrow_text.BASE) + found[rest:]) if rest else found


def window_anchors(words: np.ndarray, length: int) -> np.ndarray:
    """For every ``length`` consecutive words the least hash of a shorter sequence in them.

    Equal windows have equal anchors, and neighbouring windows mostly share theirs.
    """
    width = 1 << (length // 3).bit_length() >> 1 or 1
    least, span, reach = sequence_hashes(words, width), length - width + 1, 1
    if len(least) < span:
        return least[:0]
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[:len(least) - span + reach], least[span - reach:])


def stretches(found: arrow_text.Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, words, anchor) of runs of neighbouring windows with one anchor.

    A long run is cut, and neighbours overlap by all but one word of a window, so
    that every window lies in one stretch.
    """
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    anchors = window_anchors(found.hashes, length).view(np.int64)
    at = np.flatnonzero(text[:len(anchors)] == text[length - 1:])
    if not len(at):
        return at, at, at, anchors[at]
    own = anchors[at]
    new = np.concatenate(([True], (np.diff(at) != 1) | (own[1:] != own[:-1]) | (text[at[1:]] != text[at[:-1]])))
    runs = np.flatnonzero(new)
    new |= (np.arange(len(at)) - runs[np.cumsum(new) - 1]) % WINDOWS_A_STRETCH == 0
    starts = np.flatnonzero(new)
    return text[at[starts]], at[starts], np.diff(np.append(starts, len(at))) + length - 1, own[starts]


def _words(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, arrow_text.Words]]:
    for first, data, offsets in arrow_text.slices(batch.column("text")):
        yield (batch.slice(first, len(offsets) - 1),
               arrow_text.words(data, offsets, arrow_text.word_bytes(), lower=False))


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, version, anchor, words: the stretches of all documents."""
    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in _words(batch):
                text, _, words, anchors = stretches(found, length)
                yield pa.RecordBatch.from_arrays([*(rows.column(c).take(pa.array(text)) for c in DOC),
                                                  pa.array(anchors), pa.array(words)], [*DOC, "anchor", "words"])

    return docs.mapInArrow(list_anchors, f"{_doc_schema(docs)}, anchor long, words long")


def _doc_schema(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version long"


def _listed(rows: pa.RecordBatch, column: str) -> np.ndarray:
    return np.unique(rows.column(column).flatten().to_numpy())


def _stretches_of(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, version, anchor, at, words: stretches whose anchor is in the row's list ``shared``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in _words(batch):
                text, at, words, anchors = stretches(found, length)
                own = np.isin(anchors, _listed(rows, "shared"))
                text, at, words, anchors = text[own], at[own], words[own], anchors[own]
                content = [found.hashes[a:a + n].tobytes() for a, n in zip(at.tolist(), words.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c).take(pa.array(text)) for c in DOC), pa.array(anchors),
                     pa.array(at - found.first[text]), pa.array(content, pa.binary())], [*DOC, "anchor", "at", "words"])

    return docs.mapInArrow(cut, f"{_doc_schema(docs)}, anchor long, at long, words binary")


def _windows_of(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, version, at, window: windows whose anchor is in the row's list ``crowded``, as 128-bit hashes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in _words(batch):
                text, at, words, anchors = stretches(found, length)
                own = np.isin(anchors, _listed(rows, "crowded"))
                counts = words[own] - length + 1
                text = np.repeat(text[own], counts)
                at = np.repeat(at[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                both = np.column_stack([sequence_hashes(found.hashes, length, seed)[at] for seed in (1, 2)])
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c).take(pa.array(text)) for c in DOC), pa.array(at - found.first[text]),
                     pa.array([row.tobytes() for row in both], pa.binary())], [*DOC, "at", "window"])

    return docs.mapInArrow(cut, f"{_doc_schema(docs)}, at long, window binary")


def earlier_windows(contents: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(stretch, word): where windows begin that also stand in a stretch of a smaller owner.

    ``contents`` holds the stretches' word hashes. Each is read backwards against the
    index of all of them. The range of sorted places of the current match tells who
    else has it; at full length the match is recorded and gives up its last word.
    """
    lengths = np.array([len(c) // 8 for c in contents])
    starts = np.cumsum(lengths + 1) - lengths - 1
    within = np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)), lengths)
    text = np.zeros(len(within) + len(lengths), np.int64)
    text[within] = np.unique(np.frombuffer(b"".join(contents), np.uint64), return_inverse=True)[1] + 1
    index = FMIndex(text, length)
    least = np.minimum.reduceat(np.repeat(owners, lengths + 1)[index.order], index.phrase_starts)

    longest_first = np.argsort(-lengths)
    ends, owners = (starts + lengths)[longest_first], owners[longest_first]
    active = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    low, high = np.zeros(len(lengths), np.int64), np.full(len(lengths), len(text))
    earlier = np.zeros(len(text), bool)
    for read, n in enumerate(active.tolist(), 1):
        at = ends[:n] - read
        low, high = index.extended(text[at], low[:n], high[:n])
        if read >= length:
            earlier[at] = least[index.phrase[low]] < owners[:n]
            low, high = index.shortened(low)
    at = np.flatnonzero(earlier)
    stretch = np.searchsorted(starts, at, "right") - 1
    return stretch, at - starts[stretch]


def _spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """doc_id, version, start, stop: repeated words in stretches that come sorted by anchor.

    Whole anchors are gathered until they fill an index.
    """
    def searched(table: pa.Table) -> pa.RecordBatch:
        owners = np.unique(table["doc_id"].to_numpy(), return_inverse=True)[1]
        stretch, word = earlier_windows(table["words"].to_pylist(), owners, length)
        first = np.concatenate(([True], (np.diff(stretch) != 0) | (np.diff(word) != 1)))[:len(word)]
        last = np.append(first[1:], True)[:len(word)]
        at = table["at"].to_numpy()[stretch] + word
        return pa.RecordBatch.from_arrays(
            [*(table[c].take(pa.array(stretch[first])).combine_chunks() for c in DOC), pa.array(at[first]),
             pa.array(at[last] + length)], [*DOC, "start", "stop"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(b.nbytes for b in held) >= 8 * WORDS_AN_INDEX:
            table = pa.Table.from_batches(held)
            cut = int(np.searchsorted(table["anchor"].to_numpy(), table["anchor"][-1].as_py()))
            if cut:
                yield searched(table.slice(0, cut))
                held = table.slice(cut).to_batches()
    if held:
        yield searched(pa.Table.from_batches(held))


def _digests(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray,
             kept: np.ndarray) -> list[str]:
    """SHA-256 of every text's ``kept`` words, joined by one blank."""
    edges = np.zeros(len(data) + 2, np.int8)
    edges[starts[kept]] += 1
    text_ends = np.repeat(offsets[1:], np.diff(first))
    edges[np.minimum(ends + 1, text_ends)[kept]] -= 1
    inside = np.cumsum(edges[:len(data)], dtype=np.int8) > 0
    body = np.where(arrow_text.word_bytes()[data], data, 0x20).astype(np.uint8)[inside]
    cuts = np.concatenate(([0], np.cumsum(inside)))[offsets].tolist()
    return [hashlib.sha256(body[a:b].tobytes().rstrip(b" ")).hexdigest() for a, b in zip(cuts, cuts[1:])]


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, n_words, n_removed, kept_sha256 of texts without the words in their ``spans``."""
    for batch in batches:
        for first_row, data, offsets in arrow_text.slices(batch.column("text")):
            rows = batch.slice(first_row, len(offsets) - 1)
            starts, ends = arrow_text.word_spans(data, offsets, arrow_text.word_bytes())
            first = np.searchsorted(starts, offsets)
            spans = rows.column("spans")
            text = np.repeat(np.arange(len(rows)), spans.value_lengths().fill_null(0).to_numpy())
            spans = spans.flatten()
            cover = np.zeros(len(starts) + 1, np.int64)
            for name, step in (("start", 1), ("stop", -1)):
                np.add.at(cover, first[text] + spans.field(name).to_numpy(), step)
            removed = np.cumsum(cover)[:-1] > 0
            counts = np.diff(np.concatenate(([0], np.cumsum(removed)))[first])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(first)), pa.array(counts),
                 pa.array(_digests(data, offsets, starts, ends, first, ~removed), pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256"])


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of texts without any shared anchor; the others go on with their text."""
    for batch in batches:
        alone = batch.column("shared").is_null().to_numpy(zero_copy_only=False)
        own = batch.filter(pa.array(alone))
        own = own.append_column("spans", pa.nulls(len(own), pa.list_(pa.struct([("start", pa.int64()),
                                                                                ("stop", pa.int64())]))))
        names = ["doc_id", "version", "text", "shared", "crowded", "n_words", "n_removed", "kept_sha256"]
        for done in _without(iter([own])):
            empty = [pa.nulls(len(done), batch.schema.field(c).type) for c in names[1:5]]
            yield pa.RecordBatch.from_arrays([done.column(0), *empty, *done.columns[1:]], names)
        rest = batch.filter(pa.array(~alone))
        yield pa.RecordBatch.from_arrays(
            [*(rest.column(c) for c in names[:5]), pa.nulls(len(rest), pa.int64()), pa.nulls(len(rest), pa.int64()),
             pa.nulls(len(rest), pa.string())], names)


def without_repeated_passages(docs: DataFrame, length: int = 50, crowd: int = WORDS_AN_INDEX) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256.

    A word is removed when it lies in ``length`` consecutive words (3 at least) that also stand in
    a document with a smaller doc_id. Words are runs of anything but white space, case
    counts, and what is compared are the texts as they came. The digest is that of the
    words that stay, joined by one blank.

    Equal passages have equal anchors, the least hash of a shorter word sequence in
    them. So stretches of text are dealt out by anchor, only for anchors that several
    documents have, and each task searches its stretches in an index of their own.
    Anchors whose stretches hold over ``crowd`` words would overload a task; their
    windows are compared by 128-bit hashes instead, one by one and spread evenly.

    NULL and empty texts have no words. A NULL doc_id is neither smaller nor larger
    than others: such a row keeps all its words. Repeated rows get equal results.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    anchors = tables.written(_anchors(docs.where("doc_id IS NOT NULL"), length), "passage_anchors")
    groups = tables.written(
        anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("size"), (F.sum("words") > crowd).alias("crowded"),
                                      F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high").select("anchor", "size", "crowded"), "shared_anchors")
    lists = (tables.join_groups(anchors.select(*DOC, "anchor"), groups, "anchor", anchors.count()).groupBy(*DOC)
             .agg(*(F.collect_set(F.when(F.col("crowded") == own, F.col("anchor"))).alias(name)
                    for name, own in (("shared", False), ("crowded", True)))))
    kind = (f"{_doc_schema(docs)}, text string, shared array<long>, crowded array<long>, "
            "n_words long, n_removed long, kept_sha256 string")
    parted = tables.written(docs.join(lists, DOC, "left").mapInArrow(_finished, kind), "parted_documents")

    suspects = parted.where("shared IS NOT NULL").select(*DOC, "text", "shared", "crowded")
    spans = (_stretches_of(suspects.where(F.size("shared") > 0), length)
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(lambda batches: _spans(batches, length), f"{_doc_schema(docs)}, start long, stop long"))
    if not groups.where("crowded").isEmpty():
        windows = tables.written(_windows_of(suspects.where(F.size("crowded") > 0), length), "crowded_windows")
        owners = (windows.groupBy("window").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("owner"),
                                                F.max("doc_id").alias("last")).where("owner < last"))
        repeated = tables.join_groups(windows, owners, "window", windows.count()).where("owner < doc_id")
        spans = spans.union(repeated.select(*DOC, F.col("at").alias("start"), (F.col("at") + length).alias("stop")))
    spans = spans.distinct().groupBy(*DOC).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    result = kind.split(", ", 5)[0] + ", n_words long, n_removed long, kept_sha256 string"
    cut = suspects.select(*DOC, "text").join(spans, DOC, "left").select("doc_id", "text", "spans")
    return (parted.where("shared IS NULL").select("doc_id", "n_words", "n_removed", "kept_sha256")
            .union(cut.mapInArrow(_without, result)))


def without_repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of 50 words that a document with a smaller id has."""
    return without_repeated_passages(tables.read(spark, root, "documents"))
