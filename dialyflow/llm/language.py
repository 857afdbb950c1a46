"""Language identification by cross-parsing entropy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialyflow.llm import arrow_text, tables

STRETCH = 512
UNDETERMINED = "und"
FOUND = {"lang_pred": "string", "score": "double", "phrase_rate": "double"}


class SuffixAutomaton(NamedTuple):
    """Table of moves: state * width + symbol gives 2 * next state + phrase begins."""

    moves: np.ndarray
    width: int
    symbols: np.ndarray


def letters_only(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased UTF-8 with every run of ASCII non-letters turned into one space."""
    table = arrow_text.lower_ascii()
    table[:ord("A")] = table[ord("Z") + 1:ord("a")] = table[ord("z") + 1:128] = 32
    data = table[data]
    repeated = np.zeros(len(data), bool)
    repeated[1:] = (data[1:] == 32) & (data[:-1] == 32)
    kept = np.concatenate(([0], np.cumsum(~repeated)))
    return data[~repeated], kept[offsets]


def automaton(sample: bytes) -> SuffixAutomaton:
    """The suffix automaton of ``sample``, as a table that also restarts phrases.

    Where a state has no move for a symbol, the longest match ends and the next
    phrase begins with that symbol. Symbols that the sample lacks share column 0
    and are phrases of their own; they lead to a last state where nothing matches.
    """
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in sample:
        current, state = len(following), last
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and symbol not in following[state]:
            following[state][symbol] = current
            state = link[state]
        if state >= 0:
            target = following[state][symbol]
            if length[target] != length[state] + 1:
                copy = len(following)
                following.append(dict(following[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and following[state].get(symbol) == target:
                    following[state][symbol] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[current] = target
        last = current
    known = sorted(set(sample))
    symbols = np.zeros(256, np.int32)
    symbols[known] = np.arange(1, len(known) + 1)
    width, lost = len(known) + 1, len(following)
    moves = np.full((lost + 1, width), -1, np.int32)
    for state, edges in enumerate(following):
        for symbol, target in edges.items():
            moves[state, symbols[symbol]] = target * width * 2
    restart = np.where(moves[0] < 0, lost * width * 2, moves[0]) + 1
    moves = np.where(moves < 0, restart, moves)
    return SuffixAutomaton(moves.ravel(), width, symbols)


@lru_cache(maxsize=1)
def _automata(samples: tuple[bytes, ...]) -> list[SuffixAutomaton]:
    """Kept between the batches and tasks of a Python worker, for one set of samples."""
    return [automaton(sample) for sample in samples]


def phrases(data: np.ndarray, offsets: np.ndarray, model: SuffixAutomaton) -> np.ndarray:
    """Per text, the number of longest matches needed to spell it.

    Texts are cut into stretches of ``STRETCH`` bytes that are parsed side by side,
    one byte of each at a time; a phrase ends where a stretch does.
    """
    sizes = np.diff(offsets)
    pieces = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    rank = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = offsets[owner] + rank * STRETCH
    length = np.minimum(STRETCH, offsets[owner + 1] - start)
    order = np.argsort(-length, kind="stable")
    start, length, owner = start[order], length[order], owner[order]
    codes = model.symbols[data]
    state = np.zeros(len(start), np.int32)
    begun = np.ones(len(start), np.int64)
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    for step, n in enumerate(active):
        move = model.moves[state[:n] + codes[start[:n] + step]]
        begun[:n] += move & 1
        state[:n] = move >> 1
    return np.bincount(owner, begun, minlength=len(sizes))


def language_samples(labelled: DataFrame, excerpts: int = 60, excerpt_chars: int = 1000) -> dict[str, bytes]:
    """Per language, the text its automaton is built from.

    ``labelled`` has doc_id, text and lang. The sample is bounded: ``excerpts``
    documents of each language, picked by a hash of doc_id, give ``excerpt_chars``
    characters each, so it doesn't grow with the corpus.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "excerpt")
    rows = (usable.select("doc_id", "lang", F.substring("text", 1, excerpt_chars).alias("excerpt"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= excerpts)
            .orderBy("lang", "rank").collect())
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["excerpt"])
    return {lang: _prepared("\n".join(texts)) for lang, texts in samples.items()}


def _prepared(text: str) -> bytes:
    data = np.frombuffer(text.lower().encode(), np.uint8)
    return letters_only(data, np.array([0, len(data)]))[0].tobytes()


def identify(docs: DataFrame, samples: dict[str, bytes], passing: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns ``passing``, then lang_pred, score, phrase_rate.

    Each language's suffix automaton spells the whole text with as few phrases from
    its sample as it can. With c phrases over n bytes, c log2(c) / n estimates the
    cross entropy in bits per byte; the language with the lowest estimate wins, ties
    going to the first by name. ``score`` is the winner's share of belief, the
    estimates taken as code lengths of the text, or of a hundred bytes if it has more. ``phrase_rate`` is c / n.

    A text that is NULL, empty or without a letter is ``und`` with score 0, and so
    is every text if ``samples`` is empty. Repeated rows are judged alike; other
    columns of ``docs`` than text aren't looked at.
    """
    names = sorted(samples)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = _automata(tuple(samples[name] for name in names))
        for batch in batches:
            text = batch.column("text").fill_null("")
            has_letter = pc.match_substring_regex(text, r"\p{L}").to_numpy(zero_copy_only=False)
            winner = np.full(len(text), -1)
            score, rate = np.zeros(len(text)), np.zeros(len(text))
            for first, data, offsets in arrow_text.slices(pc.utf8_lower(text)) if names else ():
                data, offsets = letters_only(data, offsets)
                size = np.maximum(np.diff(offsets), 1)
                counts = np.array([phrases(data, offsets, model) for model in models])
                bits = counts * np.log2(counts + 1) / size
                best = bits.argmin(axis=0)
                rows = slice(first, first + len(size))
                winner[rows] = best
                excess = (bits - bits.min(axis=0)) * np.minimum(size, 100)
                score[rows] = 1 / np.exp2(-excess).sum(axis=0)
                rate[rows] = counts[best, np.arange(len(best))] / size
            winner[~has_letter] = -1
            found = winner >= 0
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, passing),
                 pa.array([names[k] if k >= 0 else UNDETERMINED for k in winner], pa.string()),
                 pa.array(np.where(found, score, 0.0)), pa.array(np.where(found, rate, 0.0))],
                [*passing, *FOUND])

    schema = docs.select(*passing).schema
    for name, kind in FOUND.items():
        schema = schema.add(name, kind)
    return docs.select(*dict.fromkeys((*passing, "text"))).mapInArrow(judge, schema)


def with_language(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``docs`` with the language found as ``lang``, without texts that have none."""
    own = {name: name if name == "text" else f"own_{name}" for name in docs.columns}
    found = identify(docs.select(*(docs[a].alias(b) for a, b in own.items())), samples, tuple(own.values()))
    return (found.where(F.col("lang_pred") != UNDETERMINED)
            .select(*(F.col("lang_pred" if a == "lang" else b).alias(a) for a, b in own.items())))


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def identify_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labels outside ``held_out``."""
    docs = tables.read(spark, root, "documents")
    found = identify(docs, language_samples(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score",
                        "phrase_rate")
