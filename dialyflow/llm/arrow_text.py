"""Texts of Arrow batches as flat byte arrays, cut into hashed words."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = (0x20, *range(0x09, 0x0E))
BASE = 0x9E3779B97F4A7C15
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
LONG_WORD = 1024


def slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts of about ``max_bytes`` each.

    NULL counts as empty. Small runs keep the memory of a task's arrays bounded
    whatever the batch holds; a single longer text forms a run of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        stop = min(stop, len(column))
        yield start, data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
        start = stop


def lower_ascii() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return table


def word_bytes() -> np.ndarray:
    table = np.ones(256, bool)
    table[list(SPACES)] = False
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer, so that every bit of a value depends on all its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches of ``data`` from ``starts`` to ``ends``.

    Eight bytes at a time enter two states that are mixed differently, so that no
    simple rule gives stretches with equal hashes. Up to eight bytes, different
    stretches of one length never share a hash. Very long ones take BLAKE2b.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    one = lengths.astype(np.uint64) * np.uint64(BASE)
    two = ~one
    left = np.flatnonzero((lengths > 0) & (lengths <= LONG_WORD))
    done = 0
    while len(left):
        rest = lengths[left] - done
        chunk = chunks[starts[left] + done] & _LOW_BYTES[np.minimum(rest, 8)]
        one[left] = mixed(one[left] + chunk)
        left_two = left[(rest > 8) | (done > 0)]
        if len(left_two):
            own = chunk[(rest > 8) | (done > 0)]
            two[left_two] = mixed((two[left_two] ^ own) * np.uint64(BASE) + (own >> np.uint64(29)))
        left = left[rest > 8]
        done += 8
    wide = lengths > 8
    one[wide] = mixed(one[wide] + (two[wide] << np.uint64(1)))
    for k in np.flatnonzero(lengths > LONG_WORD):
        one[k] = int.from_bytes(hashlib.blake2b(data[starts[k]:ends[k]].tobytes(), digest_size=8).digest(), "little")
    return one


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``is_word`` bytes; none reaches across texts."""
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    return starts, ends


class Words(NamedTuple):
    hashes: np.ndarray
    first: np.ndarray
    """Index of each text's first word, and the number of all words at the end."""


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, lower: bool = True) -> Words:
    """64-bit hashes of the runs of ``is_word`` bytes in texts, lower-cased unless told not to."""
    data = lower_ascii()[data] if lower else data
    starts, ends = word_spans(data, offsets, is_word)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    return Words(span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def shingles(found: Words, text: int, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words of one text.

    A text with fewer words has its whole sequence as the only shingle.
    """
    own = found.hashes[found.first[text]:found.first[text + 1]]
    if not len(own):
        return own
    width = min(width, len(own))
    total = np.full(len(own) - width + 1, width, np.uint64)
    for k in range(width):
        total = mixed(total * np.uint64(BASE) + own[k:k + len(total)])
    return np.unique(total)
