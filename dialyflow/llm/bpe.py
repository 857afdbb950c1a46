"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding."""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyflow.llm import arrow_text, tables

#: How byte-level BPE cuts text into pieces that merges never cross.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_PIECES = 300_000
CACHED_PAIRS = 400_000
CHARS_AT_ONCE = 1 << 20
LETTER, NUMBER, SPACE, OTHER = range(4)
NEVER = 1 << 60


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return ({chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)})


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point, as ``PIECES`` tells them apart."""
    points = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(0x110000))
    table = np.full(len(points), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, points):
            table[found.start():found.end()] = kind
    return table


def piece_starts(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of ``PIECES`` begin in texts given as code points.

    A piece is a run of one class. The last white space before other characters
    stands apart from those before it, and joins what follows if it is a blank.
    English contractions after a letter or number end where their letters do.
    """
    kind = _classes()[points]
    first = np.zeros(len(points) + 1, bool)
    first[offsets] = True
    starts = first[:-1].copy()
    starts[1:] |= kind[1:] != kind[:-1]
    after = 1 + np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:-1])
    starts[after - 1] = True
    starts[after[points[after - 1] == ord(" ")]] = False
    marks = np.flatnonzero(starts & (points == ord("'")))
    for letters in ("s", "t", "m", "d", "re", "ve", "ll"):
        own = marks[marks + len(letters) < len(points)]
        for k, letter in enumerate(letters, 1):
            own = own[(points[own + k] == ord(letter)) & ~first[own + k]]
        starts[own + 1] = False
        ends = own + len(letters) + 1
        starts[ends[ends < len(points)]] = True
    return np.flatnonzero(starts)


def distinct_pieces(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray | None, np.ndarray]:
    """One piece of each content, and for every piece the place of its content among them.

    Pieces are told apart by hash and then compared; should a hash join different
    ones, there is no such list (None).
    """
    narrow = points.astype("<u2") if not len(points) or points.max() < 1 << 16 else points
    width = narrow.itemsize
    _, where, which = np.unique(arrow_text.span_hashes(narrow.view(np.uint8), starts * width, ends * width),
                                return_index=True, return_inverse=True)
    first = where[which]
    lengths = ends - starts
    equal = np.array_equal(lengths, lengths[first])
    if equal and len(points):
        equal = np.array_equal(points[np.repeat(starts[first] - starts, lengths) + np.arange(len(points))], points)
    return (where if equal else None), which


class Encoder(dict):
    """Token ids of text pieces, packed as little-endian 32-bit integers, by piece hash.

    ``piece_ids`` encodes a piece. The last token of a prefix's encoding is unique:
    it is the token ending there that may follow the last token of the prefix before
    it. An automaton with suffix links finds all tokens that end at each place, so
    one pass fills in every prefix, and the ids follow backwards from the last one.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        symbols, vocab = _byte_symbols(), spec["model"]["vocab"]
        self.bytes = {i: bytes(symbols[c] for c in token) for token, i in vocab.items()
                      if all(c in symbols for c in token)}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes |= {i: content.encode() for content, i in self.specials.items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            made = vocab[left + right]
            if made in self.parts:
                raise ValueError(f"two merges make token {made}; prefixes would not have one last token")
            self.merges[vocab[left], vocab[right]] = rank
            self.parts[made], self.rank[made] = (vocab[left], vocab[right]), rank
        self.pairs: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            if token not in self.specials and self._reachable(i):
                text = self.bytes[i].decode("latin-1")
                self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()
        self.pattern = regex.compile(PIECES)
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.specials))) if self.specials else None

    def _apart(self, left: int, right: int, rank: int = NEVER) -> bool:
        """Whether no merge before ``rank`` joins two neighbouring tokens or parts of them.

        Undoes both tokens' merges, latest first. What touches the border between two
        merges had the time until the later one to be merged across it. Of equal
        merges the one further left comes first.
        """
        parts, ranks = self.parts, self.rank
        while True:
            if self.merges.get((left, right), NEVER) < rank:
                return False
            of_left, of_right = ranks.get(left, -1), ranks.get(right, -1)
            if of_left < 0 and of_right < 0:
                return True
            if of_left > of_right:
                rank, left = min(rank, of_left), parts[left][1]
            else:
                rank, right = min(rank, of_right + 1), parts[right][0]

    def _reachable(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as that token."""
        if token not in self.parts:
            return len(self.bytes[token]) == 1
        left, right = self.parts[token]
        return self._apart(left, right, self.rank[token])

    def piece_ids(self, piece: str) -> bytes:
        """The packed ids of one piece."""
        text = piece.encode().decode("latin-1")
        last = [-1] * (len(text) + 1)
        pairs = self.pairs
        for end, (token, size) in self.automaton.iter(text):
            if last[end + 1] >= 0:
                continue
            start = end + 1 - size
            if start:
                pair = last[start], token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= CACHED_PAIRS:
                        pairs.clear()
                    fits = pairs[pair] = self._apart(*pair)
                if not fits:
                    continue
            last[end + 1] = token
        ids, end = [], len(text)
        while end:
            ids.append(last[end])
            end -= len(self.bytes[last[end]])
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; special tokens' strings in it become those tokens."""
        packed, start = [], 0
        for found in self.special_pattern.finditer(text) if self.special_pattern else ():
            packed += map(self.piece_ids, self.pattern.findall(text[start:found.start()]))
            packed.append(struct.pack("<I", self.specials[found[0]]))
            start = found.end()
        return b"".join([*packed, *map(self.piece_ids, self.pattern.findall(text[start:]))])

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """``encode`` for many texts, each distinct piece being looked up once."""
        special = [bool(self.special_pattern and self.special_pattern.search(text)) for text in texts]
        joined = "".join("" if own else text for text, own in zip(texts, special, strict=True))
        offsets = np.cumsum([0, *(0 if own else len(text) for text, own in zip(texts, special, strict=True))])
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        starts = piece_starts(points, offsets) if len(points) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(points))[:len(starts)]
        where, which = distinct_pieces(points, starts, ends)
        if where is None:
            return [self.encode(text) for text in texts]
        if len(self) + len(where) > CACHED_PIECES:
            self.clear()
        packed = []
        for start, end in zip(starts[where].tolist(), ends[where].tolist(), strict=True):
            piece = joined[start:end]
            ids = self.get(piece)
            if ids is None:
                ids = self[piece] = self.piece_ids(piece)
            packed.append(ids)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids = np.frombuffer(b"".join(packed), "<u4")
        counts = sizes[which]
        done = np.concatenate(([0], np.cumsum(counts)))
        shift = (np.cumsum(sizes) - sizes)[which] - done[:-1]
        flat = ids[np.repeat(shift, counts) + np.arange(done[-1])]
        cuts = done[np.searchsorted(starts, offsets)]
        return [self.encode(text) if own else flat[a:b].tobytes()
                for text, own, a, b in zip(texts, special, cuts[:-1], cuts[1:], strict=True)]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that form no character become U+FFFD."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder(vocabulary: bytes) -> Encoder:
    return Encoder(zlib.decompress(vocabulary).decode())


def _vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return zlib.compress(file.read())


def encode(docs: DataFrame, vocabulary_path: str, decoded: bool = False) -> DataFrame:
    """One row per document: doc_id, ids and, if asked for, decoded.

    ``vocabulary_path`` names a tokenizer JSON file with a byte-level BPE model, read
    once where the job is started. ``ids`` holds the token ids of the whole text as
    little-endian 32-bit integers; ``decoded`` is the text they give back.

    NULL counts as the empty text, which has no ids. Repeated rows are encoded each;
    columns other than doc_id and text are ignored.
    """
    vocabulary = _vocabulary(vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(vocabulary)
        for batch in batches:
            for start, _, offsets in arrow_text.slices(batch.column("text"), CHARS_AT_ONCE):
                rows = batch.slice(start, len(offsets) - 1)
                ids = model.encode_all([text or "" for text in rows.column("text").to_pylist()])
                columns = [rows.column("doc_id"), pa.array(ids, pa.binary())]
                if decoded:
                    columns.append(pa.array(map(model.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][:len(columns)])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, ids binary" + ", decoded string" * decoded)


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id, text: the texts of ``encoded`` (doc_id, ids). NULL ids give an empty text."""
    vocabulary = _vocabulary(vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(vocabulary)
        for batch in batches:
            texts = [model.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {id_type}, text string")


def encode_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (encode(tables.read(spark, root, "documents"), path, decoded=True)
            .select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))
