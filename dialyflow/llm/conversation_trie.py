"""Which beginnings conversations share, and what computing each of them once saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialyflow.llm import parentheses, tables

KEY_BYTES = 16
TURNS_A_SHARD = 1 << 20
NO_ID = np.iinfo(np.int64).max
NO_ENDS = hashlib.sha256(b"").hexdigest()
COUNTS = ["convs", "least", "children", "leaves", "saved"]
PATH = "keys array<binary>, chars array<long>, " + "".join(f"{c} array<long>, " for c in COUNTS) + "ends array<string>"
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")


class Paths(NamedTuple):
    """Paths from the root, in order, end to end in flat arrays with an entry for every turn."""

    lengths: np.ndarray
    keys: np.ndarray
    chars: np.ndarray
    counts: dict[str, np.ndarray]
    """What hangs below an entry's node, besides the nodes of these paths."""
    ends: np.ndarray
    """Digest of the conversations that end at an entry, or None."""


class Trie:
    """The merged paths: nodes in preorder, with totals over their subtrees."""

    def __init__(self, paths: Paths):
        lengths = paths.lengths
        starts = np.cumsum(lengths) - lengths
        path = np.repeat(np.arange(len(lengths)), lengths)
        depth = np.arange(len(path)) - starts[path]
        above = np.where((path > 0) & (depth < lengths[path - 1]), starts[path - 1] + depth, -1)
        same = (above >= 0) & (paths.keys == paths.keys[above]).all(axis=1)
        shared = np.minimum.reduceat(np.where(same, lengths[path], depth), starts)
        new = depth >= shared[path]

        steps_in, steps_out = lengths - shared, lengths - np.append(shared[1:], 0)
        tree = parentheses.Parentheses(np.repeat(np.tile([True, False], len(lengths)),
                                                 np.column_stack((steps_in, steps_out)).ravel()))
        self.depth = depth[new]
        self.chars = paths.chars[new]
        n = len(self.depth)
        self.stops = tree.subtree_ends()
        # Numbers of the nodes of each depth, one depth after the other.
        self._levels, self._span = np.sort(self.depth * (n + 1) + np.arange(n)), n + 1
        self.parent = self._last_before(self.depth - 1, np.arange(n))
        self.node = self._last_before(depth, np.cumsum(new)[starts + lengths - 1][path])

        self.own = {c: np.zeros(n, np.int64) for c in COUNTS} | {"least": np.full(n, NO_ID)}
        for name, values in paths.counts.items():
            (np.minimum if name == "least" else np.add).at(self.own[name], self.node, values)
        self.ends = np.full(n, None, object)
        told = np.flatnonzero([e is not None for e in paths.ends])
        self.ends[self.node[told]] = paths.ends[told]

        def below(values: np.ndarray) -> np.ndarray:
            return parentheses.sums_within(values, self.stops)

        first, last = (np.searchsorted(self._levels, (self.depth + 1) * self._span + edge)
                       for edge in (np.arange(n), self.stops))
        convs = below(self.own["convs"])
        self.total = {
            "convs": convs,
            "least": parentheses.least_within(self.own["least"], self.stops),
            "children": self.own["children"] + last - first,
            "leaves": below(self.own["leaves"] + (tree.is_leaf & (self.own["children"] == 0))),
            "saved": below(self.own["saved"] + (convs - 1) * self.chars),
        }

    def _last_before(self, depth: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The last node of ``depth`` whose number is under ``before``; -1 above the root."""
        at = np.searchsorted(self._levels, depth * self._span + before) - 1
        return np.where(depth < 0, -1, self._levels[at] % self._span)

    def rows(self, nodes: np.ndarray, parents: np.ndarray) -> list[pa.Array]:
        """The columns of NODE for ``nodes``, with ``parents`` as their parents' conversation (NO_ID: NULL)."""
        total = {name: values[nodes] for name, values in self.total.items()}
        ends = [NO_ENDS if e is None else e for e in self.ends[nodes]]
        return [pa.array(total["least"]), pa.array(self.depth[nodes]), pa.array(parents, mask=parents == NO_ID),
                *(pa.array(total[c]) for c in ("convs", "children", "leaves", "saved")), pa.array(ends, pa.string())]


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _keys(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(_flat(column)), np.uint64).reshape(-1, KEY_BYTES // 8)


def _lengths(column: pa.ChunkedArray) -> np.ndarray:
    return np.diff(column.combine_chunks().offsets.to_numpy()).astype(np.int64)


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes whose subtree lies in this shard for sure, and the shard's first and last path.

    Other shards may continue those two paths, so they go on with what hangs off them.
    ``parent`` tells for a node just below one of them where: shard, path and depth.
    """
    batches = [b for b in batches if len(b)]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    lengths = _lengths(table["keys"])
    last_entry = np.cumsum(lengths) - 1
    keys = _keys(table["keys"])
    convs, least, ends = np.zeros(len(keys), np.int64), np.full(len(keys), NO_ID), np.full(len(keys), None, object)
    for column, values in (("n", convs), ("conv_id", least), ("ends_sha256", ends)):
        values[last_entry] = table[column].to_numpy()
    trie = Trie(Paths(lengths, keys, _flat(table["chars"]), {"convs": convs, "least": least}, ends))

    edges = [np.arange(lengths[0])]
    if len(lengths) > 1:
        edges.append(np.arange(len(keys) - lengths[-1], len(keys)))
    side = np.full(len(trie.depth), -1)
    for k in reversed(range(len(edges))):
        side[trie.node[edges[k]]] = k
    inner = np.flatnonzero(side < 0)
    hanging = inner[side[trie.parent[inner]] >= 0]
    for name, values in trie.own.items():
        more = 1 if name == "children" else trie.total[name][hanging]
        (np.minimum if name == "least" else np.add).at(values, trie.parent[hanging], more)

    shard = TaskContext.get().partitionId()
    at = side[trie.parent[inner]]
    parents = np.where(at < 0, trie.total["least"][trie.parent[inner]], NO_ID)
    where = pa.StructArray.from_arrays(
        [pa.array(np.full(len(inner), shard)), pa.array(at), pa.array(trie.depth[inner] - 1)],
        ["shard", "path", "depth"], mask=pa.array(at < 0))
    names = [c.split()[0] for c in NODE.split(", ")]
    schema = pa.schema([*((n, pa.string() if n == "ends_sha256" else pa.int64()) for n in names),
                        ("parent", where.type), ("edge", _edge_type())])
    yield pa.RecordBatch.from_arrays(
        [*trie.rows(inner, parents), where, pa.nulls(len(inner), _edge_type())], schema=schema)

    rows = []
    for k, entries in enumerate(edges):
        nodes = trie.node[entries]
        own = side[nodes] == k
        rows.append({"shard": shard, "path": k, "keys": [row.tobytes() for row in keys[entries]],
                     "chars": trie.chars[nodes], "ends": np.where(own, trie.ends[nodes], None)}
                    | {c: np.where(own, trie.own[c][nodes], NO_ID if c == "least" else 0) for c in COUNTS})
    edge = pa.array(rows, _edge_type())
    yield pa.RecordBatch.from_arrays([*(pa.nulls(len(edge), t) for t in schema.types[:-1]), edge], schema=schema)


def _edge_type() -> pa.DataType:
    longs = pa.list_(pa.int64())
    return pa.struct([("shard", pa.int64()), ("path", pa.int64()), ("keys", pa.list_(pa.binary())), ("chars", longs),
                      *((c, longs) for c in COUNTS), ("ends", pa.list_(pa.string()))])


def _spine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shards' first and last paths merged: one row for each entry of each path.

    ``first`` marks one entry of every node; the others say where a shard's nodes find their parent.
    """
    batches = [b for b in batches if len(b)]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    lengths = _lengths(table["keys"])
    trie = Trie(Paths(lengths, _keys(table["keys"]), _flat(table["chars"]), {c: _flat(table[c]) for c in COUNTS},
                      _flat(table["ends"])))
    parents = np.where(trie.parent < 0, NO_ID, trie.total["least"][trie.parent])
    first = np.zeros(len(trie.node), bool)
    first[np.unique(trie.node, return_index=True)[1]] = True
    names = ["shard", "path", "first", *(c.split()[0] for c in NODE.split(", "))]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(table[c].to_numpy(), lengths)) for c in ("shard", "path")] + [pa.array(first)]
        + trie.rows(trie.node, parents[trie.node]), names)


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of equal sequences as one text of comma-joined ids each."""
    for batch in batches:
        if len(batch):
            yield (batch.groupby("sequence", sort=False)["conv_id"]
                   .agg(first="first", ids=lambda ids: ",".join(map(str, ids))).reset_index())


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each sequence's pieces, which come in order; only one digest is open at a time."""
    current, digest = None, None
    for batch in batches:
        done = []
        for sequence, ids in zip(batch["sequence"], batch["ids"]):
            if sequence == current:
                digest.update(b"," + ids.encode())
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = sequence, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["sequence", "ends_sha256"])
    if current is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["sequence", "ends_sha256"])


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, at (from 1), key, chars: every turn in order, its role and text as a 128-bit hash.

    NULL turns come first; turns with the same number are ordered by role, then hash.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.substring(F.unhex(F.sha2(content, 256)), 1, KEY_BYTES).alias("key"),
        F.length(text).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "key")
    return turns.select("conv_id", F.row_number().over(order).alias("at"), "key", "chars")


def with_shared_openings(turns: DataFrame, block: int = 100, longest: int = 5) -> DataFrame:
    """``turns`` with each conversation's opening taken from the first one of its block.

    Of conversation c the first h turns, h being the CRC-32 of its number modulo
    ``longest`` + 1, give way to the first h turns of conversation c - c % ``block``.
    A conversation left without turns keeps a row without a key.
    """
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)
    turns = turns.withColumn("taken", taken)
    openings = (turns.where((F.col("conv_id") % block == 0) & (F.col("at") <= longest))
                .select(F.col("conv_id").alias("head"), "at", "key", "chars"))
    asking = (turns.where("at = 1 AND taken > 0")
              .select("conv_id", "taken", (F.col("conv_id") - F.col("conv_id") % block).alias("head")))
    opened = asking.join(openings, "head").where("at <= taken").select("conv_id", "at", "key", "chars")
    own = F.col("at") > F.col("taken")
    return opened.union(turns.select("conv_id", "at", F.when(own, F.col("key")), F.when(own, F.col("chars"))))


def prefix_trie(turns: DataFrame, shards: int | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (conv_id, at, key, chars).

    conv_id: its smallest conversation; depth: its number of turns, 0 for the root;
    parent_conv_id; n_convs: conversations that begin so; n_children; n_leaves: childless
    nodes at or below it; saved_tokens: characters saved at or below it when each node's
    last turn is computed once and not for every conversation; ends_sha256: SHA-256 of
    the comma-joined ids of the conversations that end there.

    Equal conversations are counted first. The distinct ones are sorted and cut into
    ``shards`` ranges, each a tree of balanced parentheses. Only nodes on a range's first
    and last path can go on in another range: these paths, two a range, are merged in
    one task. A range and a single conversation must fit into a task's memory, with
    about 100 bytes a turn. No conversations give no rows. A row without a key counts as no turn.
    """
    spark = turns.sparkSession
    turn = F.when(F.col("key").isNotNull(), F.struct("at", "key", "chars"))
    path = F.array_sort(F.collect_list(turn))
    root = F.array(F.lit(bytes(KEY_BYTES)))
    convs = turns.groupBy("conv_id").agg(path.alias("path"))
    convs = tables.written(convs.select(
        "conv_id", F.sha2(F.array_join(F.transform("path.key", F.hex), ""), 256).alias("sequence"),
        F.concat(root, "path.key").alias("keys"),
        F.concat(F.array(F.lit(0).cast("long")), "path.chars").alias("chars")), "conversation_paths")

    pieces = (convs.select("sequence", "conv_id").repartitionByRange("sequence", "conv_id")
              .sortWithinPartitions("sequence", "conv_id")
              .mapInPandas(_pieces, "sequence string, first long, ids string"))
    digests = (pieces.repartition("sequence").sortWithinPartitions("sequence", "first")
               .mapInPandas(_digests, "sequence string, ends_sha256 string"))
    distinct = tables.written(
        convs.groupBy("sequence").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"),
                                      F.first("keys").alias("keys"), F.first("chars").alias("chars"))
        .join(digests, "sequence").drop("sequence"), "distinct_conversations")

    if shards is None:
        entries = distinct.agg(F.sum(F.size("keys"))).first()[0] or 0
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), entries // TURNS_A_SHARD + 1)
    parts = tables.written(
        distinct.repartitionByRange(shards, "keys").sortWithinPartitions("keys")
        .mapInArrow(_shard, f"{NODE}, parent struct<shard: long, path: long, depth: long>, "
                            f"edge struct<shard: long, path: long, {PATH.replace(' array', ': array')}>"), "trie_shards")
    spine = tables.written(
        parts.where("edge IS NOT NULL").select("edge.*").repartition(1).sortWithinPartitions("keys")
        .mapInArrow(_spine, f"shard long, path long, first boolean, {NODE}"), "trie_spine")

    columns = [c.split()[0] for c in NODE.split(", ")]
    inner = parts.where("edge IS NULL AND parent IS NULL").select(columns)
    # Two paths a shard, so this side stays small.
    above = F.broadcast(spine.select(F.struct("shard", "path", "depth").alias("parent"),
                                     F.col("conv_id").alias("parent_conv_id")))
    hanging = parts.where("parent IS NOT NULL").drop("parent_conv_id").join(above, "parent").select(columns)
    return inner.union(hanging).union(spine.where("first").select(columns))


def prefix_trie_job(spark: SparkSession, root: str) -> DataFrame:
    """The beginnings that conversations share once each block of 100 shares its openings."""
    return prefix_trie(with_shared_openings(ordered_turns(tables.read(spark, root, "conversations"))))
