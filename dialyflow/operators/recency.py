"""Recency operators: the latest row per key, the newest N rows per key, and the
latest non-missing value of each column per key.

Ranking uses ``row_number``/``dense_rank`` over a window with an equality filter
on the rank, which Spark plans as a ``WindowGroupLimit`` on both sides of the
shuffle: each map task keeps only its N best rows per key before anything is
sent, so a key holding a large share of the rows costs no more network than any
other key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o).desc() if isinstance(o, str) else o for o in order]


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  n: int, rank_col: str | None = None, dense: bool = False) -> DataFrame:
    """The first ``n`` rows of each key group under ``order`` (strings mean descending).

    With ``dense`` the rank is ``dense_rank``, so rows that tie on every order
    column (such as load copies of one record) share a slot.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    rank = (F.dense_rank() if dense else F.row_number()).over(w)
    name = rank_col or "__rank"
    out = df.withColumn(name, rank).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The single first row of each key group under ``order``."""
    return top_n_per_key(df, keys, order, 1)


def latest_non_null(df: DataFrame, keys: Sequence[str], columns: dict[str, str],
                    order: Sequence[Column], extra: Sequence[Column] = ()) -> DataFrame:
    """Per key, for each column separately, its value on the greatest ``order``
    among the rows where that column is not NULL.

    ``columns`` maps output names to input columns. ``order`` must be a total
    order (add a unique tie-break); several columns are compared as one struct. One aggregate,
    one shuffle, with partial aggregation before the shuffle; ``extra``
    aggregates ride along in the same pass.
    """
    position = order[0] if len(order) == 1 else F.struct(*order)
    aggs = [
        F.max_by(F.col(src), F.when(F.col(src).isNotNull(), position)).alias(out)
        for out, src in columns.items()
    ]
    return df.groupBy(*keys).agg(*aggs, *extra)


def _local_newest(keys: list[str], order: list[str], unique: str, n: int):
    """Per Arrow batch: drop repeated ``unique`` values, then keep the first ``n``
    rows of each key group under ``order`` (descending)."""
    sort_keys = [(k, "ascending") for k in keys] + [(o, "descending") for o in order]

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            t = pa.Table.from_batches([batch])
            t = t.take(pc.sort_indices(t, sort_keys=sort_keys + [(unique, "ascending")]))
            m = t.num_rows
            same_group = np.ones(m, dtype=bool)
            same_group[0] = False
            for k in keys:
                col = t.column(k)
                eq = pc.fill_null(pc.equal(col.slice(1), col.slice(0, m - 1)), False)
                both_null = pc.and_(pc.is_null(col.slice(1)), pc.is_null(col.slice(0, m - 1)))
                same_group[1:] &= pc.or_(eq, both_null).to_numpy(zero_copy_only=False)
            u = t.column(unique)
            same_id = np.zeros(m, dtype=bool)
            same_id[1:] = pc.fill_null(pc.equal(u.slice(1), u.slice(0, m - 1)), False) \
                .to_numpy(zero_copy_only=False) & same_group[1:]
            keep = ~same_id
            # Position of each kept row inside its key group.
            starts = np.flatnonzero(~same_group)
            group = np.cumsum(~same_group) - 1
            kept_before = np.cumsum(keep) - keep
            pos = kept_before - kept_before[starts][group]
            keep &= pos < n
            yield from t.filter(pa.array(keep)).to_batches()
    return reduce


def partial_top_n(df: DataFrame, keys: Sequence[str], order: Sequence[str], unique: str,
                  n: int) -> DataFrame:
    """Within each Arrow batch of the input, the newest ``n`` distinct rows of each key group.

    A map-side reduction before a ranking shuffle: rows beyond a batch's own
    newest ``n`` can never be among a group's newest ``n``, and repeated copies of
    one ``unique`` value collapse to one, so neither a dominant key nor a
    heavily copied row sends more than ``n`` rows per batch into the shuffle. The
    final ranking after the shuffle stays a Spark window.
    """
    return df.mapInArrow(_local_newest(list(keys), list(order), unique, n), df.schema)
