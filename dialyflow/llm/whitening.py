"""Whitened embeddings: uncorrelated components of unit variance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyflow.llm import tables

STEPS, OFFSET = 64, 1_000_000


def stepped(vectors: DataFrame) -> DataFrame:
    """vec_id, x: every usable vector on a grid, each entry c as floor(64 * c) + 1,000,000.

    Vectors that are NULL, empty, or hold NULL, infinite or not-a-number entries are left out.
    """
    entry = F.col("embedding").getItem
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return (vectors.select("vec_id", "embedding").where((F.size("embedding") > 0) & entry(0).isNotNull() & usable)
            .select("vec_id", F.transform("embedding", lambda c: (F.floor(c.cast("double") * STEPS) + OFFSET)
                                          .cast("long")).alias("x")))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def covariance(distinct: DataFrame, column: str, n: int, sums: np.ndarray | None = None) -> np.ndarray:
    """Covariance (divisor ``n``) of the vectors in ``column``, each counted ``weight`` times.

    ``sums`` has the weighted sums per dimension, subtracted before multiplying; without
    them, the vectors count as centred. Every task multiplies its own vectors, and the
    products are added up by entry, so that only one matrix reaches the driver.
    """
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            if len(batch):
                values = _matrix(batch[column])
                centred = values if sums is None else (n * values - sums) / n
                total = total + (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        if np.ndim(total):
            yield pd.DataFrame({"row": range(len(total)), "values": list(total)})

    entries = (distinct.select(column, "weight").mapInPandas(products, "row int, values array<double>")
               .select("row", F.posexplode("values").alias("at", "value"))
               .groupBy("row", "at").agg(F.sum("value").alias("value")).toPandas())
    size = int(entries["row"].max()) + 1
    matrix = np.empty((size, size))
    matrix[entries["row"], entries["at"]] = entries["value"]
    return matrix / n


def directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that can't be told from zero are left out.
    """
    values, vectors = np.linalg.eigh(matrix)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    real = values > len(matrix) * np.finfo(float).eps * max(values[0], np.finfo(float).tiny)
    return values[real], vectors[:, real]


def _projected(distinct: DataFrame, n: int, sums: np.ndarray, scaled: np.ndarray) -> DataFrame:
    """key, size, weight, deviation, whitened: each distinct vector on the columns of ``scaled``."""
    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            offsets = n * _matrix(batch["x"]) - sums
            # The squares only fit into 64 bits up to a size of the table.
            if float(np.abs(offsets).max()) ** 2 * offsets.shape[1] < 2 ** 62:
                deviation = (offsets * offsets).sum(axis=1).tolist()
            else:
                exact = (sum(int(v) ** 2 for v in row) for row in offsets)
                deviation = [v if v < 2 ** 63 else None for v in exact]
            yield pd.DataFrame({"key": batch["key"], "size": batch["size"], "weight": batch["weight"],
                                "deviation": pd.array(deviation, "Int64"),
                                "whitened": list(offsets / n @ scaled)})

    return distinct.mapInPandas(project, "key string, size long, weight long, deviation long, whitened array<double>")


def whiten(rows: DataFrame, most: int = 32, repeated: bool = True) -> DataFrame:
    """One row for every row of ``rows`` (vec_id, x) and component, ``most`` components at most.

    component: its number from 1, by falling variance; n: vectors fitted on; deviation:
    sum over the dimensions of (n * x - S)^2, S being their sums, or NULL where it
    passes 64 bits; whitened: the centred vector on the component, over its standard
    deviation; explained: the component's share of all variance; identity_error: largest
    difference between the covariance of all whitened vectors and the identity matrix.

    Equal vectors are fitted and whitened once. They count as often as they occur, or
    once each if not ``repeated``. Only vectors of the commonest length (of several,
    the longest) take part. Dimensions without any variance give no component, so equal
    vectors alone, and an empty table, give no rows. A repeated row gives repeated results.
    """
    key = F.sha2(F.array_join("x", ","), 256)
    counts = rows.groupBy("x").agg(F.count(F.lit(1)).alias("size"))
    distinct = tables.written(counts.select(
        key.alias("key"), "x", "size", (F.col("size") if repeated else F.lit(1).cast("long")).alias("weight")),
        "distinct_vectors")
    lengths = (distinct.groupBy(F.size("x").alias("length")).agg(F.sum("weight").alias("n"), F.sum("size").alias("rows"))
               .orderBy(F.desc("rows"), F.desc("length")).first())
    schema = (f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if lengths is None:
        return rows.sparkSession.createDataFrame([], schema)
    n, distinct = lengths["n"], distinct.where(F.size("x") == lengths["length"])
    totals = (distinct.select("weight", F.posexplode("x").alias("at", "entry")).groupBy("at")
              .agg(F.sum(F.col("weight") * F.col("entry")).alias("total")).orderBy("at").collect())
    sums = np.array([r["total"] for r in totals])

    fitted = covariance(distinct, "x", n, sums)
    values, vectors = directions(fitted, most)
    if not len(values):
        return rows.sparkSession.createDataFrame([], schema)
    projected = tables.written(_projected(distinct, n, sums, vectors / np.sqrt(values)), "whitened_vectors")
    error = float(np.abs(covariance(projected, "whitened", n) - np.eye(len(values))).max())

    explained = F.array(*(F.lit(float(v)) for v in values / np.trace(fitted)))
    joined = tables.join_groups(rows.select("vec_id", key.alias("key")), projected, "key", lengths["rows"])
    return (joined.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.element_at(explained, F.col("at") + 1).alias("explained"),
                    F.lit(error).alias("identity_error")))


def whiten_job(spark: SparkSession, root: str) -> DataFrame:
    """All usable embeddings in up to 32 whitened components."""
    return whiten(stepped(tables.read(spark, root, "embeddings")))
