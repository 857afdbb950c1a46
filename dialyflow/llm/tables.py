"""Table access shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyflow.session import run_folder


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Later steps read the files, so a lost executor costs no recomputation and
    several consumers share one evaluation.
    """
    path = f"{run_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """``left`` joined to ``right`` on ``keys``, where NULL equals NULL."""
    other = right.select(*(right[c].alias(f"_right_{c}" if c in keys else c) for c in right.columns))
    same = [left[k].eqNullSafe(other[f"_right_{k}"]) for k in keys]
    return left.join(other, same, how).drop(*(f"_right_{k}" for k in keys))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, n_rows: int) -> DataFrame:
    """``rows`` joined to ``groups``, one row a ``key`` with its number of rows as ``size``.

    Groups with over a thousandth of all ``n_rows``, of which there are a thousand at
    most, are broadcast, so that no task receives the rows of a very common key.
    """
    common = F.col("size") * 1000 > n_rows
    large = groups.where(common)
    others = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return (rows.join(F.broadcast(large), key)
            .unionByName(others.join(groups.where(~common), key)))
