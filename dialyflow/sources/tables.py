"""Reading the source tables with their declared column types.

Tables are Parquet datasets named after the table under one root folder
(``<root>/<name>.parquet``), or any DataFrame the caller already holds.
Reading through a declared schema keeps Parquet's column pruning and filter
pushdown: only the columns a plan uses are read, and day filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dialyflow import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table, read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_jdbc(spark: SparkSession, url: str, table: str, name: str,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 1,
              properties: dict[str, str] | None = None) -> DataFrame:
    """One source table from a JDBC database, cast to its declared schema.

    With a numeric ``partition_column`` and bounds, the read is split into
    ``num_partitions`` parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    schema = schemas.TABLES[name]
    lower = {c.lower(): c for c in df.columns}
    return df.select([df[lower[f.name.lower()]].cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def read_or_empty(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when no batch
    has written a file there yet (without a schema that is an error)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if schema is not None and err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], schema)
        raise


class Tables:
    """Lazy access to the source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
