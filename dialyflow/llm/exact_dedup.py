"""Exact duplicates: texts that are equal once their white space is removed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyflow.llm import tables

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def md5_128(content: Column) -> Column:
    return F.unhex(F.md5(content))


def exact_duplicates(docs: DataFrame,
                     content_hash: Callable[[Column], Column] = md5_128) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Documents fall into groups by a 128-bit hash of their text without white
    space. Of each group the row with the most characters stays, ties going to the
    smallest doc_id. The text of every further member is compared with that of the
    row that stays; where a hash turns out to join different texts, its rows are
    grouped again by their SHA-256.

    A NULL text counts as empty, and all empty texts form one group. A repeated
    row (same doc_id and text) appears as often as it came. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    keyed = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .select("doc_id", F.length("text").alias("n_chars"),
                     F.regexp_replace("text", WHITE_SPACE, "").alias("content"))
             .withColumn("content_hash", content_hash(F.col("content"))))
    narrow = tables.written(
        keyed.select("doc_id", "n_chars", "content_hash",
                     F.sha2("content", 256).alias("text_sha256")), "content_hashes")

    def groups(rows: DataFrame, *keys: str) -> DataFrame:
        best = F.min(F.struct((-F.col("n_chars")).alias("order"), "doc_id"))
        return (rows.groupBy(*keys).agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
                .select(*keys, F.col("best.doc_id").alias("keep_id"), "group_size"))

    repeated = groups(narrow, "content_hash").where("group_size > 1")
    members = keyed.join(repeated, "content_hash")
    staying = (members.where(F.col("doc_id") == F.col("keep_id"))
               .groupBy("content_hash").agg(F.min("content").alias("kept_content")))
    collisions = (members.join(staying, "content_hash")
                  .where(F.col("content") != F.col("kept_content"))
                  .select("content_hash", F.lit(True).alias("mixed")).distinct())

    classed = (narrow.join(collisions, "content_hash", "left")
               .withColumn("part", F.when(F.col("mixed"), F.col("text_sha256")).otherwise("")))
    return (classed.join(groups(classed, "content_hash", "part"), ["content_hash", "part"])
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(tables.read(spark, root, "documents"))
