"""Repeated lines, equal or one word apart, found by a deletion-neighbourhood join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialyflow.llm import tables

LINE_KEY = ["key_1", "key_2"]

#: Scripts written without blanks, with their punctuation: Thai to Tibetan, Burmese, Khmer, Chinese and Japanese.
UNSPACED = r"[\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3001-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF01-\uFF9F\x{20000}-\x{3FFFF}]"

#: Any character after the alphabets of Europe, the Near East and India.
BEYOND_ALPHABETS = r"[\u0E00-\x{10FFFF}]"
#: From this many words on, lines are taken apart word by word and not in one piece.
LONG_LINE = 1000


def _folded(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with column ``name`` in lower case, white space within its lines folded to single blanks.

    Characters of scripts written without blanks become words of their own. Most texts
    have neither, which is quicker to find out than to replace nothing. Each step is a
    column of its own, so that it is computed once.
    """
    text = F.col(name)
    # ASCII texts have as many bytes as characters, which takes no search.
    beyond = (F.octet_length(text) > F.length(text)) & text.rlike(BEYOND_ALPHABETS)
    uneven = reduce(Column.__or__, (text.contains(s) for s in ("  ", "\t", "\v", "\f", "\r")))
    spaced = F.when(F.col("beyond"), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    folded = F.regexp_replace(spaced, r"[\x20\x09\x0B-\x0D\u3000]{2,}|[\x09\x0B-\x0D\u3000]", " ")
    return (rows.withColumn(name, F.lower(text)).withColumn("beyond", beyond)
            .withColumn(name, F.when(F.col("beyond") | uneven, folded).otherwise(text)).drop("beyond"))


def _cut(line: Column, n: Column) -> Column:
    """``line`` before its ``n``-th blank or, with ``n`` below 0, behind the blank that is -``n``-th from its end."""
    return F.call_function("substring_index", line, F.lit(" "), n)


def _n_words(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _halves(line: Column, n: Column) -> Column:
    """Hashes of the halves of a line of ``n`` words: lines one word apart have at least one in common.

    The edit lies in the second half, so the first half is the same, or the other
    way round. An added word shifts the middle, so the halves of n - 1 words count
    too, of which one is the same as for n. No half is empty.
    """
    def piece(side: str, length: Column) -> Column:
        length = F.greatest(F.lit(1), length)
        return F.xxhash64(F.lit(side), _cut(line, length if side == "head" else -length))

    half = F.floor(n / 2).cast("int")
    shifted = F.when(n % 2 == 1, piece("tail", half)).otherwise(piece("head", half - 1))
    return F.array_distinct(F.array(piece("head", half), piece("tail", n - half), shifted))


def _without(words: Column, at: Column) -> Column:
    """``words`` without the one at position ``at``, counted from 0."""
    return F.concat(F.slice(words, F.lit(1), at), F.slice(words, at + 2, F.size(words)))


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two word lists differ by at most one word changed, added or left out."""
    longer = F.when(F.size(a) >= F.size(b), a).otherwise(b)
    shorter = F.when(F.size(a) >= F.size(b), b).otherwise(a)
    differs = F.zip_with(longer, shorter, lambda x, y: ~x.eqNullSafe(y))
    first = (F.array_position(differs, True) - 1).cast("int")
    same_length = F.size(longer) == F.size(shorter)
    return ((first < 0)
            | (same_length & (_without(longer, first) == _without(shorter, first)))
            | ((F.size(longer) == F.size(shorter) + 1) & (_without(longer, first) == shorter)))


def _near(distinct: DataFrame, docs: DataFrame, min_shared: int) -> DataFrame:
    """key_1, key_2, near_first: lines for which an earlier line one word apart exists."""
    halves = distinct.select(*LINE_KEY, "first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    suspects = (halves.join(shared, "half").select(*LINE_KEY, "first").distinct()
                .select(*LINE_KEY, F.col("first.doc_id").alias("of_doc"),
                        F.col("first.line_no").alias("of_line")))
    # The words of a suspect line are read again where it first stands.
    wanted = suspects.groupBy("of_doc").agg(F.collect_list(F.struct("of_line", *LINE_KEY)).alias("wanted"))
    texts = (docs.join(wanted, F.col("doc_id") == F.col("of_doc"))
             .select("doc_id", F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
             .select("doc_id", F.col("w.of_line").alias("line_no"), F.col("w.key_1").alias("key_1"),
                     F.col("w.key_2").alias("key_2"),
                     F.get("lines", F.col("w.of_line")).alias("line")))
    texts = tables.written(_folded(texts, "line").withColumn("line", F.trim("line")), "suspect_texts")
    # Two rows of one doc_id may differ in text; only the line that was hashed counts.
    texts = texts.where(_line_keys()[0] == F.col("key_1")).dropDuplicates(["doc_id", "line_no"])
    # Sorted first, the lines get numbers in the order of their first places.
    lines = tables.written(
        texts.orderBy("doc_id", "line_no").withColumnRenamed("line", "content")
        .withColumns({"line": F.monotonically_increasing_id(), "n": _n_words(F.col("content"))}), "suspect_lines")
    found = _earliest_neighbours(tables.written(_variants(lines, min_shared), "line_variants"))
    other = lines.select(F.struct("doc_id", "line_no").alias("near_first"), F.col("line").alias("near_line"),
                         F.col("content").alias("near_content"))
    return (found.join(lines, "line").join(other, "near_line")
            .where(within_one_word(F.split("content", " "), F.split("near_content", " ")))
            .groupBy(*LINE_KEY).agg(F.min("near_first").alias("near_first")))


def _variants(lines: DataFrame, min_shared: int) -> DataFrame:
    """line, at, variant: a hash of each line without its word ``at``.

    With ``at`` -1 the hash is that of the whole line. Variants of less than ``min_shared``
    characters, with a blank behind each word, are left out: lines that share one have too
    little in common. Lines of ``LONG_LINE`` words get both kinds of hashes, so that they
    meet those with a word less and those with a word more.
    """
    ended = F.concat("content", F.lit(" "))
    # Of the whole line, all is behind the word that is missing.
    ahead = F.when(F.col("at") > 0, F.concat(_cut(ended, F.col("at")), F.lit(" "))).otherwise("")
    rest = F.concat(ahead, _cut(ended, F.col("at") - F.col("n")))
    short = (lines.where(F.col("n") <= LONG_LINE)
             .select("line", "content", "n", F.explode(F.sequence(F.lit(-1), F.col("n") - 1)).alias("at"))
             .select("line", "at", rest.alias("rest")).where((F.col("at") < 0) | (F.length("rest") >= min_shared))
             .select("line", "at", F.xxhash64("rest").alias("variant")))
    return short.union(_variants_of_long_lines(lines.where(F.col("n") >= LONG_LINE)))


def _variants_of_long_lines(lines: DataFrame) -> DataFrame:
    """Such hashes for lines of any length, whose variants are all long enough.

    A line's hash combines those of its words and their places, and behind a missing word
    places move up by one, so running combinations from either end give all variants in one pass.
    """
    line = Window.partitionBy("line")
    before = line.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    through = line.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    words = (lines.select("line", F.posexplode(F.split("content", " ")).alias("at", "word"))
             .select("line", "at", F.xxhash64("word", "at").alias("placed"),
                     F.xxhash64("word", F.col("at") - 1).alias("moved")))
    ahead = F.coalesce(F.bit_xor("placed").over(before), F.lit(0))
    behind = F.bit_xor("moved").over(line).bitwiseXOR(F.bit_xor("moved").over(through))
    cut = words.select("line", "at", ahead.bitwiseXOR(behind).alias("variant"))
    whole = words.groupBy("line").agg(F.bit_xor("placed").alias("variant"))
    return cut.union(whole.select("line", F.lit(-1).alias("at"), "variant"))


def _earliest_neighbours(variants: DataFrame) -> DataFrame:
    """line, near_line: for each line the earliest one that shares a variant.

    Equal variants cut at one place are lines with one word changed there; a whole
    line equal to a cut one is a line with one word added.
    """
    by_place = (variants.groupBy("variant", "at")
                .agg(F.min("line").alias("same_place"), F.count(F.lit(1)).alias("n")))
    by_variant = (by_place.groupBy("variant").agg(
        F.min(F.when(F.col("at") < 0, F.col("same_place"))).alias("whole"),
        F.min(F.when(F.col("at") >= 0, F.col("same_place"))).alias("cut"), F.sum("n").alias("n_all"))
        .where("n_all > 1").drop("n_all"))
    earliest = (by_place.join(by_variant, "variant")
                .select("variant", "at", F.when(F.col("at") < 0, F.col("cut"))
                        .otherwise(F.least("same_place", "whole")).alias("near_line")))
    return (variants.join(earliest, ["variant", "at"]).where(F.col("near_line") < F.col("line"))
            .select("line", "near_line").distinct())


def _line_keys() -> tuple[Column, Column]:
    return F.xxhash64("line").alias("key_1"), F.xxhash64(F.lit(1), "line").alias("key_2")


def repeated_lines(docs: DataFrame, min_shared: int = 18) -> DataFrame:
    """doc_id, line_no, like_doc_id, like_line_no: lines that an earlier line repeats.

    Lines are compared as lower-case words; in scripts written without blanks every
    character is a word. A line counts as repeated when an equal line stands earlier,
    by doc_id and line number (from 0), or one that differs in one word (changed,
    added or left out) and shares words of at least ``min_shared`` characters with it,
    counting a blank behind each word.

    Blank lines never count, and NULL and empty texts have no others. Of rows with the
    same doc_id and text, neither repeats the other. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    split = (_folded(docs, "text").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .select("doc_id", "line_no", F.trim("line").alias("line")).where("line != ''")
             .withColumn("n", _n_words(F.col("line"))))
    halves = F.when(F.length("line") + 1 >= min_shared, _halves(F.col("line"), F.col("n")))
    lines = tables.written(split.select("doc_id", "line_no", *_line_keys(), halves.alias("halves")), "lines")
    distinct = lines.groupBy(*LINE_KEY).agg(
        F.min(F.struct("doc_id", "line_no", "halves")).alias("head"), F.count(F.lit(1)).alias("n_lines"))
    distinct = distinct.select(*LINE_KEY, F.struct("head.doc_id", "head.line_no").alias("first"),
                               "head.halves", "n_lines")
    near = _near(distinct, docs, min_shared)
    earlier = (distinct.join(near, LINE_KEY, "left").where("n_lines > 1 or near_first is not null")
               .select(*LINE_KEY, F.coalesce("near_first", "first").alias("like")))
    return (lines.select("doc_id", "line_no", *LINE_KEY).join(earlier, LINE_KEY)
            .where(F.col("like") < F.struct("doc_id", "line_no"))
            .select("doc_id", "line_no", F.col("like.doc_id").alias("like_doc_id"),
                    F.col("like.line_no").alias("like_line_no")))


def without_repeated_lines(docs: DataFrame, **settings: int) -> DataFrame:
    """``docs`` with repeated lines cut from the texts; all columns stay.

    A document of which no line stays is left out; one that had no text to begin
    with stays as it is.
    """
    cut = (repeated_lines(docs, **settings).groupBy("doc_id")
           .agg(F.collect_set("line_no").alias("_cut")).withColumnRenamed("doc_id", "_cut_id"))
    lines = docs.withColumn("text", F.split("text", "\n"))
    joined = lines.join(cut, docs["doc_id"] == cut["_cut_id"], "left")
    numbers = F.array_except(F.sequence(F.lit(0), F.size("text") - 1), F.col("_cut"))
    kept = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.transform(numbers, lambda i: F.get("text", i)))
    return (joined.withColumn("text", F.array_join(kept, "\n"))
            .where(F.col("_cut").isNull() | (F.trim("text") != "")).select(*docs.columns))


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: doc_id, n_lines, n_repeated and the numbers of its repeated lines."""
    docs = tables.read(spark, root, "documents")
    cut = (repeated_lines(docs).groupBy("doc_id")
           .agg(F.sort_array(F.collect_set("line_no")).alias("repeated")))
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    return (docs.select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(n_lines).alias("n_lines"))
            .join(cut, "doc_id", "left")
            .select("doc_id", "n_lines", F.coalesce(F.size("repeated"), F.lit(0)).alias("n_repeated"),
                    F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")))
