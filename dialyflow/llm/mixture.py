"""Mixing sources to target weights by Sainte-Laguë apportionment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialyflow.llm import tables

WORD = r"[^\x20\x09-\x0D]+"
CYCLE = (5.0, 2.0, 1.0)

#: Where to look for the lowest winning quotient, in steps of one block per two sources.
#: Wide steps serve mixes in which nearly all sources give all they can.
BOUNDS = (-1e18, -1.0, *(2.0 ** k for k in range(50)))


def cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """source, weight: the weights of ``cycle`` dealt to the sources by code point, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    dealt = F.array(*map(F.lit, cycle))[(F.row_number().over(order) - 1) % len(cycle)]
    return sizes.select("source", dealt.alias("weight"))


def targets(sizes: DataFrame, weights: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """source, source_size, target: words that each source should give.

    The mix holds ``share`` times all words. Sources share it by weight; none gives
    more than ``max_repeats`` times its own words, and what it can't give goes to the
    others by weight. With the sources ordered by how soon they run dry, those that
    run dry come first, so running sums find the level at which the others stop.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    rows = (tables.join_null_safe(sizes, weights, ["source"])
            .select("source", "source_size", "weight", limit.alias("limit"),
                    (limit / F.col("weight")).alias("dry_at")))
    order = Window.orderBy("dry_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = rows.withColumn("level", (wanted - spent) / rest)
    stop = F.max(F.when(F.col("level") <= F.col("dry_at"), F.col("level"))).over(everything)
    return (levels.withColumn("stop", stop)
            .select("source", "source_size",
                    F.when(F.col("stop").isNull(), F.col("limit"))
                    .otherwise(F.least("limit", F.col("weight") * F.col("stop"))).alias("target")))


def apportion(goals: DataFrame, block: int, max_repeats: float) -> DataFrame:
    """Adds quota: words from whole blocks of ``block`` words, by the highest quotients.

    The k-th block of a source has the quotient target / (2k - 1); the highest ones
    win a block each. How many quotients lie above a bound follows from the targets
    alone, so blocks above a bound that all seats reach are given without listing
    them. Only quotients between that bound and the next of ``BOUNDS`` compete: a few
    per source, however many blocks there are.
    """
    everything = Window.partitionBy()
    total, sources = F.sum("target").over(everything), F.count(F.lit(1)).over(everything)
    sized = (goals.withColumn("seats", F.round(total / block).cast("long"))
             .withColumn("most", F.floor(F.col("source_size") * max_repeats / block))
             # Bounds are kept as 1 / quotient; rounding moves each source by less than a block.
             .withColumn("bounds", F.transform(F.array(*map(F.lit, BOUNDS)), lambda step: F.greatest(
                 F.lit(0.0), (2 * F.col("seats") + step * sources) / total))))
    above = F.transform("bounds", lambda bound: F.least(
        "most", F.floor((F.col("target") * bound + 1) / 2)).cast("long"))
    levels = (sized.where("most > 0 and target > 0")
              .select("source", "seats", "target", "most", F.posexplode(above).alias("level", "sure")))
    given = levels.withColumn("given", F.sum("sure").over(Window.partitionBy("level")))
    steps = Window.partitionBy("source").orderBy("level")
    last = (given.withColumn("next", F.lead("sure", 1).over(steps))
            .withColumn("next_given", F.lead("given", 1).over(steps))
            .where("given <= seats and (next_given is null or next_given > seats)"))
    claims = (last.where("next > sure")
              .select("source", "target", (F.col("seats") - F.col("given")).alias("open"),
                      F.explode(F.sequence(F.col("sure") + 1, F.col("next"))).alias("k"))
              .withColumn("quotient", F.col("target") / (2 * F.col("k") - 1)))
    order = Window.orderBy(F.desc("quotient"), F.col("source").asc_nulls_last(), "k")
    won = (claims.withColumn("rank", F.row_number().over(order)).where("rank <= open")
           .select("source", F.lit(1).cast("long").alias("blocks"))
           .unionByName(last.select("source", F.col("sure").alias("blocks")))
           .groupBy("source").agg(F.sum("blocks").alias("won")))
    return (tables.join_null_safe(sized, won, ["source"], "left")
            .select("source", "source_size", "target",
                    (F.coalesce("won", F.lit(0)) * block).cast("long").alias("quota")))


def mix(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5,
        max_repeats: float = 2.0, seed: int = 17, min_block: int = 1,
        rows_per_run: int = 5_000) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, taken.

    Each source's documents are put in a seeded order and cut into blocks of equal
    word counts. The blocks its quota has won are taken from the front of that
    order, going round again once every word is taken; ``taken`` counts a document's
    words in them, repeats included. ``weights`` (source, weight > 0) defaults to
    ``cyclic_weights``. Blocks have ``min_block`` words, the least a source can win.

    Running positions come from two levels of sums, first over runs of about
    ``rows_per_run`` documents, so one dominant source doesn't land in one task.
    A NULL text has size 0 and takes nothing; a NULL source is a source of its own.
    Repeated rows are separate documents of the mix. Columns other than doc_id, text
    and source are ignored; an empty table gives an empty result.
    """
    rows = tables.written(
        docs.select("doc_id", "source",
                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                    F.xxhash64(F.lit(seed), "doc_id").alias("place")), "mix_sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                       F.count(F.lit(1)).alias("n_docs"))
    goals = apportion(targets(sizes.select("source", "source_size"),
                              cyclic_weights(sizes) if weights is None else weights,
                              share, max_repeats), min_block, max_repeats)
    n_runs = max(1, -(-rows.count() // rows_per_run))
    run = F.floor((F.col("place") / F.lit(2.0 ** 64) + 0.5) * n_runs).alias("run")
    placed = rows.select("*", run)
    ahead = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy("source", "run").agg(F.sum("size").alias("words"))
            .select("source", "run", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead")))
    starts = tables.join_null_safe(runs, goals, ["source"])
    within = (Window.partitionBy("source", "run").orderBy("place", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    located = placed.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = tables.join_null_safe(located, starts, ["source", "run"])
    return joined.select("doc_id", "source", "size", "source_size", "target",
                         _taken(F.col("ahead") + F.col("offset")).alias("taken"))


def _taken(position: Column) -> Column:
    """Words taken of a document that starts at ``position`` of its source's order."""
    size, whole = F.col("size"), F.greatest(F.col("source_size"), F.lit(1))
    rounds = F.floor(F.col("quota") / whole)
    left = F.col("quota") - rounds * whole
    return (rounds * size + F.greatest(F.lit(0), F.least(size, left - position))).cast("long")


def mixed(docs: DataFrame, **settings: float) -> DataFrame:
    """``docs`` as the mix takes them: each as many times as its words are taken, rounded.

    Only the documents at the end of a source's share are taken in part, so rounding
    moves a source by less than a document each time round. All columns stay.
    """
    taken = (mix(docs, **settings).groupBy(F.col("doc_id").alias("_mixed_id"))
             .agg(F.round(F.max(F.col("taken") / F.greatest("size", F.lit(1)))).cast("int").alias("_times")))
    times = F.explode(F.sequence(F.lit(1), F.col("_times")))
    return (docs.join(taken.where("_times > 0"), docs["doc_id"] == F.col("_mixed_id"))
            .select(*(docs[c] for c in docs.columns), times.alias("_round")).drop("_round"))


def mix_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed to 150% of their words, sources weighing 5, 2, 1 in turn."""
    return (mix(tables.read(spark, root, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))
