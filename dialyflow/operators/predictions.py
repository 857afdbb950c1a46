"""Flattening the prediction service's replies.

A usable reply body is a JSON list of objects mapping a patient key to
``{"prediction": {"model", "predict", "probability", "threshold"}}``, each a map
from a model index to a model name or a number. Flattening gives one row per
reply, list element, patient key and model index. Whatever cannot be flattened
goes to a rejects frame with a reason instead of failing the batch:

* ``status``: the service answered with an HTTP status other than 200;
* ``malformed``: the body is not JSON of that shape (cut short, wrong types, a map absent);
* ``missing_index``: one entry names a model index that another of its maps
  lacks; the other entries of the reply are kept.

The body is parsed once with every leaf keeping its JSON type, so wrong types stay
visible, and wrapped in a list, so anything after its end does too; all checks are higher-order functions on the parsed value and run
inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialyflow import schemas

SCORE_MAPS = ("predict", "probability", "threshold")


def score_text(text: Column) -> Column:
    """A score as stored: the number rounded to 32-bit float, widened to double and
    printed shortest round-trip; whole numbers print without decimals."""
    d = text.try_cast("float").cast("double")
    whole = (d == F.floor(d)) & (F.abs(d) < F.lit(1e15))
    return F.when(d.isNull(), F.lit(None).cast("string")).when(
        whole, d.cast("long").cast("string")).otherwise(d.cast("string"))


def _leaf_text(leaf: Column) -> Column:
    return F.try_variant_get(leaf, "$", "string")


def _wrong_leaf(m: Column, kinds: str) -> Column:
    """Whether a map holds a value that is neither null nor of the JSON types ``kinds``."""
    return F.exists(F.map_values(m), lambda v: v.isNotNull() & ~F.schema_of_variant(v).rlike(f"^(VOID|{kinds})"))


def _bad_entry(e: Column) -> Column:
    p = e["prediction"]
    bad = e.isNull() | p.isNull() | p["model"].isNull() | _wrong_leaf(p["model"], "STRING")
    for name in SCORE_MAPS:
        bad = bad | p[name].isNull() | _wrong_leaf(p[name], "BIGINT|DECIMAL|DOUBLE|FLOAT")
    return bad


def classify_replies(replies: DataFrame) -> DataFrame:
    """Replies with ``parsed`` (the typed body) and ``outcome``: status, empty,
    malformed or ok."""
    wrapped = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), T.ArrayType(schemas.REPLY),
                          {"allowSingleQuotes": "false"})
    parsed = F.when(F.size(wrapped) == 1, wrapped[0])
    trimmed = F.regexp_replace(F.col("body"), r"^\s+|\s+$", "")
    malformed_shape = F.exists(
        F.col("parsed"),
        lambda el: el.isNull() | F.exists(F.map_values(el), _bad_entry))
    outcome = (
        F.when(F.col("http_status") != 200, F.lit("status"))
        .when(trimmed.isin("null", "[]"), F.lit("empty"))
        .when(F.col("parsed").isNull() | malformed_shape, F.lit("malformed"))
        .when(F.size("parsed") == 0, F.lit("empty"))
        .otherwise(F.lit("ok")))
    return replies.withColumn("parsed", parsed).withColumn("outcome", outcome)


def reply_entries(classified: DataFrame) -> DataFrame:
    """One row per entry (list element and patient key) of the usable replies, with
    ``element`` (position in the list) and ``missing`` (an index absent from a map)."""
    # Exploding only the usable replies' lists (others explode to nothing) keeps
    # the body parsed once; a filter first would be pushed below the parse.
    usable = F.when(F.col("outcome") == "ok", F.col("parsed"))
    elements = classified.select("*", F.posexplode(usable).alias("element", "entry_map"))
    entries = elements.select(
        "*", F.explode("entry_map").alias("patient_key", "entry")).drop("entry_map", "parsed")
    p = F.col("entry.prediction")
    missing = F.exists(
        F.map_keys(p["model"]),
        lambda k: ~F.coalesce(F.map_contains_key(p["predict"], k), F.lit(False))
        | ~F.coalesce(F.map_contains_key(p["probability"], k), F.lit(False))
        | ~F.coalesce(F.map_contains_key(p["threshold"], k), F.lit(False)))
    return entries.withColumn("missing", missing)


def flatten(entries: DataFrame) -> DataFrame:
    """One row per complete entry and model index, scores as stored text."""
    good = entries.where(~F.col("missing"))
    rows = good.select("*", F.explode("entry.prediction.model").alias("index", "model"))
    p = F.col("entry.prediction")
    return rows.select(
        *[c for c in rows.columns if c not in ("entry", "missing", "index", "model",
                                               "body", "outcome")],
        _leaf_text(F.col("model")).alias("category"),
        *[score_text(_leaf_text(p[name][F.col("index")])).alias(out)
          for name, out in (("predict", "result"), ("probability", "probability"),
                            ("threshold", "threshold"))],
    )


def rejects(classified: DataFrame, entries: DataFrame) -> DataFrame:
    """Rejected replies and entries with the reason."""
    whole = classified.where(F.col("outcome").isin("status", "malformed")).select(
        "reply_id", "job", "run_date", F.lit(None).cast("string").alias("patient_key"),
        F.col("outcome").alias("reason"))
    partial = entries.where(F.col("missing")).select(
        "reply_id", "job", "run_date", "patient_key", F.lit("missing_index").alias("reason"))
    return whole.unionByName(partial)
