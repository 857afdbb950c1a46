"""Prediction replies: flattening, rejects, the prediction table and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialyflow.functions import expressions as X
from dialyflow.operators import predictions as P
from dialyflow.session import run_folder
from dialyflow.sources import sinks
from dialyflow.sources.tables import read_table

FLAT_COLUMNS = ("reply_id", "job", "run_date", "patient_key", "category", "result",
                "probability", "threshold")

# Jobs and the prediction-table key their patient keys fill.
KEY_COLUMN_BY_JOB = {"telemetry": "patientuuid", "cohort": "patientid"}


def flatten_with_position(replies: DataFrame) -> DataFrame:
    """Flattened rows with ``received_at`` and the list position of their entry."""
    entries = P.reply_entries(P.classify_replies(replies))
    return P.flatten(entries)


def flatten_predictions(replies: DataFrame) -> DataFrame:
    """One row per usable reply, list element, patient key and model index."""
    return flatten_with_position(replies).select(*FLAT_COLUMNS)


def prediction_rejects(replies: DataFrame) -> DataFrame:
    """Replies and entries that cannot be flattened, with the reason."""
    classified = P.classify_replies(replies)
    return P.rejects(classified, P.reply_entries(classified))


def prediction_rows(flat: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Flattened rows as prediction-table rows: the patient key goes to the column
    of its job, the other key stays NULL."""
    key = F.col("patient_key")
    keys = [F.when(F.col("job") == job, key).alias(column)
            for job, column in KEY_COLUMN_BY_JOB.items()]
    return flat.select(
        *keys, "category", "result", "probability", "threshold",
        X.ts_literal(run_ts).alias("predictiondate"))


def latest_patient_predictions(replies: DataFrame) -> DataFrame:
    """Per job, patient key and model, the row from the most recently received
    reply (ties to the greater reply_id; within a reply the later list element)."""
    flat = flatten_with_position(replies)
    w = Window.partitionBy("job", "patient_key", "category").orderBy(
        F.col("received_at").desc(), F.col("reply_id").desc(), F.col("element").desc())
    top = flat.withColumn("rn", F.row_number().over(w)).where("rn = 1")
    return top.select("job", "patient_key", "category", "reply_id", "received_at",
                      "result", "probability", "threshold")


def prediction_daily_summary(replies: DataFrame) -> DataFrame:
    """Per run date, job and model: rows, positives, missing results and keys."""
    flat = flatten_predictions(replies)
    return flat.groupBy("run_date", "job", "category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("result") == "1").alias("n_positive"),
        F.count_if(F.col("result").isNull()).alias("n_missing"),
        F.countDistinct("patient_key").alias("n_keys"))


def reply_status_summary(replies: DataFrame) -> DataFrame:
    """Per run date and job, how the service's replies turned out."""
    classified = P.classify_replies(replies)
    entries = P.reply_entries(classified).groupBy("reply_id").agg(
        F.count(F.lit(1)).alias("n_keys"), F.count_if("missing").alias("n_rejected"))
    per_reply = classified.select("reply_id", "run_date", "job", "outcome").join(
        entries, "reply_id", "left")
    return per_reply.groupBy("run_date", "job").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_if(F.col("outcome") == "status").alias("n_failed"),
        F.count_if(F.col("outcome") == "empty").alias("n_empty"),
        F.count_if(F.col("outcome") == "malformed").alias("n_malformed"),
        F.count_if(F.col("outcome") == "ok").alias("n_ok"),
        F.coalesce(F.sum("n_keys"), F.lit(0)).cast("long").alias("n_keys"),
        F.coalesce(F.sum("n_rejected"), F.lit(0)).cast("long").alias("n_rejected_entries"))


# ---------------------------------------------------------------- jobs over a table root

DEFAULT_RUN_TS = dt.datetime(2024, 3, 1)


def flatten_predictions_job(spark, root: str) -> DataFrame:
    """Flattened prediction rows of every stored reply."""
    return flatten_predictions(read_table(spark, root, "model_replies"))


def prediction_rejects_job(spark, root: str, table: str | None = None) -> DataFrame:
    """Replies and entries set aside, with the reason, as written to a folder of this
    run and, if ``table`` is given, appended to that table."""
    rows = prediction_rejects(read_table(spark, root, "model_replies"))
    own = f"{run_folder(spark, 'prediction_rejects')}/rows"
    rows.write.parquet(own)
    written = spark.read.schema(rows.schema).parquet(own)
    if table and not written.isEmpty():
        written.write.mode("append").parquet(table)
    return written


def append_predictions_job(spark, root: str, run_ts: dt.datetime | str = DEFAULT_RUN_TS,
                           table: str | None = None) -> DataFrame:
    """Append the flattened predictions to the prediction table (a new table in
    the run folder unless ``table`` names one) and return the appended rows as
    read back. Rejects go to a table of their own beside it."""
    replies = read_table(spark, root, "model_replies")
    folder = run_folder(spark, "append_predictions")
    table = table or f"{folder}/predictions"
    classified = P.classify_replies(replies).checkpoint()
    flat = P.flatten(P.reply_entries(classified)).select(*FLAT_COLUMNS)
    rows = prediction_rows(flat, run_ts)
    appended = sinks.append_predictions(spark, rows, table)
    rej = P.rejects(classified, P.reply_entries(classified))
    if not rej.isEmpty():
        rej.write.mode("append").parquet(f"{folder}/prediction_rejects")
    return appended


def latest_patient_predictions_job(spark, root: str) -> DataFrame:
    """The current prediction per job, patient key and model."""
    return latest_patient_predictions(read_table(spark, root, "model_replies"))


def prediction_daily_summary_job(spark, root: str) -> DataFrame:
    """Daily prediction counts per job and model."""
    return prediction_daily_summary(read_table(spark, root, "model_replies"))


def reply_status_summary_job(spark, root: str) -> DataFrame:
    """Daily delivery outcome of the prediction service per job."""
    return reply_status_summary(read_table(spark, root, "model_replies"))
