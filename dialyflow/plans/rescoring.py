"""Scoring every past day again, in requests that keep their ids when they are repeated."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyflow.functions import expressions as X
from dialyflow.operators import payloads as W
from dialyflow.plans import delivery as D
from dialyflow.plans import static as S
from dialyflow.plans import telemetry as T
from dialyflow.session import checkpoint_root, run_folder
from dialyflow.sources.service import post_requests, small_batches
from dialyflow.sources.tables import Tables

# About as many bodies are packed in one group; a day with more rows has more groups.
BODIES_PER_GROUP = 20


def telemetry_items(snapshots: DataFrame, zone: str = D.DEFAULT_ZONE) -> DataFrame:
    """run_date, job, unit, item: the wire records of every day, a patient's in one unit."""
    payload = D.telemetry_payload(snapshots, zone, keep=("run_date",))
    return payload.select("run_date", F.lit("telemetry").alias("job"), F.col("patient_uuid").alias("unit"),
                          W.record_json(W.TELEMETRY_SPEC).alias("item"))


def cohort_items(sessions: DataFrame) -> DataFrame:
    """run_date, job, unit, item: the patient ids due on the day after each session."""
    listed = F.to_json(F.array("patientid"))
    return S.active_sessions(sessions).select(
        F.date_add(X.calendar_day("hddate"), 1).alias("run_date"), F.lit("cohort").alias("job"),
        F.col("patientid").alias("unit"), F.substring(listed, F.lit(2), F.length(listed) - 2).alias("item"))


def _packed(rows: pd.DataFrame, batch_size: int) -> pd.DataFrame:
    """The bodies of one group. Telemetry units stay whole, ids may be split anywhere."""
    job, run_date, part = rows.loc[0, ["job", "run_date", "part"]]
    rows = rows.sort_values(["unit", "item"], na_position="first")
    bodies: list[list[str]] = [[]]
    for _, unit in rows.groupby("unit", dropna=False, sort=False)["item"]:
        for piece in ([list(unit)] if job == "telemetry" else [[item] for item in unit]):
            if bodies[-1] and len(bodies[-1]) + len(piece) > batch_size:
                bodies.append([])
            bodies[-1].extend(piece)
    return pd.DataFrame({"run_date": run_date, "job": job, "place": [f"{part}/{i}" for i in range(len(bodies))],
                         "n_items": [len(b) for b in bodies], "body": ["[" + ",".join(b) + "]" for b in bodies]})


def requests(items: DataFrame, batch_size: int = W.DEFAULT_BATCH_SIZE) -> DataFrame:
    """request_id, run_date, job, n_items, body: ``items`` packed day by day.

    What a request holds and its id follow from the rows of its own job and day alone,
    not from their order, their files or the cluster. The id covers the body and its
    place, so equal bodies have ids of their own and a changed body gets a new one.
    """
    checkpoint_root(items.sparkSession)
    items = items.checkpoint()
    parts = (items.groupBy("job", "run_date").agg(F.count(F.lit(1)).alias("n"))
             .select("job", "run_date", F.ceil(F.col("n") / (batch_size * BODIES_PER_GROUP)).alias("n_parts")))
    placed = (items.join(parts, ["job", "run_date"])
              .withColumn("part", F.pmod(F.xxhash64("unit"), "n_parts")).drop("n_parts"))
    bodies = placed.groupBy("job", "run_date", "part").applyInPandas(
        lambda rows: _packed(rows, batch_size), "run_date date, job string, place string, n_items int, body string")
    named = F.concat_ws("\n", "job", F.col("run_date").cast("string"), "place", "body")
    return bodies.select(F.sha2(named, 256).alias("request_id"), "run_date", "job", "n_items", "body")


def rescoring_requests_job(spark: SparkSession, root: str, transport, batch_size: int = W.DEFAULT_BATCH_SIZE,
                           outcomes: str | None = None) -> DataFrame:
    """Send the requests of every past day and return them.

    What the service answered is added to ``outcomes`` (a new folder of this run by
    default), by request id. A rerun sends the same ids, so the service can tell that
    it has seen them.
    """
    items = telemetry_items(T.telemetry_backfill_job(spark, root)).unionByName(
        cohort_items(Tables(spark, root).sessions))
    sent = requests(items, batch_size).checkpoint()
    outcomes = outcomes or f"{run_folder(spark, 'rescoring_requests')}/outcomes"
    with small_batches(spark):
        post_requests(sent, transport).write.mode("append").parquet(outcomes)
    return sent
