"""Sending the daily results to the model services and storing their answers.

Payloads are conformed wire records; they are packed into bounded JSON request
bodies on the executors, sent once each by a transport, and the replies are
checkpointed before they are flattened into the prediction table, so a second
action or a later stage failure never sends a request again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as TY

from dialyflow.functions import expressions as X
from dialyflow.operators import payloads as W
from dialyflow.operators import predictions as P
from dialyflow.plans import predictions as PR
from dialyflow.plans import static as S
from dialyflow.plans import telemetry as T
from dialyflow.session import checkpoint_root, run_folder
from dialyflow.sources import sinks
from dialyflow.sources.service import answered, post_bodies, small_batches, with_request_ids
from dialyflow.sources.tables import Tables, read_table

DEFAULT_ZONE = "UTC"


# ---------------------------------------------------------------- payloads

def static_payload(features: DataFrame, run_ts: dt.datetime | str,
                   zone: str = DEFAULT_ZONE) -> DataFrame:
    """Feature rows as 27-field wire records."""
    rows = features.withColumn("timestamp_text",
                               X.format_local(X.ts_literal(run_ts), zone))
    return W.conform(rows, W.STATIC_SPEC)


def telemetry_payload(snapshot: DataFrame, zone: str = DEFAULT_ZONE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Telemetry rows as 31-field wire records, after the snapshot columns to ``keep``."""
    rows = snapshot.withColumns({
        "transfer_time_text": X.format_local("transfer_time", zone),
        "start_time_text": X.format_local("start_time", zone),
        "end_time_text": X.format_local("end_time", zone),
    })
    return W.conform(rows, W.TELEMETRY_SPEC, keep)


def cohort_ids(sessions: DataFrame, run_date: dt.date | str = S.DEFAULT_RUN_DATE) -> DataFrame:
    """The patient id of every session in treatment on the day before ``run_date``,
    duplicates kept."""
    day = X.as_date(run_date) - dt.timedelta(days=1)
    return S.active_sessions(sessions, day).select("patientid")


def cohort_request_batches(ids: DataFrame, batch_size: int = W.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Cohort ids packed into JSON array bodies of 1 to ``batch_size`` ids."""
    bodies = W.pack_values(ids, F.col("patientid"), "patientid", batch_size)
    return bodies.withColumnRenamed("n_rows", "n_ids")


def telemetry_request_batches(payload: DataFrame,
                              batch_size: int = W.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Telemetry wire records packed into JSON bodies; one patient's records stay
    in one body."""
    return W.pack_records(payload, W.record_json(W.TELEMETRY_SPEC), "patient_uuid",
                          batch_size)


def static_request_batches(payload: DataFrame,
                           batch_size: int = W.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Feature wire records packed into JSON bodies."""
    return W.pack_records(payload, W.record_json(W.STATIC_SPEC), "patient_uuid", batch_size)


# ---------------------------------------------------------------- sending

def send(bodies: DataFrame, transport, run: str) -> DataFrame:
    """Post every body once; the outcomes are checkpointed so they are final.
    ``run`` names the job and its day and enters the request ids."""
    checkpoint_root(bodies.sparkSession)
    with small_batches(bodies.sparkSession):
        return post_bodies(bodies, transport, run).checkpoint()


def replies_of(outcomes: DataFrame, job: str, run_date: dt.date | str,
               received_at: dt.datetime | str) -> DataFrame:
    """Outcomes as stored replies, ready for flattening."""
    return outcomes.select(
        F.col("batch_no").cast("long").alias("reply_id"), F.lit(job).alias("job"),
        F.lit(X.as_date(run_date)).alias("run_date"),
        X.ts_literal(received_at).alias("received_at"),
        F.coalesce(F.col("status"), F.lit(0)).alias("http_status"),
        F.col("response").alias("body"))


def answers_of(spark, run: str) -> str:
    """The folder that keeps the answers of ``run``, under the shared working folder."""
    return f"{checkpoint_root(spark)}/answers/{hashlib.sha256(run.encode()).hexdigest()}"


def send_once(bodies: DataFrame, transport, named: str, ledger: str) -> DataFrame:
    """As ``send``, but what ``ledger`` has an answer for isn't sent again."""
    checkpoint_root(bodies.sparkSession)
    return answered(with_request_ids(bodies, named), transport, ledger)


def score_and_store(spark, bodies: DataFrame, transport, job: str, run_date, run_ts,
                    table: str, run: str | None = None) -> DataFrame:
    """Send bodies, flatten the replies and append them to the prediction table.

    Returns the appended prediction rows. Rejected replies and entries are
    written beside the table, under ``<table>_rejects``.

    Every call appends, unless it resumes one that died: called again with the same
    ``run`` name, it sends only what has no answer yet and stores nothing twice.
    """
    run = run or uuid.uuid4().hex
    outcomes = send_once(bodies, transport, f"{job}/{run_date}", answers_of(spark, f"{table}/{job}/{run_date}/{run}"))
    replies = replies_of(outcomes, job, run_date, run_ts)
    classified = P.classify_replies(replies)
    entries = P.reply_entries(classified)
    flat = P.flatten(entries).select(*PR.FLAT_COLUMNS)
    rows = PR.prediction_rows(flat, run_ts)
    appended = sinks.append_predictions(spark, rows, table, run)
    sinks.append_run(spark, P.rejects(classified, entries), f"{table}_rejects", run)
    return appended


# ---------------------------------------------------------------- jobs over a table root

def _telemetry_payload(spark, root, run_date, n, zone) -> DataFrame:
    return telemetry_payload(T.telemetry_snapshot_job(spark, root, run_date, n), zone)


def static_payload_job(spark, root: str, run_date=S.DEFAULT_RUN_DATE, run_ts=None,
                       zone: str = DEFAULT_ZONE) -> DataFrame:
    """The day's feature rows as wire records."""
    run_ts = run_ts or S.default_run_ts(run_date)
    return static_payload(S.static_features_job(spark, root, run_date, run_ts), run_ts, zone)


def telemetry_payload_job(spark, root: str, run_date=S.DEFAULT_RUN_DATE, n: int = T.DEFAULT_N,
                          zone: str = DEFAULT_ZONE) -> DataFrame:
    """The day's telemetry snapshot as wire records."""
    return _telemetry_payload(spark, root, run_date, n, zone)


def cohort_ids_job(spark, root: str, run_date=S.DEFAULT_RUN_DATE) -> DataFrame:
    """The previous day's cohort ids."""
    return cohort_ids(read_table(spark, root, "sessions"), run_date)


def cohort_request_batches_job(spark, root: str, run_date=S.DEFAULT_RUN_DATE,
                               batch_size: int = W.DEFAULT_BATCH_SIZE) -> DataFrame:
    """The previous day's cohort ids as bounded request bodies."""
    return cohort_request_batches(cohort_ids_job(spark, root, run_date), batch_size)


def telemetry_request_batches_job(spark, root: str, run_date=S.DEFAULT_RUN_DATE,
                                  n: int = T.DEFAULT_N, zone: str = DEFAULT_ZONE,
                                  batch_size: int = W.DEFAULT_BATCH_SIZE) -> DataFrame:
    """The day's telemetry records as bounded request bodies."""
    return telemetry_request_batches(_telemetry_payload(spark, root, run_date, n, zone),
                                     batch_size)


def publish_static_features_job(spark, root: str, transport, run_date=S.DEFAULT_RUN_DATE,
                                run_ts=None, zone: str = DEFAULT_ZONE,
                                batch_size: int = W.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Send the day's feature records and return one acknowledgement per request.

    A day without feature rows sends nothing and returns no rows.
    """
    payload = static_payload_job(spark, root, run_date, run_ts, zone)
    bodies = static_request_batches(payload, batch_size)
    return send(bodies, transport, f"features/{run_date}")


def delivery_outcomes_job(spark, root: str, transport, run_date=S.DEFAULT_RUN_DATE,
                          n: int = T.DEFAULT_N, zone: str = DEFAULT_ZONE,
                          batch_size: int = W.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Send the day's telemetry bodies once each and report per request the rows
    sent, success, status and error text."""
    bodies = telemetry_request_batches_job(spark, root, run_date, n, zone, batch_size)
    return send(bodies, transport, f"telemetry/{run_date}").select(
        "batch_no", "n_rows", "ok", "status", "error")


def score_telemetry_job(spark, root: str, transport, run_date=S.DEFAULT_RUN_DATE,
                        n: int = T.DEFAULT_N, zone: str = DEFAULT_ZONE, run_ts=None,
                        table: str | None = None,
                        batch_size: int = W.DEFAULT_BATCH_SIZE, run: str | None = None) -> DataFrame:
    """Score the day's telemetry and append predictions keyed by chart number.

    A run that died is resumed by its ``run`` name."""
    run_ts = run_ts or S.default_run_ts(run_date)
    table = table or f"{run_folder(spark, 'score_telemetry')}/predictions"
    bodies = telemetry_request_batches_job(spark, root, run_date, n, zone, batch_size)
    return score_and_store(spark, bodies, transport, "telemetry",
                           run_date, run_ts, table, run)


def score_cohort_job(spark, root: str, transport, run_date=S.DEFAULT_RUN_DATE,
                     run_ts=None, table: str | None = None,
                     batch_size: int = W.DEFAULT_BATCH_SIZE, run: str | None = None) -> DataFrame:
    """Score the previous day's cohort and append predictions keyed by patient id.

    A run that died is resumed by its ``run`` name."""
    run_ts = run_ts or S.default_run_ts(run_date)
    table = table or f"{run_folder(spark, 'score_cohort')}/predictions"
    bodies = cohort_request_batches_job(spark, root, run_date, batch_size)
    return score_and_store(spark, bodies, transport, "cohort",
                           run_date, run_ts, table, run)


def write_static_features_job(spark, root: str, out: str, run_date=S.DEFAULT_RUN_DATE,
                              run_ts=None) -> int:
    """Store the day's feature rows at ``out`` in place of that day's earlier ones.

    Returns the rows written."""
    return _write_day(S.static_features_job(spark, root, run_date, run_ts), out, run_date)


def write_static_features_backfill_job(spark, root: str, out: str,
                                       run_ts=dt.datetime(2024, 3, 1), days=None) -> int:
    """Store every day's feature rows at ``out``; days without any lose their earlier rows.
    ``days`` bounds the backfill, and what it replaces, to a date range."""
    t = Tables(spark, root)
    rows = S.static_features_backfill(t.sessions, t.weights, t.plans, t.labs, t.drug_orders,
                                      t.drug_codes, t.intake, run_ts, days)
    return sinks.write_days(rows, out, *(days or ()))


def write_telemetry_snapshot_job(spark, root: str, out: str, run_date=S.DEFAULT_RUN_DATE,
                                 n: int = T.DEFAULT_N) -> int:
    """Store the day's telemetry snapshot at ``out`` in place of that day's earlier one."""
    return _write_day(T.telemetry_snapshot_job(spark, root, run_date, n), out, run_date)


def write_telemetry_backfill_job(spark, root: str, out: str, n: int = T.DEFAULT_N) -> int:
    """Store every day's telemetry snapshot at ``out``; days without any lose their earlier rows."""
    return sinks.write_days(T.telemetry_backfill_job(spark, root, n), out)


def _write_day(rows: DataFrame, out: str, run_date) -> int:
    return sinks.write_days(rows.withColumn("run_date", F.lit(str(run_date)).cast("date")), out, run_date)


def _written(rows: DataFrame, name: str, out: str | None, run_date=None) -> DataFrame:
    """``rows`` stored by day at ``out`` (a new folder of this run by default) and read back."""
    spark = rows.sparkSession
    out = out or f"{run_folder(spark, name)}/{name}"
    if run_date:
        _write_day(rows, out, run_date)
    else:
        sinks.write_days(rows, out)
    fields = [f for f in rows.schema if f.name != "run_date"]
    stored = TY.StructType([*fields, TY.StructField("run_date", TY.DateType())])
    return sinks.read_days(spark, out, stored, run_date).select(*rows.columns)


def stored_static_features_job(spark, root: str, run_date=S.DEFAULT_RUN_DATE, run_ts=None,
                               out: str | None = None) -> DataFrame:
    """Write the day's feature rows, replacing that day, and return them as stored."""
    return _written(S.static_features_job(spark, root, run_date, run_ts), "static_features", out, run_date)


def stored_static_features_backfill_job(spark, root: str, out: str | None = None) -> DataFrame:
    """Write every day's feature rows by day and return the table as stored."""
    return _written(S.static_features_backfill_job(spark, root), "static_features_backfill", out)


def stored_telemetry_backfill_job(spark, root: str, out: str | None = None) -> DataFrame:
    """Write every day's telemetry snapshot by day and return the table as stored."""
    return _written(T.telemetry_backfill_job(spark, root), "telemetry_backfill", out)


# ---------------------------------------------------------------- reference SQL

COHORT_IDS_SQL = """
SELECT patientid FROM sessions
WHERE hddate >= TIMESTAMP '2024-01-14 00:00:00' AND hddate < TIMESTAMP '2024-01-15 00:00:00'
  AND rcdstatus BETWEEN '2' AND '4'
"""

STATIC_PAYLOAD_SQL = f"""
WITH f AS ({S.STATIC_FEATURES_SQL})
SELECT coalesce(patient_uuid, '') AS patient_uuid, '2024-01-15 00:00:00' AS "Timestamp",
  coalesce(bed_name, '') AS "Bed_Name", coalesce(gender, 0) AS "Gender",
  coalesce(age, 0) AS "Age", CAST(coalesce(height, 0) AS FLOAT) AS "Height",
  CAST(coalesce(dry_weight, 0) AS FLOAT) AS "DryWeight",
  CAST(coalesce(weight_post_dialysis, 0) AS FLOAT) AS "WeightPostDialysis",
  CAST(coalesce(weight_pre_dialysis, 0) AS FLOAT) AS "WeightPreDialysis",
  CAST(coalesce(delta_weight, 0) AS FLOAT) AS "DeltaWeight",
  coalesce(bps, 0) AS "BPS", coalesce(bpd, 0) AS "BPD", coalesce(hr, 0) AS "HR",
  CAST(coalesce(creat, 0) AS FLOAT) AS "CREAT",
  CAST(coalesce(na_concentration, 0) AS FLOAT) AS "NaConcentration",
  CAST(coalesce(k_concentration, 0) AS FLOAT) AS "KConcentration",
  CAST(coalesce(cl_concentration, 0) AS FLOAT) AS "ClConcentration",
  CAST(coalesce(hgb, 0) AS FLOAT) AS "HGB", CAST(coalesce(hba1c, 0) AS FLOAT) AS "HBA1C",
  'N/A' AS "X_ray_Image", has_c09ca AS "ARBs_C09CA", has_c07ag AS "BetaBlocker_C07AG",
  has_c08ca AS "CalciumChannelBlocker_C08CA", has_c03ca AS "Diuretics_C03CA",
  has_a10ab AS "Insulin_A10AB", has_c01da AS "Nitrates_C01DA",
  CAST(coalesce(ca, 0) AS FLOAT) AS "CA"
FROM f
"""

TELEMETRY_PAYLOAD_SQL = f"""
WITH t AS ({T.TELEMETRY_SNAPSHOT_SQL})
SELECT patient_uuid, bed_name AS "Bed_Name",
  strftime(transfer_time, '%Y-%m-%d %H:%M:%S') AS "TransferTime",
  strftime(start_time, '%Y-%m-%d %H:%M:%S') AS "Start_Time",
  strftime(end_time, '%Y-%m-%d %H:%M:%S') AS "End_Time",
  coalesce(bps, 0) AS "BPS", coalesce(bpd, 0) AS "BPD", coalesce(pulse, 0) AS "Pulse",
  CAST(coalesce(hr, 0) AS FLOAT) AS "HR", coalesce(dry_weight, 0) AS "DryWeight",
  coalesce(arterial_blood_flow, 0) AS "ArterialBloodFlow",
  CAST(NULL AS FLOAT) AS "ArterialPressure", CAST(NULL AS FLOAT) AS "BiBagConductivity",
  CAST(NULL AS FLOAT) AS "BiBagTemperature", CAST(NULL AS FLOAT) AS "BicarbonateAdjustment",
  CAST(NULL AS FLOAT) AS "BloodFlowRate", blood_temperature AS "BloodTemperature",
  CAST(NULL AS FLOAT) AS "CyclicPressureHoldingTest",
  dialysate_conductivity AS "DialysateConductivity",
  dialysate_temperature AS "DialysateTemperature",
  coalesce(dialysisate_flow_rate, 0) AS "DialysisateFlowRate",
  CAST(0 AS FLOAT) AS "HeparinAccumulatedBolusVolume",
  CAST(0 AS FLOAT) AS "HeparinAccumulatedVolume",
  coalesce(heparin_delivery_rate, 0) AS "HeparinDeliveryRate",
  coalesce(target_arterial_blood_flow, 220) AS "TargetArterialBloodFlow",
  CAST(target_sodium AS FLOAT) AS "TargetSodium", coalesce(target_uf, 0) AS "TargetUF",
  coalesce(tmp, 0) AS "TMP", coalesce(total_uf, 0) AS "TotalUF",
  coalesce(uf_rate, 0) AS "UFRate", coalesce(venous_pressure, 0) AS "VenousPressure"
FROM t
"""
