"""What happened during and after a session: readings attached to the session that
encloses them, closing reports, card holders by day, and how predictions held up.

Times are matched by merging both sides into one timeline per key and reading it
with a running window, so the work grows with the rows and not with the pairs of
sessions and events that a patient gathers over the years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialyflow.functions import calibration as C
from dialyflow.functions import expressions as X
from dialyflow.operators.recency import latest_per_key
from dialyflow.plans import predictions as PR
from dialyflow.plans import static as S
from dialyflow.plans import telemetry as T
from dialyflow.session import run_folder
from dialyflow.sources.tables import Tables

SESSION_READING_COLUMNS = ("reading_id", "nfcno", "patientid", "hd_id", "machineid", "hddate",
                           "received_at")


# ---------------------------------------------------------------- sessions

def session_readings(readings: DataFrame, cards: DataFrame, sessions: DataFrame,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Running readings with the session of the card's patient that encloses them.

    An open session reaches to the end of the day it started on. Of several enclosing
    sessions the one started last counts. Readings outside any session are left out.
    Both sides carry the calendar day, so a reading meets only the sessions of its day.
    ``extra`` names further reading columns to keep.
    """
    columns = ("reading_id", "nfcno", "machineid", "hddate", "received_at", *extra)
    taken = (readings.where(F.col("startflag") == "1").select(*columns).distinct()
             .join(cards.select("nfcno", "patientid").distinct(), "nfcno")
             .withColumn("day", X.calendar_day("hddate")))
    started = X.calendar_day("startdt")
    ended = F.coalesce(X.calendar_day("enddt"), started)
    spans = (sessions.where("startdt is not null and (enddt is null or enddt >= startdt)")
             .select("patientid", F.col("id").alias("hd_id"), "startdt", "enddt",
                     F.explode(F.sequence(started, ended)).alias("day")))
    enclosed = taken.join(spans, ["patientid", "day"]).where(
        (F.col("hddate") >= F.col("startdt"))
        & (F.col("enddt").isNull() | (F.col("hddate") <= F.col("enddt"))))
    return (latest_per_key(enclosed, ["reading_id", "patientid"], ["startdt", "hd_id"])
            .select(*SESSION_READING_COLUMNS, *extra))


def _only_row(rows: DataFrame, columns: list[str]) -> DataFrame:
    """hd_id and ``columns`` of the sessions with a single row; NULL where rows differ."""
    single = F.count(F.lit(1)) == 1
    return rows.groupBy(F.col("hdid").alias("hd_id")).agg(
        *(F.when(single, F.max(c)).alias(c) for c in columns))


def session_report(sessions: DataFrame, weights: DataFrame, plans: DataFrame,
                   readings: DataFrame, cards: DataFrame, manual_vitals: DataFrame,
                   rules: DataFrame) -> DataFrame:
    """One closing report per session: length, lowest pressure, blood flow, fluid and
    weight removed, and the weight above dry weight it began with.

    Equal weights or plans rows count as one; where different ones remain there is no
    telling which is right, and the values built on them are NULL.
    """
    r = session_readings(readings, cards, sessions, ("systolic", "bloodflow", "ufvolumn"))
    r = C.calibrate(
        r.withColumns({"arterial_blood_flow": F.col("bloodflow").cast("float"),
                       "total_uf": F.col("ufvolumn").cast("float")}), C.valid_rules(rules))
    newest = F.when(F.col("total_uf").isNotNull(), F.struct("hddate", "reading_id"))
    measured = r.groupBy("hd_id").agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("systolic").alias("machine_systolic"),
        F.avg(F.col("arterial_blood_flow").cast("double")).alias("mean_blood_flow"),
        F.max_by("total_uf", newest).alias("fluid_removed"))
    charted = manual_vitals.groupBy(F.col("hdid").alias("hd_id")).agg(
        F.min("systolic").alias("charted_systolic"))
    weighed = _only_row(S.session_weights(weights.distinct(), None),
                        ["weight_pre_dialysis", "delta_weight"])
    planned = _only_row(plans.distinct(), ["dryweight"])
    lowest = F.least("machine_systolic", "charted_systolic")
    return (sessions.withColumnRenamed("id", "hd_id")
            .join(measured, "hd_id", "left").join(charted, "hd_id", "left")
            .join(weighed, "hd_id", "left").join(planned, "hd_id", "left")
            .select("hd_id", "patientid", "hddate",
                    F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
                    (F.expr("timestampdiff(MICROSECOND, startdt, enddt)") / 60e6).alias("minutes"),
                    lowest.alias("lowest_systolic"),
                    (F.col("systolics") - lowest).alias("systolic_drop"),
                    "mean_blood_flow", "fluid_removed", F.col("delta_weight").alias("weight_removed"),
                    (F.col("weight_pre_dialysis") - F.col("dryweight").cast("double"))
                    .alias("excess_before")))


# ---------------------------------------------------------------- cards

def card_holdings(registrations: DataFrame) -> DataFrame:
    """registration_id, nfcno, patientid, first_day, last_day of the registrations that
    hold their card on at least one day.

    A registration takes the card from the one before it, for good: once its own last
    day has passed nobody holds the card, even if an older one was never closed.
    """
    order = Window.partitionBy("nfcno").orderBy(F.col("valid_from").asc_nulls_first(), "registration_id")
    following = F.lead(F.struct("valid_from")).over(order)
    r = registrations.withColumn("following", following)
    last = F.least("valid_to", F.date_sub("following.valid_from", 1))
    replaced_at_once = F.col("following").isNotNull() & F.col("following.valid_from").isNull()
    return (r.where(~replaced_at_once).withColumn("last_day", last)
            .where("last_day is null or valid_from is null or last_day >= valid_from")
            .select("registration_id", "nfcno", "patientid", F.col("valid_from").alias("first_day"),
                    "last_day"))


def card_days(readings: DataFrame, holdings: DataFrame) -> DataFrame:
    """nfcno, day, n_readings, registration_id, patientid: each card's days with running
    readings and who held it then (NULL where nobody did)."""
    ids = (readings.where((F.col("startflag") == "1") & F.col("nfcno").isNotNull())
           .select("nfcno", X.calendar_day("hddate").alias("day"), "reading_id").distinct())
    days = ids.groupBy("nfcno", "day").agg(F.count(F.lit(1)).alias("n_readings"))
    starts = holdings.select(
        "nfcno", F.col("first_day").alias("day"),
        F.struct("registration_id", "patientid", "last_day").alias("holding"))
    # On one timeline a card's day reads the holding that began last; holdings come
    # before the readings of their first day, and one without a first day comes first.
    order = (Window.partitionBy("nfcno").orderBy(F.col("day").asc_nulls_first(), F.col("n_readings").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = (days.unionByName(starts, allowMissingColumns=True)
              .withColumn("holding", F.last("holding", ignorenulls=True).over(order))
              .where("n_readings is not null"))
    held = F.col("holding.last_day").isNull() | (F.col("day") <= F.col("holding.last_day"))
    return merged.select("nfcno", "day", "n_readings",
                         F.when(held, F.col("holding.registration_id")).alias("registration_id"),
                         F.when(held, F.col("holding.patientid")).alias("patientid"))


def card_owner_history(holdings: DataFrame, days: DataFrame) -> DataFrame:
    """``holdings`` with the number of running readings taken while they lasted."""
    counts = (days.where("registration_id is not null").groupBy("registration_id")
              .agg(F.sum("n_readings").alias("n_readings")))
    return holdings.join(counts, "registration_id", "left").withColumn(
        "n_readings", F.coalesce("n_readings", F.lit(0)).cast("long"))


def readings_by_holder(readings: DataFrame, days: DataFrame) -> DataFrame:
    """Every running reading once, with the patient who held its card on its day."""
    r = readings.where(F.col("startflag") == "1").distinct().withColumn("day", X.calendar_day("hddate"))
    return r.join(days.select("nfcno", "day", "patientid"), ["nfcno", "day"], "left").select(
        *T.READING_COLUMNS, "patientid", "day")


# ---------------------------------------------------------------- predictions

def _next_sessions(moments: DataFrame, sessions: DataFrame) -> DataFrame:
    """job, patient_key, received_at and ``hd_id`` of the key's first session after it."""
    keys = F.explode(F.array(
        F.struct(F.lit("telemetry").alias("job"), F.col("chartid").alias("patient_key")),
        F.struct(F.lit("cohort").alias("job"), F.col("patientid").alias("patient_key"))))
    held = (sessions.select("hddate", "id", keys.alias("k")).where("k.patient_key is not null")
            .select("k.*", F.col("hddate").alias("at"), F.col("id").alias("hd_id")))
    marks = moments.select("job", "patient_key", F.col("received_at").alias("at"),
                           F.lit(True).alias("is_reply")).distinct()
    # A reply stands behind the sessions of its own moment: only later ones follow it.
    order = (Window.partitionBy("job", "patient_key")
             .orderBy("at", F.col("is_reply").asc_nulls_first(), "hd_id")
             .rowsBetween(1, Window.unboundedFollowing))
    return (held.unionByName(marks, allowMissingColumns=True)
            .withColumn("hd_id", F.first("hd_id", ignorenulls=True).over(order))
            .where("is_reply").select("job", "patient_key", F.col("at").alias("received_at"), "hd_id"))


def prediction_follow_up(replies: DataFrame, sessions: DataFrame, report: DataFrame) -> DataFrame:
    """Per job, model and result, means of the ``session_report`` of the next sessions.

    A session that follows several predictions counts once for each of them.
    """
    flat = PR.flatten_with_position(replies).select("job", "patient_key", "received_at", "category", "result")
    keys = ["job", "patient_key", "received_at"]
    values = ["systolic_drop", "mean_blood_flow", "weight_removed", "excess_before"]
    followed = flat.join(_next_sessions(flat, sessions), keys, "left").join(
        report.select("hd_id", *values), "hd_id", "left")
    return followed.groupBy("job", "category", "result").agg(
        F.count(F.lit(1)).alias("n_predictions"), F.count("hd_id").alias("n_followed"),
        *(F.avg(c).alias(c if c.startswith("mean_") else f"mean_{c}") for c in values))


def risk_episodes(replies: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per patient and model, each run of positive replies that no negative one breaks.

    Chart numbers are resolved to patients, so the replies of both jobs form one
    history. Replies without any result neither prolong nor end an episode.
    """
    flat = PR.flatten_with_position(replies)
    charts = sessions.select("patientid", F.col("chartid").alias("patient_key")).distinct()
    rows = (flat.where(F.col("job") == "cohort").withColumn("patientid", F.col("patient_key"))
            .unionByName(flat.where(F.col("job") == "telemetry").join(charts, "patient_key")))
    positive = F.col("result") == "1"
    per_reply = (rows.where("result is not null")
                 .groupBy("patientid", "category", "received_at", "reply_id")
                 .agg(F.max(positive).alias("positive"),
                      F.max(F.when(positive, F.col("probability").try_cast("double"))).alias("probability")))
    earlier = (Window.partitionBy("patientid", "category").orderBy("received_at", "reply_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    # A negative reply closes the episode before it and shares its number.
    numbered = per_reply.withColumn("episode", F.coalesce(F.count_if(~F.col("positive")).over(earlier), F.lit(0)))
    when_positive = F.when(F.col("positive"), F.col("received_at"))
    first = F.min(F.when(F.col("positive"), F.struct("received_at", "reply_id")))
    return (numbered.groupBy("patientid", "category", "episode").agg(
        first.alias("first"), F.max(when_positive).alias("last_positive_at"),
        F.max(F.when(~F.col("positive"), F.col("received_at"))).alias("ended_at"),
        F.count(when_positive).alias("n_replies"), F.max("probability").alias("max_probability"))
        .where("n_replies > 0")
        .select("patientid", "category", F.col("first.reply_id").alias("first_reply_id"),
                F.col("first.received_at").alias("started_at"), "last_positive_at", "ended_at",
                "n_replies", "max_probability"))


def unscored_patients(due: DataFrame, replies: DataFrame) -> DataFrame:
    """The ``due`` rows (run_date, job, patient_key) without any stored prediction, with
    the likeliest reason: their entry was rejected, a reply of that run failed, or absent."""
    keys = ["run_date", "job", "patient_key"]
    last = replies.agg(F.max("run_date").alias("last_run"))
    open_keys = (due.where("patient_key is not null").select(*keys).distinct()
                 .join(F.broadcast(last), F.col("run_date") <= F.col("last_run")).drop("last_run")
                 .join(PR.flatten_predictions(replies).select(*keys).distinct(), keys, "left_anti"))
    rejects = PR.prediction_rejects(replies)
    entries = rejects.where("patient_key is not null").select(*keys, F.lit(True).alias("rejected")).distinct()
    failed = rejects.where("patient_key is null").select("run_date", "job", F.lit(True).alias("failed")).distinct()
    return open_keys.join(entries, keys, "left").join(failed, ["run_date", "job"], "left").select(
        *keys, F.when(F.col("rejected"), "rejected").when(F.col("failed"), "failed")
        .otherwise("absent").alias("reason"))


# ---------------------------------------------------------------- jobs over a table root

def session_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Running readings attached to the session that encloses them."""
    t = Tables(spark, root)
    return session_readings(t.readings, t.cards, t.sessions)


def session_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Closing report of every session."""
    t = Tables(spark, root)
    return session_report(t.sessions, t.weights, t.plans, t.readings, t.cards, t.manual_vitals,
                          t.calibration_rules)


def card_owner_history_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Who held each card when. Also writes every running reading with its day's holder
    to ``out`` (a new folder of this run by default), by day."""
    t = Tables(spark, root)
    holdings = card_holdings(t.card_registrations)
    days = card_days(t.readings, holdings)
    out = out or f"{run_folder(spark, 'card_owner_history')}/readings"
    (readings_by_holder(t.readings, days).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(out))
    return card_owner_history(holdings, days)


def prediction_follow_up_job(spark: SparkSession, root: str) -> DataFrame:
    """How the patients' next sessions went, per model and predicted result."""
    t = Tables(spark, root)
    return prediction_follow_up(t.model_replies, t.sessions, session_report_job(spark, root))


def risk_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    """Periods of positive predictions per patient and model."""
    t = Tables(spark, root)
    return risk_episodes(t.model_replies, t.sessions)


def unscored_patients_job(spark: SparkSession, root: str) -> DataFrame:
    """Patients due for scoring without a stored prediction."""
    t = Tables(spark, root)
    telemetry = T.telemetry_backfill_job(spark, root).select(
        "run_date", F.lit("telemetry").alias("job"), F.col("patient_uuid").alias("patient_key"))
    cohort = S.active_sessions(t.sessions).select(
        F.date_add(X.calendar_day("hddate"), 1).alias("run_date"), F.lit("cohort").alias("job"),
        F.col("patientid").alias("patient_key"))
    return unscored_patients(telemetry.unionByName(cohort), t.model_replies)
