"""The daily feature job: one feature vector per patient in treatment on a day.

Every step carries the session day (``run_date``) in its ranking and join keys,
so a one-day run and a backfill over all days are the same plan with a
different day filter. Lab results and medication orders are reduced to one row
per patient (per day for a backfill) before they are joined, which keeps every
join key-unique on the reduced side.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialyflow.functions import expressions as X
from dialyflow.operators.recency import latest_non_null, latest_per_key
from dialyflow.sources.tables import Tables, read_table

DEFAULT_RUN_DATE = dt.date(2024, 1, 15)

# Lab result columns sent with the features: output name -> lab table column.
LAB_COLUMNS = {
    "hgb": "nexam18",
    "creat": "nexam40",
    "na_concentration": "nexam44",
    "k_concentration": "nexam46",
    "cl_concentration": "nexam48",
    "ca": "nexam50",
    "hba1c": "nexam66",
}

# ATC drug classes flagged in the features, in output order.
DRUG_CLASSES = ("C09CA", "C07AG", "C08CA", "C03CA", "A10AB", "C01DA")
FLAG_COLUMNS = tuple(f"has_{c.lower()}" for c in DRUG_CLASSES)

# Latest session first; the greater id breaks ties on time.
SESSION_ORDER = ("hddate", "id")


def default_run_ts(run_date: dt.date | str) -> dt.datetime:
    """The run time used when a caller gives none: midnight of the run day."""
    return dt.datetime.combine(X.as_date(run_date), dt.time())


# ---------------------------------------------------------------- sessions

def active_sessions(sessions: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """Sessions in treatment, on one calendar day or (``run_date=None``) on every day."""
    out = sessions.where(X.in_treatment("rcdstatus"))
    if run_date is not None:
        out = X.slice_day(out, "hddate", run_date)
    return out


def latest_sessions(sessions: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """Per patient and day, the latest session in treatment (ties to the greater id),
    with its day in ``run_date``. Status filtering comes before the choice."""
    active = active_sessions(sessions, run_date).withColumn(
        "run_date", X.calendar_day("hddate"))
    return latest_per_key(active, ["patientid", "run_date"], SESSION_ORDER)


def latest_session(sessions: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Each patient's latest session in treatment on ``run_date``, all columns unchanged."""
    return latest_sessions(sessions, run_date).drop("run_date")


def day_rows(table: DataFrame, run_date: dt.date | str | None, columns: list[str]) -> DataFrame:
    """Rows of a session-keyed table (weights, plans) with their calendar day."""
    out = table if run_date is None else X.slice_day(table, "hddate", run_date)
    return out.select(*columns, X.calendar_day("hddate").alias("run_date"))


# ---------------------------------------------------------------- weights

def _net_weight_columns() -> list:
    pre = X.net_weight("preweight", "clothweight", "wchairweight")
    post = X.net_weight("postweight", "clothweight2", "wchairweight2")
    return [
        F.col("dryweight").cast("double").alias("dry_weight"),
        pre.cast("double").alias("weight_pre_dialysis"),
        post.cast("double").alias("weight_post_dialysis"),
        (pre - post).cast("double").alias("delta_weight"),
    ]


def session_weights(weights: DataFrame, run_date: dt.date | str | None) -> DataFrame:
    """Net weights of each weights row, keyed by session id and day."""
    w = day_rows(weights, run_date, ["hdid", "dryweight", "preweight", "postweight",
                                     "clothweight", "wchairweight", "clothweight2",
                                     "wchairweight2"])
    return w.select("hdid", "run_date", *_net_weight_columns())


def net_weights(sessions: DataFrame, weights: DataFrame,
                run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Net pre and post weights of each patient's latest session on ``run_date``."""
    s = latest_sessions(sessions, run_date).select("patientid", "id", "run_date")
    w = session_weights(weights, run_date)
    joined = s.join(w, (s.id == w.hdid) & (s.run_date == w.run_date))
    return joined.select("patientid", F.col("id").alias("hd_id"), "dry_weight",
                         "weight_pre_dialysis", "weight_post_dialysis", "delta_weight")


# ---------------------------------------------------------------- labs

def _lab_order() -> list:
    """Date, then lab_id, as one number: a NULL date counts as newer than every date.

    A number, unlike a struct, lets Spark aggregate by hash instead of sorting.
    """
    time = F.hour("date") * 3600 + F.minute("date") * 60 + F.date_part(F.lit("SECOND"), "date")
    micros = (F.unix_date(F.col("date").cast("date")).cast("long") * 86400 + time) * 1000000
    when = F.coalesce(micros.cast("decimal(19,0)"), F.lit(Decimal(10 ** 18)))
    return [when * F.lit(Decimal(10 ** 19)) + F.col("lab_id").cast("decimal(19,0)")]


def latest_labs(labs: DataFrame) -> DataFrame:
    """Per patient, the latest non-missing value of each lab test, chosen per test
    over the whole lab history."""
    out = latest_non_null(labs, ["patientid"], LAB_COLUMNS, _lab_order())
    return out.select("patientid", *LAB_COLUMNS)


def lab_state(labs: DataFrame) -> DataFrame:
    """Per patient and lab test, its latest non-missing value and when that was: what
    ``merged_lab_states`` needs to go on with later rows alone."""
    place = _lab_order()[0].alias("place")
    return labs.groupBy("patientid").agg(*(
        F.max(F.when(F.col(source).isNotNull(), F.struct(place, F.col(source).alias("value")))).alias(name)
        for name, source in LAB_COLUMNS.items()))


def merged_lab_states(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The state of all lab rows behind two states, whatever their order or overlap."""
    return earlier.unionByName(later).groupBy("patientid").agg(*(F.max(name).alias(name) for name in LAB_COLUMNS))


def lab_values(state: DataFrame) -> DataFrame:
    """``latest_labs`` of the rows behind a state."""
    return state.select("patientid", *(F.col(f"{name}.value").alias(name) for name in LAB_COLUMNS))


def latest_labs_as_of(labs: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Latest non-missing lab values among dated rows before ``as_of``, plus the
    patient's latest date before ``as_of``."""
    cut = labs.where(F.col("date").isNotNull() & (F.col("date") < X.ts_literal(as_of)))
    out = latest_non_null(cut, ["patientid"], LAB_COLUMNS, _lab_order(),
                          extra=[F.max("date").alias("last_date")])
    return out.select("patientid", *LAB_COLUMNS, "last_date")


def latest_labs_per_day(labs: DataFrame, patient_days: DataFrame) -> DataFrame:
    """Latest non-missing lab values per (patientid, run_date) as a day's run would
    see them: rows dated before the next midnight, or with no date.

    An as-of merge instead of a join: the patient's dated lab rows and the
    patient's run days form one timeline ordered by time, where each run day
    sits just before the labs of the following midnight; a running "last
    non-NULL" per column then reads every run day's values in one window pass,
    so the work grows with labs plus days, not with their product. Undated rows
    count as newest on every day and override the timeline.
    """
    cols = list(LAB_COLUMNS.values())
    results = labs.select("patientid", F.col("date").alias("t"), F.lit(1).alias("kind"), "lab_id", *cols)
    marks = patient_days.select("patientid", "run_date").distinct().select(
        "patientid", X.next_day_start("run_date").alias("t"), F.lit(0).alias("kind"), "run_date")
    patient = Window.partitionBy("patientid")
    so_far = patient.orderBy("t", "kind", "lab_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def known(c: str):
        undated = F.when(F.col("t").isNull() & F.col(c).isNotNull(), F.col("lab_id"))
        dated = F.when(F.col("t").isNotNull(), F.col(c))
        return F.coalesce(F.max_by(c, undated).over(patient), F.last(dated, ignorenulls=True).over(so_far))

    timeline = results.unionByName(marks, allowMissingColumns=True).select(
        "patientid", "run_date", "kind", *(known(c).alias(name) for name, c in LAB_COLUMNS.items()))
    return timeline.where(F.col("kind") == 0).drop("kind")


# ---------------------------------------------------------------- drugs

def classified_drug_orders(drug_orders: DataFrame, drug_codes: DataFrame) -> DataFrame:
    """Orders with the ATC class of their fee code; unknown codes are dropped.

    The fee-code table is a reference list of hundreds of rows. At that size Spark
    broadcasts it by itself, and the skewed fee codes of the order table never shuffle.
    """
    codes = drug_codes.select("feecode", "atc_code")
    return drug_orders.join(codes, "feecode").select(
        "patientid", "feecode", "onflag", "atc_code")


def medication_flags(drug_orders: DataFrame, drug_codes: DataFrame) -> DataFrame:
    """Per patient with a qualifying active order, a 0/1 flag per drug class."""
    codes = drug_codes.where(F.col("atc_code").isin(*DRUG_CLASSES))
    active = drug_orders.where(F.col("onflag") == "1")
    q = classified_drug_orders(active, codes)
    flags = [F.max(F.when(F.col("atc_code") == c, 1).otherwise(0)).cast("int").alias(name)
             for c, name in zip(DRUG_CLASSES, FLAG_COLUMNS)]
    return q.groupBy("patientid").agg(*flags)


# ---------------------------------------------------------------- demographics

def demographics(sessions: DataFrame, intake: DataFrame,
                 run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Gender code, age and height for each patient's latest session on ``run_date``."""
    s = latest_sessions(sessions, run_date)
    joined = s.join(intake.select("patientid", "sexamheight"), "patientid")
    return joined.select(
        "patientid", F.col("id").alias("hd_id"), X.gender_code("sex").alias("gender"),
        X.age_years("birthday", F.col("run_date")).alias("age"),
        X.height_m("sexamheight").alias("height"))


# ---------------------------------------------------------------- features

FEATURE_COLUMNS = (
    "patientid", "patient_uuid", "hddate", "bed_name", "gender", "age", "height",
    "dry_weight", "weight_pre_dialysis", "weight_post_dialysis", "delta_weight",
    "bps", "bpd", "hr", *LAB_COLUMNS, *FLAG_COLUMNS, "x_ray_image", "run_ts",
)


def _features(sessions: DataFrame, weights: DataFrame, plans: DataFrame, lab_values: DataFrame,
              lab_keys: list[str], flags: DataFrame, intake: DataFrame,
              run_date: dt.date | str | None, run_ts: dt.datetime | str) -> DataFrame:
    s = latest_sessions(sessions, run_date)
    w = session_weights(weights, run_date)
    p = day_rows(plans, run_date, ["hdid"])
    joined = (
        s.join(w, (s.id == w.hdid) & (s.run_date == w.run_date))
        .drop(w.run_date, w.hdid)
        .join(p, (s.id == p.hdid) & (s.run_date == p.run_date))
        .drop(p.run_date, p.hdid)
        .join(intake.select("patientid", "sexamheight"), "patientid")
        .join(lab_values, lab_keys, "left")
        .join(flags, "patientid", "left")
    )
    return joined.select(
        "run_date", "patientid", F.col("chartid").alias("patient_uuid"), "hddate",
        F.col("bedno").alias("bed_name"), X.gender_code("sex").alias("gender"),
        X.age_years("birthday", F.col("run_date")).alias("age"),
        X.height_m("sexamheight").alias("height"),
        "dry_weight", "weight_pre_dialysis", "weight_post_dialysis", "delta_weight",
        F.col("systolics").alias("bps"), F.col("diastolics").alias("bpd"),
        F.col("pulses").alias("hr"),
        *[F.col(c).cast("double").alias(c) for c in LAB_COLUMNS],
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in FLAG_COLUMNS],
        F.lit("N/A").alias("x_ray_image"), X.ts_literal(run_ts).alias("run_ts"),
    )


def static_features(sessions: DataFrame, weights: DataFrame, plans: DataFrame,
                    labs: DataFrame, drug_orders: DataFrame, drug_codes: DataFrame,
                    intake: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE,
                    run_ts: dt.datetime | str | None = None, stored_labs: DataFrame | None = None) -> DataFrame:
    """The day's feature rows, one per matching weight, plan and intake row of
    each patient's latest session; labs over the whole history, NULLs kept.

    With ``stored_labs``, the latest lab values kept from earlier runs, ``labs`` isn't read."""
    run_ts = run_ts or default_run_ts(run_date)
    # Only the day's patients need their lab history and orders reduced; the
    # semi-joins cut both aggregates to them before the shuffle.
    cohort = latest_sessions(sessions, run_date).select("patientid")
    drug_orders = drug_orders.join(cohort, "patientid", "left_semi")
    if stored_labs is None:
        stored_labs = latest_labs(labs.join(cohort, "patientid", "left_semi"))
    out = _features(sessions, weights, plans, stored_labs, ["patientid"],
                    medication_flags(drug_orders, drug_codes), intake, run_date, run_ts)
    return out.select(*FEATURE_COLUMNS)


def static_features_backfill(sessions: DataFrame, weights: DataFrame, plans: DataFrame,
                             labs: DataFrame, drug_orders: DataFrame, drug_codes: DataFrame,
                             intake: DataFrame, run_ts: dt.datetime | str,
                             days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """The feature rows of every day as that day's run would give them, with labs
    limited to what was known by the end of the day. ``days`` optionally bounds
    the backfill to an inclusive date range."""
    s = sessions
    if days is not None:
        s = s.where((F.col("hddate") >= X.day_start(days[0]))
                    & (F.col("hddate") < X.day_start(days[1] + dt.timedelta(days=1))))
    patient_days = active_sessions(s).select("patientid", X.calendar_day("hddate").alias("run_date"))
    labs_by_day = latest_labs_per_day(labs, patient_days)
    out = _features(s, weights, plans, labs_by_day, ["patientid", "run_date"],
                    medication_flags(drug_orders, drug_codes), intake, None, run_ts)
    return out.select("run_date", *FEATURE_COLUMNS)


# ---------------------------------------------------------------- jobs over a table root

def active_sessions_job(spark, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """All sessions in treatment on ``run_date``."""
    return active_sessions(read_table(spark, root, "sessions"), run_date)


def latest_session_job(spark, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Each patient's latest session in treatment on ``run_date``."""
    return latest_session(read_table(spark, root, "sessions"), run_date)


def net_weights_job(spark, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Net weights around each patient's latest session on ``run_date``."""
    t = Tables(spark, root)
    return net_weights(t.sessions, t.weights, run_date)


def latest_labs_job(spark, root: str) -> DataFrame:
    """Latest non-missing value of each lab test per patient."""
    return latest_labs(read_table(spark, root, "labs"))


def latest_labs_as_of_job(spark, root: str,
                          as_of: dt.datetime | str = dt.datetime(2024, 1, 16)) -> DataFrame:
    """Latest lab values known before ``as_of``."""
    return latest_labs_as_of(read_table(spark, root, "labs"), as_of)


def classified_drug_orders_job(spark, root: str) -> DataFrame:
    """Medication orders with their ATC class."""
    t = Tables(spark, root)
    return classified_drug_orders(t.drug_orders, t.drug_codes)


def medication_flags_job(spark, root: str) -> DataFrame:
    """Six drug-class flags per patient with a qualifying active order."""
    t = Tables(spark, root)
    return medication_flags(t.drug_orders, t.drug_codes)


def demographics_job(spark, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Gender, age and height for the day's patients in treatment."""
    t = Tables(spark, root)
    return demographics(t.sessions, t.intake, run_date)


def static_features_job(spark, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE,
                        run_ts: dt.datetime | str | None = None) -> DataFrame:
    """The day's feature rows."""
    t = Tables(spark, root)
    return static_features(t.sessions, t.weights, t.plans, t.labs, t.drug_orders,
                           t.drug_codes, t.intake, run_date, run_ts)


def static_features_backfill_job(spark, root: str,
                                 run_ts: dt.datetime | str = dt.datetime(2024, 3, 1)) -> DataFrame:
    """The feature rows of every day of the data."""
    t = Tables(spark, root)
    return static_features_backfill(t.sessions, t.weights, t.plans, t.labs, t.drug_orders,
                                    t.drug_codes, t.intake, run_ts)


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the jobs above return for run_date 2024-01-15,
# over views named after the tables. The tests run them on DuckDB and compare.

ACTIVE_SESSIONS_SQL = """
SELECT * FROM sessions
WHERE hddate >= TIMESTAMP '2024-01-15 00:00:00' AND hddate < TIMESTAMP '2024-01-16 00:00:00'
  AND rcdstatus BETWEEN '2' AND '4'
"""

LATEST_SESSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY patientid ORDER BY hddate DESC, id DESC) AS rn
  FROM sessions
  WHERE hddate >= TIMESTAMP '2024-01-15 00:00:00' AND hddate < TIMESTAMP '2024-01-16 00:00:00'
    AND rcdstatus BETWEEN '2' AND '4'
) WHERE rn = 1
"""

NET_WEIGHTS_SQL = f"""
WITH s AS ({LATEST_SESSION_SQL})
SELECT s.patientid, s.id AS hd_id, CAST(w.dryweight AS DOUBLE) AS dry_weight,
  CAST(w.preweight - coalesce(w.clothweight, 0) - coalesce(w.wchairweight, 0) AS DOUBLE)
    AS weight_pre_dialysis,
  CAST(w.postweight - coalesce(w.clothweight2, 0) - coalesce(w.wchairweight2, 0) AS DOUBLE)
    AS weight_post_dialysis,
  CAST((w.preweight - coalesce(w.clothweight, 0) - coalesce(w.wchairweight, 0))
     - (w.postweight - coalesce(w.clothweight2, 0) - coalesce(w.wchairweight2, 0)) AS DOUBLE)
    AS delta_weight
FROM s JOIN weights w ON w.hdid = s.id
 AND w.hddate >= TIMESTAMP '2024-01-15 00:00:00' AND w.hddate < TIMESTAMP '2024-01-16 00:00:00'
"""


def _latest_lab_sql(where: str = "TRUE") -> str:
    cols = ",\n  ".join(
        f"first({src} ORDER BY date IS NULL DESC, date DESC, lab_id DESC) "
        f"FILTER (WHERE {src} IS NOT NULL) AS {out}"
        for out, src in LAB_COLUMNS.items())
    return f"SELECT patientid,\n  {cols}\nFROM labs WHERE {where} GROUP BY patientid"


LATEST_LABS_SQL = _latest_lab_sql()

LATEST_LABS_AS_OF_SQL = f"""
SELECT l.*, d.last_date FROM ({_latest_lab_sql(
    "date IS NOT NULL AND date < TIMESTAMP '2024-01-16 00:00:00'")}) l
JOIN (SELECT patientid, max(date) AS last_date FROM labs
      WHERE date < TIMESTAMP '2024-01-16 00:00:00' GROUP BY patientid) d USING (patientid)
"""

CLASSIFIED_DRUG_ORDERS_SQL = """
SELECT o.patientid, o.feecode, o.onflag, c.atc_code
FROM drug_orders o JOIN drug_codes c ON c.feecode = o.feecode
"""

MEDICATION_FLAGS_SQL = """
SELECT o.patientid,
  max(CASE WHEN c.atc_code = 'C09CA' THEN 1 ELSE 0 END)::INT AS has_c09ca,
  max(CASE WHEN c.atc_code = 'C07AG' THEN 1 ELSE 0 END)::INT AS has_c07ag,
  max(CASE WHEN c.atc_code = 'C08CA' THEN 1 ELSE 0 END)::INT AS has_c08ca,
  max(CASE WHEN c.atc_code = 'C03CA' THEN 1 ELSE 0 END)::INT AS has_c03ca,
  max(CASE WHEN c.atc_code = 'A10AB' THEN 1 ELSE 0 END)::INT AS has_a10ab,
  max(CASE WHEN c.atc_code = 'C01DA' THEN 1 ELSE 0 END)::INT AS has_c01da
FROM drug_orders o JOIN drug_codes c ON c.feecode = o.feecode
WHERE o.onflag = '1' AND c.atc_code IN ('C09CA', 'C07AG', 'C08CA', 'C03CA', 'A10AB', 'C01DA')
GROUP BY o.patientid
"""

_GENDER_SQL = """CASE TRY_CAST(trim(s.sex) AS INT) WHEN 1 THEN 0 WHEN 2 THEN 1 END"""
_AGE_SQL = """CAST(date_part('year', age(DATE '{d}', s.birthday)) AS INT)"""

DEMOGRAPHICS_SQL = f"""
WITH s AS ({LATEST_SESSION_SQL})
SELECT s.patientid, s.id AS hd_id, {_GENDER_SQL} AS gender,
  {_AGE_SQL.format(d='2024-01-15')} AS age,
  CAST(coalesce(i.sexamheight, 177) / 100 AS DOUBLE) AS height
FROM s JOIN intake i ON i.patientid = s.patientid
"""

STATIC_FEATURES_SQL = f"""
WITH s AS ({LATEST_SESSION_SQL}),
w AS (SELECT * FROM weights
      WHERE hddate >= TIMESTAMP '2024-01-15 00:00:00' AND hddate < TIMESTAMP '2024-01-16 00:00:00'),
p AS (SELECT hdid FROM plans
      WHERE hddate >= TIMESTAMP '2024-01-15 00:00:00' AND hddate < TIMESTAMP '2024-01-16 00:00:00'),
l AS ({LATEST_LABS_SQL}),
f AS ({MEDICATION_FLAGS_SQL})
SELECT s.patientid, s.chartid AS patient_uuid, s.hddate, s.bedno AS bed_name,
  {_GENDER_SQL} AS gender, {_AGE_SQL.format(d='2024-01-15')} AS age,
  CAST(coalesce(i.sexamheight, 177) / 100 AS DOUBLE) AS height,
  CAST(w.dryweight AS DOUBLE) AS dry_weight,
  CAST(w.preweight - coalesce(w.clothweight, 0) - coalesce(w.wchairweight, 0) AS DOUBLE)
    AS weight_pre_dialysis,
  CAST(w.postweight - coalesce(w.clothweight2, 0) - coalesce(w.wchairweight2, 0) AS DOUBLE)
    AS weight_post_dialysis,
  CAST((w.preweight - coalesce(w.clothweight, 0) - coalesce(w.wchairweight, 0))
     - (w.postweight - coalesce(w.clothweight2, 0) - coalesce(w.wchairweight2, 0)) AS DOUBLE)
    AS delta_weight,
  s.systolics AS bps, s.diastolics AS bpd, s.pulses AS hr,
  CAST(l.hgb AS DOUBLE) AS hgb, CAST(l.creat AS DOUBLE) AS creat,
  CAST(l.na_concentration AS DOUBLE) AS na_concentration,
  CAST(l.k_concentration AS DOUBLE) AS k_concentration,
  CAST(l.cl_concentration AS DOUBLE) AS cl_concentration,
  CAST(l.ca AS DOUBLE) AS ca, CAST(l.hba1c AS DOUBLE) AS hba1c,
  coalesce(f.has_c09ca, 0) AS has_c09ca, coalesce(f.has_c07ag, 0) AS has_c07ag,
  coalesce(f.has_c08ca, 0) AS has_c08ca, coalesce(f.has_c03ca, 0) AS has_c03ca,
  coalesce(f.has_a10ab, 0) AS has_a10ab, coalesce(f.has_c01da, 0) AS has_c01da,
  'N/A' AS x_ray_image, TIMESTAMP '2024-01-15 00:00:00' AS run_ts
FROM s JOIN w ON w.hdid = s.id JOIN p ON p.hdid = s.id
JOIN intake i ON i.patientid = s.patientid
LEFT JOIN l ON l.patientid = s.patientid
LEFT JOIN f ON f.patientid = s.patientid
"""

DAILY_LATEST_SESSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, CAST(hddate AS DATE) AS run_date,
    row_number() OVER (PARTITION BY patientid, CAST(hddate AS DATE)
                       ORDER BY hddate DESC, id DESC) AS rn
  FROM sessions WHERE rcdstatus BETWEEN '2' AND '4'
) WHERE rn = 1
"""

DAILY_LABS_SQL = "SELECT d.patientid, d.run_date,\n  " + ",\n  ".join(
    f"first(l.{src} ORDER BY l.date IS NULL DESC, l.date DESC, l.lab_id DESC) "
    f"FILTER (WHERE l.{src} IS NOT NULL) AS {out}" for out, src in LAB_COLUMNS.items()
) + """
FROM (SELECT DISTINCT patientid, run_date FROM s) d JOIN labs l ON l.patientid = d.patientid
WHERE l.date IS NULL OR l.date < d.run_date + INTERVAL 1 DAY
GROUP BY d.patientid, d.run_date"""

STATIC_FEATURES_BACKFILL_SQL = f"""
WITH s AS ({DAILY_LATEST_SESSIONS_SQL}),
w AS (SELECT *, CAST(hddate AS DATE) AS d FROM weights),
p AS (SELECT hdid, CAST(hddate AS DATE) AS d FROM plans),
l AS ({DAILY_LABS_SQL}),
f AS ({MEDICATION_FLAGS_SQL})
SELECT s.run_date, s.patientid, s.chartid AS patient_uuid, s.hddate, s.bedno AS bed_name,
  {_GENDER_SQL} AS gender, CAST(date_part('year', age(s.run_date, s.birthday)) AS INT) AS age,
  CAST(coalesce(i.sexamheight, 177) / 100 AS DOUBLE) AS height,
  CAST(w.dryweight AS DOUBLE) AS dry_weight,
  CAST(w.preweight - coalesce(w.clothweight, 0) - coalesce(w.wchairweight, 0) AS DOUBLE)
    AS weight_pre_dialysis,
  CAST(w.postweight - coalesce(w.clothweight2, 0) - coalesce(w.wchairweight2, 0) AS DOUBLE)
    AS weight_post_dialysis,
  CAST((w.preweight - coalesce(w.clothweight, 0) - coalesce(w.wchairweight, 0))
     - (w.postweight - coalesce(w.clothweight2, 0) - coalesce(w.wchairweight2, 0)) AS DOUBLE)
    AS delta_weight,
  s.systolics AS bps, s.diastolics AS bpd, s.pulses AS hr,
  {", ".join(f"CAST(l.{c} AS DOUBLE) AS {c}" for c in LAB_COLUMNS)},
  {", ".join(f"coalesce(f.{c}, 0) AS {c}" for c in FLAG_COLUMNS)},
  'N/A' AS x_ray_image, TIMESTAMP '2024-03-01 00:00:00' AS run_ts
FROM s JOIN w ON w.hdid = s.id AND w.d = s.run_date
JOIN p ON p.hdid = s.id AND p.d = s.run_date
JOIN intake i ON i.patientid = s.patientid
LEFT JOIN l ON l.patientid = s.patientid AND l.run_date = s.run_date
LEFT JOIN f ON f.patientid = s.patientid
"""
