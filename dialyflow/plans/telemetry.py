"""The telemetry job: the newest machine readings of each patient in treatment,
enriched with the session, the prescription and charted vitals, unit-corrected.

Readings are by far the largest table. The plan keeps them cheap:

* the day filter is a range on ``hddate`` pushed into the Parquet scan;
* the newest N per card are chosen *before* the card join: each map task first
  keeps its own newest N distinct readings per card (an Arrow pass inside the
  task, where copies of one reading collapse), then a ``dense_rank`` window
  ranks after the shuffle, so a card that carries a large share of the day (a
  shared ward card), or a reading loaded many times, sends at most N rows per
  map task, and the full day of readings is never shuffled;
* copies that survive in different map tasks share a rank and are dropped
  after the limit, on at most N rows per card and task;
* everything after that is joins of small per-day results.

All steps carry the reading day in their keys, so a backfill over all days is
the same plan without the day filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialyflow import schemas
from dialyflow.functions import calibration as C
from dialyflow.functions import expressions as X
from dialyflow.operators.recency import latest_per_key, partial_top_n, top_n_per_key
from dialyflow.plans.static import DEFAULT_RUN_DATE, day_rows, latest_sessions
from dialyflow.sources.tables import Tables, read_table

DEFAULT_N = 3

# Telemetry field -> readings column, for the measured values.
READING_FIELDS = {
    "arterial_blood_flow": "bloodflow",
    "blood_temperature": "bodytemperature",
    "dialysate_conductivity": "liqconct",
    "dialysate_temperature": "liqtemp",
    "dialysisate_flow_rate": "liqflow",
    "heparin_delivery_rate": "anticglflow",
    "target_uf": "ufgoal",
    "tmp": "tmp",
    "total_uf": "ufvolumn",
    "uf_rate": "ufrate",
    "venous_pressure": "vp",
}

SNAPSHOT_COLUMNS = (
    "machineid", "hd_id", "patient_uuid", "transfer_time", "bed_name", "start_time",
    "end_time", "bps", "bpd", "pulse", "hr", "dry_weight", "arterial_blood_flow",
    "blood_temperature", "dialysate_conductivity", "dialysate_temperature",
    "dialysisate_flow_rate", "heparin_delivery_rate", "target_arterial_blood_flow",
    "target_sodium", "target_uf", "tmp", "total_uf", "uf_rate", "venous_pressure",
)

READING_COLUMNS = tuple(f.name for f in schemas.READINGS.fields)


# ---------------------------------------------------------------- readings

def running_readings(readings: DataFrame, run_date: dt.date | str | None = None,
                     received_by_day_end: bool = False) -> DataFrame:
    """Readings of a started machine (startflag exactly '1') with their day in
    ``run_date``; optionally only those received before their day ended."""
    r = readings.where(F.col("startflag") == "1")
    if run_date is not None:
        r = X.slice_day(r, "hddate", run_date)
    r = r.withColumn("run_date", X.calendar_day("hddate"))
    if received_by_day_end:
        r = r.where(F.col("received_at") < X.next_day_start("run_date"))
    return r


def card_readings(readings: DataFrame, cards: DataFrame,
                  run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """The day's running readings, once per reading_id, resolved to every patient
    registered to the card."""
    r = (running_readings(readings, run_date)
         .select("reading_id", "nfcno", "machineid", "hddate", "received_at").distinct())
    return r.join(cards.select("nfcno", "patientid"), "nfcno").select(
        "reading_id", "nfcno", "patientid", "machineid", "hddate", "received_at")


def last_n_per_card(readings: DataFrame, cards: DataFrame, run_date: dt.date | str | None,
                    n: int = DEFAULT_N, received_by_day_end: bool = False,
                    map_side: str = "arrow") -> DataFrame:
    """Newest ``n`` joined (reading, card owner) rows per card and day, with ``rn``.

    The n newest distinct readings of a card are chosen first; the joined rows
    of a card can only come from them, so the card join sees at most n
    readings per card. ``map_side`` picks how copies and dominant cards are
    kept out of the ranking shuffle:

    * ``"arrow"``: each task first keeps its own newest n distinct readings per
      card in an Arrow pass; the full readings never shuffle;
    * ``"jvm"``: the narrow key columns are made distinct (copies collapse
      map-side, a dominant card spreads by reading_id), ranked, and the full
      rows of the survivors fetched by a semi-join; no Python step, but the
      semi-join shuffles the readings once the chosen ids outgrow a broadcast.
    """
    r = running_readings(readings, run_date, received_by_day_end).where(
        F.col("nfcno").isNotNull())
    keys, order = ["nfcno", "run_date"], ["hddate", "reading_id"]
    if map_side == "jvm":
        ids = r.select(*keys, *order).distinct()
        top = top_n_per_key(ids, keys, order, n).select("reading_id")
        newest = r.join(top, "reading_id", "left_semi")
    elif map_side == "arrow":
        r = partial_top_n(r, keys, order, "reading_id", n)
        newest = top_n_per_key(r, keys, order, n, dense=True)
    else:
        raise ValueError(f"map_side must be 'arrow' or 'jvm', not {map_side!r}")
    return rank_card_owners(newest.dropDuplicates(["reading_id"]), cards, n)


def rank_card_owners(newest: DataFrame, cards: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Resolve a card's newest readings to its registered patients and keep the
    first ``n`` joined rows per card and day (patientid breaks ties)."""
    joined = newest.join(cards.select("nfcno", "patientid"), "nfcno")
    order = [F.col("hddate").desc(), F.col("reading_id").desc(), F.col("patientid").asc()]
    return top_n_per_key(joined, ["nfcno", "run_date"], order, n, rank_col="rn")


def last_n_readings(readings: DataFrame, cards: DataFrame,
                    run_date: dt.date | str = DEFAULT_RUN_DATE, n: int = DEFAULT_N) -> DataFrame:
    """The newest ``n`` readings per card on ``run_date`` after resolving the card."""
    out = last_n_per_card(readings, cards, run_date, n)
    cols = list(READING_COLUMNS)
    return out.select(*cols[:2], "patientid", *cols[2:], F.col("rn").cast("int"))


# ---------------------------------------------------------------- charted vitals

def latest_manual_vitals_by_day(manual_vitals: DataFrame,
                                run_date: dt.date | str | None = None) -> DataFrame:
    """Per session and day, the latest charted row with both pressures."""
    mv = manual_vitals.where(F.col("hddate").isNotNull() & F.col("systolic").isNotNull()
                             & F.col("diastolic").isNotNull())
    if run_date is not None:
        mv = X.slice_day(mv, "hddate", run_date)
    mv = mv.withColumn("run_date", X.calendar_day("hddate"))
    return latest_per_key(mv, ["hdid", "run_date"], ["hddate", "record_id"])


def latest_manual_vitals(manual_vitals: DataFrame,
                         run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    return latest_manual_vitals_by_day(manual_vitals, run_date).select(
        "hdid", "record_id", "hddate", "systolic", "diastolic", "pulse")


# ---------------------------------------------------------------- enrichment

def patient_readings(sessions: DataFrame, readings: DataFrame | None, cards: DataFrame,
                      manual_vitals: DataFrame, run_date, n: int,
                      received_by_day_end: bool, ranked: DataFrame | None = None) -> DataFrame:
    """Latest session per patient and day, its newest readings (by card), and the
    session's latest charted vitals, with the fallback vitals computed.

    ``ranked`` may give the newest rows per card already resolved to patients
    (as a stream keeps them); otherwise they are computed from ``readings``.
    """
    s = latest_sessions(sessions, run_date).select(
        "patientid", "run_date", F.col("id").alias("hd_id"), "chartid", "bedno",
        "startdt", "enddt")
    r = ranked if ranked is not None else last_n_per_card(
        readings, cards, run_date, n, received_by_day_end)
    v = latest_manual_vitals_by_day(manual_vitals, run_date).select(
        F.col("hdid").alias("hd_id"), "run_date", F.col("systolic").alias("mv_systolic"),
        F.col("diastolic").alias("mv_diastolic"), F.col("pulse").alias("mv_pulse"))
    joined = s.join(r, ["patientid", "run_date"]).join(v, ["hd_id", "run_date"], "left")
    pulse = F.coalesce("pulse", "mv_pulse")
    return joined.select(
        "*",
        F.coalesce("systolic", "mv_systolic").alias("bps"),
        F.coalesce("diastolic", "mv_diastolic").alias("bpd"),
        pulse.alias("fallback_pulse"),
    )


def vitals_fallback(sessions: DataFrame, readings: DataFrame, cards: DataFrame,
                    manual_vitals: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE,
                    n: int = DEFAULT_N) -> DataFrame:
    """Pressure and pulse of each newest reading, filled per column from the
    session's latest charted vitals where the machine gave NULL."""
    j = patient_readings(sessions, readings, cards, manual_vitals, run_date, n, False)
    return j.select("hd_id", "reading_id", "nfcno", "bps", "bpd",
                    F.col("fallback_pulse").alias("pulse"),
                    F.col("fallback_pulse").alias("hr"))


def plan_rows(plans: DataFrame, run_date: dt.date | str | None) -> DataFrame:
    """The day's prescriptions with the sodium number taken from its free text."""
    p = day_rows(plans, run_date, ["hdid", "dryweight", "hdliqna"])
    return p.withColumn("target_sodium", X.number_in_text("hdliqna"))


def target_sodium(plans: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    return plan_rows(plans, run_date).select("hdid", "hdliqna", "target_sodium")


def unit_calibration(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Every distinct reading converted to common units by the valid vendor rules."""
    r = readings.select(
        "reading_id", "machineid",
        *[F.col(src).cast("float").alias(out) for out, src in READING_FIELDS.items()]).distinct()
    return C.calibrate(r, C.valid_rules(rules))


def telemetry_rows(sessions: DataFrame, plans: DataFrame, readings: DataFrame | None,
                   cards: DataFrame, manual_vitals: DataFrame, rules: DataFrame,
                   run_date: dt.date | str | None, n: int = DEFAULT_N,
                   received_by_day_end: bool = False, ranked: DataFrame | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Telemetry rows with ``run_date``; one day, or every day when ``run_date`` is None.

    ``keep`` names extra columns of the ranked readings to carry along."""
    j = patient_readings(sessions, readings, cards, manual_vitals, run_date, n,
                          received_by_day_end, ranked)
    p = plan_rows(plans, run_date).withColumnRenamed("hdid", "hd_id")
    joined = j.join(p, ["hd_id", "run_date"])
    out = joined.select(
        "run_date", "machineid", "hd_id", F.col("chartid").alias("patient_uuid"),
        F.col("hddate").alias("transfer_time"), F.col("bedno").alias("bed_name"),
        F.col("startdt").alias("start_time"), F.col("enddt").alias("end_time"),
        "bps", "bpd", F.col("fallback_pulse").alias("pulse"),
        F.col("fallback_pulse").alias("hr"),
        F.col("dryweight").cast("float").alias("dry_weight"),
        *[F.col(src).cast("float").alias(out) for out, src in list(READING_FIELDS.items())[:6]],
        F.lit(X.TARGET_ARTERIAL_BLOOD_FLOW).cast("float").alias("target_arterial_blood_flow"),
        "target_sodium",
        *[F.col(src).cast("float").alias(out) for out, src in list(READING_FIELDS.items())[6:]],
        *keep,
    )
    return C.calibrate(out, C.valid_rules(rules))


def telemetry_snapshot(sessions: DataFrame, plans: DataFrame, readings: DataFrame,
                       cards: DataFrame, manual_vitals: DataFrame, rules: DataFrame,
                       run_date: dt.date | str = DEFAULT_RUN_DATE,
                       n: int = DEFAULT_N) -> DataFrame:
    """The day's enriched, unit-corrected newest readings per patient in treatment."""
    return telemetry_rows(sessions, plans, readings, cards, manual_vitals, rules,
                          run_date, n).select(*SNAPSHOT_COLUMNS)


def telemetry_backfill(sessions: DataFrame, plans: DataFrame, readings: DataFrame,
                       cards: DataFrame, manual_vitals: DataFrame, rules: DataFrame,
                       n: int = DEFAULT_N,
                       days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """The snapshot each day's end-of-day run would have produced, for every day,
    from the readings that had arrived by the end of that day. ``days`` bounds
    the backfill to an inclusive date range (pushed into every scan)."""
    if days is not None:
        lo, hi = X.day_start(days[0]), X.day_start(days[1] + dt.timedelta(days=1))

        def bound(df):
            return df.where((F.col("hddate") >= lo) & (F.col("hddate") < hi))
        sessions, plans, readings, manual_vitals = (
            bound(sessions), bound(plans), bound(readings), bound(manual_vitals))
    return telemetry_rows(sessions, plans, readings, cards, manual_vitals, rules,
                          None, n, received_by_day_end=True).select(
        "run_date", *SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- jobs over a table root

def card_readings_job(spark, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The day's running readings resolved to patients."""
    t = Tables(spark, root)
    return card_readings(t.readings, t.cards, run_date)


def last_n_readings_job(spark, root: str, run_date=DEFAULT_RUN_DATE, n: int = DEFAULT_N) -> DataFrame:
    """The newest N readings per card on the day."""
    t = Tables(spark, root)
    return last_n_readings(t.readings, t.cards, run_date, n)


def latest_manual_vitals_job(spark, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per session, the day's latest charted vitals with both pressures."""
    return latest_manual_vitals(read_table(spark, root, "manual_vitals"), run_date)


def vitals_fallback_job(spark, root: str, run_date=DEFAULT_RUN_DATE, n: int = DEFAULT_N) -> DataFrame:
    """Machine vitals of the newest readings, filled from charted vitals."""
    t = Tables(spark, root)
    return vitals_fallback(t.sessions, t.readings, t.cards, t.manual_vitals, run_date, n)


def target_sodium_job(spark, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Prescribed sodium of the day's plans as a number."""
    return target_sodium(read_table(spark, root, "plans"), run_date)


def calibration_rule_check_job(spark, root: str) -> DataFrame:
    """Every calibration rule with the reason it is refused, or 'ok'."""
    return C.check_rules(read_table(spark, root, "calibration_rules"))


def unit_calibration_job(spark, root: str) -> DataFrame:
    """Every reading converted to common units."""
    t = Tables(spark, root)
    return unit_calibration(t.readings, t.calibration_rules)


def telemetry_snapshot_job(spark, root: str, run_date=DEFAULT_RUN_DATE,
                           n: int = DEFAULT_N) -> DataFrame:
    """The day's telemetry snapshot."""
    t = Tables(spark, root)
    return telemetry_snapshot(t.sessions, t.plans, t.readings, t.cards, t.manual_vitals,
                              t.calibration_rules, run_date, n)


def telemetry_backfill_job(spark, root: str, n: int = DEFAULT_N) -> DataFrame:
    """The telemetry snapshot of every day of the data."""
    t = Tables(spark, root)
    return telemetry_backfill(t.sessions, t.plans, t.readings, t.cards, t.manual_vitals,
                              t.calibration_rules, n)


# ---------------------------------------------------------------- reference SQL
# What the jobs above return for run_date 2024-01-15 and N = 3, over views named
# after the tables; the tests run these on DuckDB and compare.

_DAY = ("{t}hddate >= TIMESTAMP '2024-01-15 00:00:00' "
        "AND {t}hddate < TIMESTAMP '2024-01-16 00:00:00'")

CARD_READINGS_SQL = f"""
WITH r AS (SELECT DISTINCT reading_id, nfcno, machineid, hddate, received_at FROM readings
           WHERE startflag = '1' AND {_DAY.format(t='')})
SELECT r.reading_id, r.nfcno, c.patientid, r.machineid, r.hddate, r.received_at
FROM r JOIN cards c ON c.nfcno = r.nfcno
"""

LAST_N_READINGS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM readings WHERE startflag = '1' AND {_DAY.format(t='')}),
j AS (SELECT r.*, c.patientid FROM r JOIN cards c ON c.nfcno = r.nfcno),
k AS (SELECT *, row_number() OVER (PARTITION BY nfcno
        ORDER BY hddate DESC, reading_id DESC, patientid ASC) AS rn FROM j)
SELECT reading_id, nfcno, patientid, machineid, startflag, hddate, received_at, systolic,
  diastolic, pulse, bloodflow, bodytemperature, liqconct, liqtemp, liqflow, anticglflow,
  ufgoal, tmp, ufvolumn, ufrate, vp, CAST(rn AS INT) AS rn
FROM k WHERE rn <= 3
"""

LATEST_MANUAL_VITALS_SQL = f"""
SELECT hdid, record_id, hddate, systolic, diastolic, pulse FROM (
  SELECT *, row_number() OVER (PARTITION BY hdid ORDER BY hddate DESC, record_id DESC) AS rn
  FROM manual_vitals
  WHERE {_DAY.format(t='')} AND systolic IS NOT NULL AND diastolic IS NOT NULL
) WHERE rn = 1
"""

_LATEST_SESSION = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY patientid ORDER BY hddate DESC, id DESC) AS rn
  FROM sessions WHERE {_DAY.format(t='')} AND rcdstatus BETWEEN '2' AND '4'
) WHERE rn = 1
"""

VITALS_FALLBACK_SQL = f"""
WITH s AS ({_LATEST_SESSION}), r AS ({LAST_N_READINGS_SQL}), v AS ({LATEST_MANUAL_VITALS_SQL})
SELECT s.id AS hd_id, r.reading_id, r.nfcno,
  coalesce(r.systolic, v.systolic) AS bps, coalesce(r.diastolic, v.diastolic) AS bpd,
  coalesce(r.pulse, v.pulse) AS pulse, coalesce(r.pulse, v.pulse) AS hr
FROM s JOIN r ON r.patientid = s.patientid LEFT JOIN v ON v.hdid = s.id
"""

SODIUM_SQL = """CASE WHEN regexp_full_match(regexp_replace({c}, '[^0-9.]', '', 'g'),
  '[0-9]+[.]?[0-9]*|[.][0-9]+')
  THEN TRY_CAST(regexp_replace({c}, '[^0-9.]', '', 'g') AS DECIMAL(18,6)) END"""

TARGET_SODIUM_SQL = f"""
SELECT hdid, hdliqna, {SODIUM_SQL.format(c='hdliqna')} AS target_sodium
FROM plans WHERE {_DAY.format(t='')}
"""

CALIBRATION_RULE_CHECK_SQL = f"""
SELECT vendor_prefix, field, factor, reason, reason = 'ok' AS valid FROM (
  SELECT *, CASE
    WHEN factor IS NULL OR factor = '' THEN 'missing_factor'
    WHEN left(factor, 1) NOT IN ('*', '/') THEN 'unknown_operator'
    WHEN NOT regexp_full_match(substr(factor, 2), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
      THEN 'bad_number'
    WHEN left(factor, 1) = '/' AND CAST(substr(factor, 2) AS DOUBLE) = 0 THEN 'zero_divisor'
    WHEN field IN ('bps', 'bpd', 'pulse') THEN 'integer_field'
    WHEN field NOT IN ({", ".join(repr(f) for f in C.FLOAT_FIELDS)}) THEN 'unknown_field'
    ELSE 'ok' END AS reason
  FROM calibration_rules)
"""


def calibrated_sql(value: str, field: str) -> str:
    k = f"CAST(CAST(substr(r_{field}.factor, 2) AS FLOAT) AS DOUBLE)"
    return (f"CASE left(r_{field}.factor, 1) "
            f"WHEN '*' THEN CAST(CAST({value} AS DOUBLE) * {k} AS FLOAT) "
            f"WHEN '/' THEN CAST(CAST({value} AS DOUBLE) / {k} AS FLOAT) "
            f"ELSE {value} END")


def rule_joins(fields, machine: str = "machineid") -> str:
    return "\n".join(
        f"LEFT JOIN vr AS r_{f} ON r_{f}.field = '{f}' AND length({machine}) > 0 "
        f"AND starts_with(upper({machine}), upper(r_{f}.vendor_prefix))" for f in fields)


VALID_RULES_CTE = f"vr AS (SELECT * FROM ({CALIBRATION_RULE_CHECK_SQL}) WHERE valid)"

UNIT_CALIBRATION_SQL = f"""
WITH {VALID_RULES_CTE},
r AS (SELECT DISTINCT reading_id, machineid,
  {", ".join(f"CAST({src} AS FLOAT) AS {out}" for out, src in READING_FIELDS.items())}
  FROM readings)
SELECT reading_id, machineid,
  {", ".join(f"{calibrated_sql(out, out)} AS {out}" for out in READING_FIELDS)}
FROM r
{rule_joins(READING_FIELDS)}
"""

SNAPSHOT_FLOATS = [f for f in SNAPSHOT_COLUMNS[11:] if f != "target_sodium"]

TELEMETRY_SNAPSHOT_SQL = f"""
WITH {VALID_RULES_CTE}, s AS ({_LATEST_SESSION}), r AS ({LAST_N_READINGS_SQL}), v AS ({LATEST_MANUAL_VITALS_SQL}),
p AS (SELECT hdid, dryweight, {SODIUM_SQL.format(c='hdliqna')} AS target_sodium
      FROM plans WHERE {_DAY.format(t='')}),
t AS (
  SELECT r.machineid, s.id AS hd_id, s.chartid AS patient_uuid, r.hddate AS transfer_time,
    s.bedno AS bed_name, s.startdt AS start_time, s.enddt AS end_time,
    coalesce(r.systolic, v.systolic) AS bps, coalesce(r.diastolic, v.diastolic) AS bpd,
    coalesce(r.pulse, v.pulse) AS pulse, coalesce(r.pulse, v.pulse) AS hr,
    CAST(p.dryweight AS FLOAT) AS dry_weight,
    {", ".join(f"CAST(r.{src} AS FLOAT) AS {out}" for out, src in READING_FIELDS.items())},
    CAST(220 AS FLOAT) AS target_arterial_blood_flow, p.target_sodium
  FROM s JOIN r ON r.patientid = s.patientid JOIN p ON p.hdid = s.id
  LEFT JOIN v ON v.hdid = s.id)
SELECT machineid, hd_id, patient_uuid, transfer_time, bed_name, start_time, end_time,
  bps, bpd, pulse, hr,
  {", ".join(f"{calibrated_sql(f, f)} AS {f}" for f in SNAPSHOT_FLOATS)},
  target_sodium
FROM t
{rule_joins(SNAPSHOT_FLOATS)}
"""


# Every day at once; the backfill counts readings only when received before the day ended.
TIMELY_SQL = "AND received_at < CAST(hddate AS DATE) + INTERVAL 1 DAY"

DAILY_TELEMETRY_CTES = """
r AS (SELECT DISTINCT *, CAST(hddate AS DATE) AS run_date FROM readings
      WHERE startflag = '1' AND nfcno IS NOT NULL {timely}),
j AS (SELECT r.*, c.patientid FROM r JOIN cards c ON c.nfcno = r.nfcno),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nfcno, run_date
        ORDER BY hddate DESC, reading_id DESC, patientid ASC) AS rn FROM j) WHERE rn <= 3),
s AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, CAST(hddate AS DATE) AS run_date, row_number() OVER (
    PARTITION BY patientid, CAST(hddate AS DATE) ORDER BY hddate DESC, id DESC) AS rn
  FROM sessions WHERE rcdstatus BETWEEN '2' AND '4') WHERE rn = 1),
v AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, CAST(hddate AS DATE) AS run_date, row_number() OVER (
    PARTITION BY hdid, CAST(hddate AS DATE) ORDER BY hddate DESC, record_id DESC) AS rn
  FROM manual_vitals WHERE hddate IS NOT NULL AND systolic IS NOT NULL
    AND diastolic IS NOT NULL) WHERE rn = 1),
p AS (SELECT hdid, CAST(hddate AS DATE) AS run_date, dryweight,
      {sodium} AS target_sodium FROM plans)
"""

TELEMETRY_BACKFILL_SQL = f"""
WITH {VALID_RULES_CTE}, {DAILY_TELEMETRY_CTES.format(sodium=SODIUM_SQL.format(c='hdliqna'), timely=TIMELY_SQL)},
t AS (
  SELECT s.run_date, k.machineid, s.id AS hd_id, s.chartid AS patient_uuid,
    k.hddate AS transfer_time, s.bedno AS bed_name, s.startdt AS start_time,
    s.enddt AS end_time,
    coalesce(k.systolic, v.systolic) AS bps, coalesce(k.diastolic, v.diastolic) AS bpd,
    coalesce(k.pulse, v.pulse) AS pulse, coalesce(k.pulse, v.pulse) AS hr,
    CAST(p.dryweight AS FLOAT) AS dry_weight,
    {", ".join(f"CAST(k.{src} AS FLOAT) AS {out}" for out, src in READING_FIELDS.items())},
    CAST(220 AS FLOAT) AS target_arterial_blood_flow, p.target_sodium
  FROM s JOIN k ON k.patientid = s.patientid AND k.run_date = s.run_date
  JOIN p ON p.hdid = s.id AND p.run_date = s.run_date
  LEFT JOIN v ON v.hdid = s.id AND v.run_date = s.run_date)
SELECT run_date, machineid, hd_id, patient_uuid, transfer_time, bed_name, start_time,
  end_time, bps, bpd, pulse, hr,
  {", ".join(f"{calibrated_sql(f, f)} AS {f}" for f in SNAPSHOT_FLOATS)},
  target_sodium
FROM t
{rule_joins(SNAPSHOT_FLOATS)}
"""
