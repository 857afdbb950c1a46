"""Data-quality audits: where patients are lost, which rows multiply, which
readings cannot be resolved, and how fresh and how clean the inputs are.

Each audit is a grouped aggregate with partial aggregation before the shuffle;
where distinct counts are needed they are computed as a group-by on the key
pair first, so one hot key never concentrates raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialyflow.functions import calibration as C
from dialyflow.functions import expressions as X
from dialyflow.plans import static as S
from dialyflow.plans import telemetry as T
from dialyflow.sources.tables import Tables, read_table


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("long")


# ---------------------------------------------------------------- coverage

def feature_coverage(t: Tables) -> DataFrame:
    """Per day, the patients in treatment and how many keep a weight, a plan, an
    intake record and labs, next to the number of feature rows produced."""
    cohort = S.latest_sessions(t.sessions).select("patientid", "run_date", "id")
    w = S.day_rows(t.weights, None, ["hdid"]).distinct().withColumn("has_weight", F.lit(True))
    p = S.day_rows(t.plans, None, ["hdid"]).distinct().withColumn("has_plan", F.lit(True))
    i = t.intake.select("patientid").distinct().withColumn("has_intake", F.lit(True))
    labs = t.labs.groupBy("patientid").agg(
        F.min("date").alias("first_lab"),
        F.count_if(F.col("date").isNull()).alias("undated_labs"))
    rows = (S.static_features_backfill(t.sessions, t.weights, t.plans, t.labs,
                                       t.drug_orders, t.drug_codes, t.intake,
                                       S.default_run_ts(S.DEFAULT_RUN_DATE))
            .groupBy("run_date").agg(F.count(F.lit(1)).alias("n_feature_rows")))
    j = (cohort
         .join(w, (cohort.id == w.hdid) & (cohort.run_date == w.run_date), "left")
         .drop(w.hdid, w.run_date)
         .join(p, (cohort.id == p.hdid) & (cohort.run_date == p.run_date), "left")
         .drop(p.hdid, p.run_date)
         .join(i, "patientid", "left")
         .join(labs, "patientid", "left"))
    has_labs = (F.col("undated_labs") > 0) | (F.col("first_lab") < X.next_day_start("run_date"))
    out = j.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_patients"),
        _count_if(F.col("has_weight").isNotNull()).alias("n_with_weight"),
        _count_if(F.col("has_plan").isNotNull()).alias("n_with_plan"),
        _count_if(F.col("has_intake").isNotNull()).alias("n_with_intake"),
        _count_if(F.coalesce(has_labs, F.lit(False))).alias("n_with_labs"),
        _count_if(F.col("has_weight").isNotNull() & F.col("has_plan").isNotNull()
                  & F.col("has_intake").isNotNull()).alias("n_complete"))
    return out.join(rows, "run_date", "left").select(
        "run_date", "n_patients", "n_with_weight", "n_with_plan", "n_with_intake",
        "n_with_labs", "n_complete",
        F.coalesce("n_feature_rows", F.lit(0)).cast("long").alias("n_feature_rows"))


def telemetry_coverage(t: Tables, n: int = T.DEFAULT_N) -> DataFrame:
    """Per day, the patients in treatment and how many keep readings, a plan and
    charted vitals, next to what the telemetry output holds."""
    cohort = S.latest_sessions(t.sessions).select("patientid", "run_date", "id")
    # One ranking of the readings feeds both the reach counts and the output rows.
    ranked = T.last_n_per_card(t.readings, t.cards, None, n, received_by_day_end=True)
    r = (ranked.select("patientid", "run_date").distinct()
         .withColumn("has_readings", F.lit(True)))
    p = S.day_rows(t.plans, None, ["hdid"]).distinct().withColumn("has_plan", F.lit(True))
    v = (T.latest_manual_vitals_by_day(t.manual_vitals).select("hdid", "run_date")
         .withColumn("has_chart", F.lit(True)))
    tele = (T.telemetry_rows(t.sessions, t.plans, None, t.cards, t.manual_vitals,
                             t.calibration_rules, None, n, ranked=ranked)
            .groupBy("run_date").agg(
                F.countDistinct("patient_uuid").alias("n_telemetry_patients"),
                F.count(F.lit(1)).alias("n_telemetry_rows")))
    j = (cohort.join(r, ["patientid", "run_date"], "left")
         .join(p, (cohort.id == p.hdid) & (cohort.run_date == p.run_date), "left")
         .drop(p.hdid, p.run_date)
         .join(v, (cohort.id == v.hdid) & (cohort.run_date == v.run_date), "left")
         .drop(v.hdid, v.run_date))
    out = j.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_patients"),
        _count_if(F.col("has_readings").isNotNull()).alias("n_with_readings"),
        _count_if(F.col("has_plan").isNotNull()).alias("n_with_plan"),
        _count_if(F.col("has_chart").isNotNull()).alias("n_with_chart"))
    return out.join(tele, "run_date", "left").select(
        "run_date", "n_patients", "n_with_readings", "n_with_plan", "n_with_chart",
        F.coalesce("n_telemetry_patients", F.lit(0)).cast("long").alias("n_telemetry_patients"),
        F.coalesce("n_telemetry_rows", F.lit(0)).cast("long").alias("n_telemetry_rows"))


# ---------------------------------------------------------------- multiplying rows

def duplicate_day_rows(sessions: DataFrame, weights: DataFrame, plans: DataFrame) -> DataFrame:
    """Sessions with more than one weights or plans row on their own day."""
    def per_session(df, name):
        return (S.day_rows(df, None, ["hdid"]).groupBy("hdid", "run_date")
                .agg(F.count(F.lit(1)).alias(name)))
    s = sessions.select("id", "patientid", X.calendar_day("hddate").alias("run_date"))
    w = per_session(weights, "n_weights")
    p = per_session(plans, "n_plans")
    j = (s.join(w, (s.id == w.hdid) & (s.run_date == w.run_date), "left")
         .drop(w.hdid, w.run_date)
         .join(p, (s.id == p.hdid) & (s.run_date == p.run_date), "left")
         .drop(p.hdid, p.run_date))
    out = j.select(F.col("id").alias("hd_id"), "patientid", F.col("run_date").alias("day"),
                   F.coalesce("n_weights", F.lit(0)).cast("long").alias("n_weights"),
                   F.coalesce("n_plans", F.lit(0)).cast("long").alias("n_plans"))
    return out.where((F.col("n_weights") > 1) | (F.col("n_plans") > 1))


# ---------------------------------------------------------------- readings and cards

def unmatched_readings(readings: DataFrame, cards: DataFrame) -> DataFrame:
    """Per day and cause, running readings whose card resolves to no patient."""
    r = (readings.where(F.col("startflag") == "1")
         .select("reading_id", "nfcno", X.calendar_day("hddate").alias("day")).distinct())
    known = cards.select("nfcno").distinct()
    unmatched = r.join(known, "nfcno", "left_anti")
    folded = known.select(F.col("nfcno").alias("card"), F.lit(True).alias("case_match"))
    j = unmatched.join(folded, F.upper(F.trim(unmatched.nfcno)) == folded.card, "left")
    reason = (F.when(F.col("nfcno").isNull() | (F.col("nfcno") == ""), F.lit("no_card"))
              .when(F.col("case_match"), F.lit("card_case"))
              .otherwise(F.lit("unknown_card")))
    return j.groupBy("day", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("n_readings"))


def shared_cards(cards: DataFrame) -> DataFrame:
    """Cards registered to two or more distinct patients."""
    out = cards.groupBy("nfcno").agg(
        F.countDistinct("patientid").alias("n_patients"),
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("patientid")).alias("patientids"))
    return out.where(F.col("n_patients") >= 2)


def orphan_manual_vitals(manual_vitals: DataFrame, sessions: DataFrame) -> DataFrame:
    """Charted vitals whose session id matches no session."""
    ids = sessions.select(F.col("id").alias("hdid"))
    return manual_vitals.join(ids, "hdid", "left_anti").select(
        "record_id", "hdid", "hddate", "systolic", "diastolic", "pulse")


def reading_duplicates(readings: DataFrame) -> DataFrame:
    """Per day, load copies (same reading_id) and retransmissions (same content
    under a new reading_id, ignoring when it arrived).

    One scan, three reductions: rows per (content, id), ids per content, and
    contents per day; copies of an id always share its content. Grouping treats
    NULL as equal to NULL, as the content comparison requires.
    """
    content = ["nfcno", "machineid", "startflag", "hddate", "systolic", "diastolic",
               "pulse", *[c for c in T.READING_FIELDS.values()]]
    r = readings.withColumn("day", X.calendar_day("hddate"))
    per_id = r.groupBy("day", *content, "reading_id").agg(F.count(F.lit(1)).alias("k"))
    per_content = per_id.groupBy("day", *content).agg(
        F.sum("k").alias("k"), F.count(F.lit(1)).alias("ids"))
    per_day = per_content.groupBy("day").agg(
        F.sum("k").cast("long").alias("n_rows"), F.sum("ids").cast("long").alias("n_ids"),
        F.count(F.lit(1)).alias("n_contents"))
    return per_day.select("day", "n_rows", "n_ids",
                          (F.col("n_rows") - F.col("n_ids")).alias("n_copies"),
                          (F.col("n_ids") - F.col("n_contents")).alias("n_retransmitted"))


def late_readings(readings: DataFrame) -> DataFrame:
    """Per day, readings that arrived after their day ended."""
    r = (readings.select("reading_id", "startflag", "hddate", "received_at").distinct()
         .withColumn("day", X.calendar_day("hddate")))
    late = F.col("received_at") >= X.next_day_start("day")
    delay_us = F.expr("timestampdiff(MICROSECOND, hddate, received_at)")
    return r.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_readings"),
        _count_if(late).alias("n_late"),
        _count_if(late & (F.col("startflag") == "1")).alias("n_late_running"),
        F.max(F.floor(delay_us / F.lit(60_000_000))).cast("long").alias("max_delay_minutes"))


def sodium_text_audit(plans: DataFrame) -> DataFrame:
    """Every distinct prescribed-sodium text, its count and what it yields."""
    return plans.groupBy("hdliqna").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "hdliqna", "n_rows", X.number_in_text("hdliqna").alias("target_sodium"),
        X.number_in_text_status("hdliqna").alias("status"))


# ---------------------------------------------------------------- lab freshness

def lab_freshness(sessions: DataFrame, labs: DataFrame,
                  run_date: dt.date | str = S.DEFAULT_RUN_DATE) -> DataFrame:
    """For each patient in treatment on the day, the date and age in days of each
    latest lab value sent in the features."""
    order = F.struct(F.col("date").isNull(), F.col("date"), F.col("lab_id"))
    aggs = []
    for out, src in S.LAB_COLUMNS.items():
        aggs.append(F.struct(
            F.count(src).alias("n"),
            F.max_by(F.col("date"), F.when(F.col(src).isNotNull(), order)).alias("d")
        ).alias(out))
    per_patient = labs.groupBy("patientid").agg(*aggs)
    patients = S.latest_session(sessions, run_date).select("patientid")
    j = patients.join(per_patient, "patientid")
    stacked = j.select("patientid", F.explode(F.array(*[
        F.struct(F.lit(out).alias("lab"), F.col(out)["n"].alias("n"),
                 F.col(out)["d"].alias("value_date")) for out in S.LAB_COLUMNS])).alias("x"))
    day = F.lit(X.as_date(run_date))
    return stacked.where(F.col("x.n") > 0).select(
        "patientid", F.col("x.lab").alias("lab"), F.col("x.value_date").alias("value_date"),
        F.datediff(day, X.calendar_day("x.value_date")).cast("int").alias("age_days"))


# ---------------------------------------------------------------- vendor units

def _applied_factor(rules: list[C.Rule]) -> F.Column:
    """The product of the factors that ``rules`` apply to a row's vendor and field."""
    product = F.lit(1.0)
    for rule in rules:
        factor = float(rule.factor) if rule.operator == "*" else 1 / float(rule.factor)
        own = (F.col("field") == rule.field) & F.col("vendor").startswith(rule.vendor_prefix.upper())
        product = product * F.when(own, F.lit(factor)).otherwise(F.lit(1.0))
    return product


def unit_factor_check(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Vendors whose raw values seem to need another unit correction than the rules give.

    A vendor is a machine id up to the end of its first run of letters. For each of its
    fields, the median of its positive values is held against the median over all
    vendors; the power of ten that brings them closest is the factor needed. Medians
    ignore stray values, and every vendor counts once, however many readings it has.
    """
    vendor = F.regexp_extract(F.upper("machineid"), "^[^A-Z]*[A-Z]+", 0)
    rows = (readings.where((F.col("startflag") == "1") & (vendor != ""))
            .select("reading_id", vendor.alias("vendor"), *T.READING_FIELDS.values()).distinct())
    wide = rows.groupBy("vendor").agg(*(F.median(F.when(F.col(source) > 0, F.col(source))).alias(name)
                                        for name, source in T.READING_FIELDS.items()))
    medians = (wide.unpivot("vendor", list(T.READING_FIELDS), "field", "vendor_median")
               .where("vendor_median IS NOT NULL"))
    usual = medians.groupBy("field").agg(F.median("vendor_median").alias("usual_median"))
    needed = F.pow(F.lit(10.0), F.round(F.log10(F.col("usual_median") / F.col("vendor_median"))))
    return (medians.join(usual, "field")
            .select("vendor", "field", "vendor_median", "usual_median", needed.alias("needed_factor"),
                    _applied_factor(C.valid_rules(rules)).alias("applied_factor"))
            .where(F.abs(F.col("applied_factor") / F.col("needed_factor") - 1) > 1e-6))


# ---------------------------------------------------------------- jobs over a table root

def unit_factor_check_job(spark, root: str) -> DataFrame:
    """Missing or doubtful unit corrections of machine vendors."""
    t = Tables(spark, root)
    return unit_factor_check(t.readings, t.calibration_rules)


def feature_coverage_job(spark, root: str) -> DataFrame:
    """Daily reach of the feature job and where patients are lost."""
    return feature_coverage(Tables(spark, root))


def telemetry_coverage_job(spark, root: str, n: int = T.DEFAULT_N) -> DataFrame:
    """Daily reach of the telemetry job and where patients are lost."""
    return telemetry_coverage(Tables(spark, root), n)


def duplicate_day_rows_job(spark, root: str) -> DataFrame:
    """Sessions with repeated weights or plans rows on their day."""
    t = Tables(spark, root)
    return duplicate_day_rows(t.sessions, t.weights, t.plans)


def unmatched_readings_job(spark, root: str) -> DataFrame:
    """Daily running readings that resolve to no patient, by cause."""
    t = Tables(spark, root)
    return unmatched_readings(t.readings, t.cards)


def shared_cards_job(spark, root: str) -> DataFrame:
    """Cards registered to more than one patient."""
    return shared_cards(read_table(spark, root, "cards"))


def orphan_manual_vitals_job(spark, root: str) -> DataFrame:
    """Charted vitals of unknown sessions."""
    t = Tables(spark, root)
    return orphan_manual_vitals(t.manual_vitals, t.sessions)


def reading_duplicates_job(spark, root: str) -> DataFrame:
    """Daily load copies and retransmissions of machine readings."""
    return reading_duplicates(read_table(spark, root, "readings"))


def late_readings_job(spark, root: str) -> DataFrame:
    """Daily readings that arrived after their day ended."""
    return late_readings(read_table(spark, root, "readings"))


def sodium_text_audit_job(spark, root: str) -> DataFrame:
    """Every sodium text in the plans and the number it yields."""
    return sodium_text_audit(read_table(spark, root, "plans"))


def lab_freshness_job(spark, root: str, run_date=S.DEFAULT_RUN_DATE) -> DataFrame:
    """Age of each latest lab value of the day's patients."""
    t = Tables(spark, root)
    return lab_freshness(t.sessions, t.labs, run_date)


# ---------------------------------------------------------------- reference SQL
# What the audits above return, over views named after the tables (run_date
# 2024-01-15 where one applies); the tests run these on DuckDB and compare.

DUPLICATE_DAY_ROWS_SQL = """
WITH w AS (SELECT hdid, CAST(hddate AS DATE) AS d, count(*) AS n FROM weights GROUP BY ALL),
p AS (SELECT hdid, CAST(hddate AS DATE) AS d, count(*) AS n FROM plans GROUP BY ALL)
SELECT s.id AS hd_id, s.patientid, CAST(s.hddate AS DATE) AS day,
  coalesce(w.n, 0) AS n_weights, coalesce(p.n, 0) AS n_plans
FROM sessions s
LEFT JOIN w ON w.hdid = s.id AND w.d = CAST(s.hddate AS DATE)
LEFT JOIN p ON p.hdid = s.id AND p.d = CAST(s.hddate AS DATE)
WHERE coalesce(w.n, 0) > 1 OR coalesce(p.n, 0) > 1
"""

UNMATCHED_READINGS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, nfcno, CAST(hddate AS DATE) AS day FROM readings
           WHERE startflag = '1'),
u AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.nfcno = r.nfcno))
SELECT day, CASE WHEN nfcno IS NULL OR nfcno = '' THEN 'no_card'
  WHEN EXISTS (SELECT 1 FROM cards c WHERE c.nfcno = upper(trim(u.nfcno))) THEN 'card_case'
  ELSE 'unknown_card' END AS reason, count(*) AS n_readings
FROM u GROUP BY ALL
"""

SHARED_CARDS_SQL = """
SELECT nfcno, count(DISTINCT patientid) AS n_patients, count(*) AS n_rows,
  list_sort(list(DISTINCT patientid)) AS patientids
FROM cards GROUP BY nfcno HAVING count(DISTINCT patientid) >= 2
"""

ORPHAN_MANUAL_VITALS_SQL = """
SELECT record_id, hdid, hddate, systolic, diastolic, pulse FROM manual_vitals m
WHERE NOT EXISTS (SELECT 1 FROM sessions s WHERE s.id = m.hdid)
"""

READING_DUPLICATES_SQL = """
SELECT CAST(hddate AS DATE) AS day, count(*) AS n_rows, count(DISTINCT reading_id) AS n_ids,
  count(*) - count(DISTINCT reading_id) AS n_copies,
  count(DISTINCT reading_id) - count(DISTINCT (nfcno, machineid, startflag, hddate, systolic,
    diastolic, pulse, bloodflow, bodytemperature, liqconct, liqtemp, liqflow, anticglflow,
    ufgoal, tmp, ufvolumn, ufrate, vp)) AS n_retransmitted
FROM readings GROUP BY ALL
"""

LATE_READINGS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, startflag, hddate, received_at FROM readings)
SELECT CAST(hddate AS DATE) AS day, count(*) AS n_readings,
  count(*) FILTER (WHERE received_at >= CAST(hddate AS DATE) + INTERVAL 1 DAY) AS n_late,
  count(*) FILTER (WHERE received_at >= CAST(hddate AS DATE) + INTERVAL 1 DAY
                   AND startflag = '1') AS n_late_running,
  max(floor(date_diff('microsecond', hddate, received_at) / 60000000))::BIGINT
    AS max_delay_minutes
FROM r GROUP BY ALL
"""

SODIUM_TEXT_AUDIT_SQL = """
SELECT hdliqna, count(*) AS n_rows,
  CASE WHEN regexp_full_match(regexp_replace(hdliqna, '[^0-9.]', '', 'g'),
    '[0-9]+[.]?[0-9]*|[.][0-9]+')
    THEN TRY_CAST(regexp_replace(hdliqna, '[^0-9.]', '', 'g') AS DECIMAL(18,6)) END
    AS target_sodium,
  CASE WHEN hdliqna IS NULL THEN 'null'
    WHEN regexp_replace(hdliqna, '[^0-9.]', '', 'g') = '' THEN 'empty'
    WHEN NOT regexp_full_match(regexp_replace(hdliqna, '[^0-9.]', '', 'g'),
      '[0-9]+[.]?[0-9]*|[.][0-9]+') THEN 'invalid'
    ELSE 'ok' END AS status
FROM plans GROUP BY hdliqna
"""

LAB_FRESHNESS_SQL = """
WITH s AS (SELECT DISTINCT patientid FROM sessions
           WHERE hddate >= TIMESTAMP '2024-01-15 00:00:00'
             AND hddate < TIMESTAMP '2024-01-16 00:00:00' AND rcdstatus BETWEEN '2' AND '4'),
long AS (
  SELECT patientid, lab_id, date, lab, value FROM labs
  UNPIVOT (value FOR lab IN (nexam18 AS 'hgb', nexam40 AS 'creat', nexam44 AS 'na_concentration',
    nexam46 AS 'k_concentration', nexam48 AS 'cl_concentration', nexam50 AS 'ca',
    nexam66 AS 'hba1c'))),
ranked AS (SELECT *, row_number() OVER (PARTITION BY patientid, lab
  ORDER BY date IS NULL DESC, date DESC, lab_id DESC) AS rn FROM long)
SELECT r.patientid, r.lab, r.date AS value_date,
  CAST(DATE '2024-01-15' - CAST(r.date AS DATE) AS INT) AS age_days
FROM ranked r JOIN s USING (patientid) WHERE rn = 1
"""

FEATURE_COVERAGE_SQL = f"""
WITH s AS ({S.DAILY_LATEST_SESSIONS_SQL}),
fb AS (SELECT run_date, count(*) AS n FROM ({S.STATIC_FEATURES_BACKFILL_SQL}) GROUP BY run_date),
x AS (SELECT s.run_date,
  EXISTS (SELECT 1 FROM weights w WHERE w.hdid = s.id AND CAST(w.hddate AS DATE) = s.run_date) AS hw,
  EXISTS (SELECT 1 FROM plans p WHERE p.hdid = s.id AND CAST(p.hddate AS DATE) = s.run_date) AS hp,
  EXISTS (SELECT 1 FROM intake i WHERE i.patientid = s.patientid) AS hi,
  EXISTS (SELECT 1 FROM labs l WHERE l.patientid = s.patientid
          AND (l.date IS NULL OR l.date < s.run_date + INTERVAL 1 DAY)) AS hl
  FROM s),
agg AS (SELECT run_date, count(*) AS n_patients, count(*) FILTER (WHERE hw) AS n_with_weight,
  count(*) FILTER (WHERE hp) AS n_with_plan, count(*) FILTER (WHERE hi) AS n_with_intake,
  count(*) FILTER (WHERE hl) AS n_with_labs, count(*) FILTER (WHERE hw AND hp AND hi) AS n_complete
  FROM x GROUP BY run_date)
SELECT agg.*, coalesce(fb.n, 0) AS n_feature_rows FROM agg LEFT JOIN fb USING (run_date)
"""

TELEMETRY_COVERAGE_SQL = f"""
WITH {T.DAILY_TELEMETRY_CTES.format(sodium=T.SODIUM_SQL.format(c='hdliqna'), timely=T.TIMELY_SQL)},
tb AS (SELECT run_date, count(DISTINCT patient_uuid) AS np, count(*) AS nr
       FROM ({T.TELEMETRY_BACKFILL_SQL}) GROUP BY run_date),
x AS (SELECT s.run_date,
  EXISTS (SELECT 1 FROM k WHERE k.patientid = s.patientid AND k.run_date = s.run_date) AS hr,
  EXISTS (SELECT 1 FROM p WHERE p.hdid = s.id AND p.run_date = s.run_date) AS hp,
  EXISTS (SELECT 1 FROM v WHERE v.hdid = s.id AND v.run_date = s.run_date) AS hc
  FROM s),
agg AS (SELECT run_date, count(*) AS n_patients, count(*) FILTER (WHERE hr) AS n_with_readings,
  count(*) FILTER (WHERE hp) AS n_with_plan, count(*) FILTER (WHERE hc) AS n_with_chart
  FROM x GROUP BY run_date)
SELECT agg.*, coalesce(tb.np, 0) AS n_telemetry_patients, coalesce(tb.nr, 0) AS n_telemetry_rows
FROM agg LEFT JOIN tb USING (run_date)
"""
