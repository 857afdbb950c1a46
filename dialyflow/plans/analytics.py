"""Clinical and operational analytics over the whole history: weight gain
between sessions, daily vitals ranges, where blood pressures come from, drug
class prevalence, the daily census, machine usage, corrected ultrafiltration,
and sketch-based dashboard figures.

Sketches (HLL for distinct patients, quantile summaries for percentiles) are
mergeable per day, so dashboards can combine days without rescanning readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialyflow.functions import calibration as C
from dialyflow.functions import expressions as X
from dialyflow.operators.recency import top_n_per_key
from dialyflow.plans import static as S
from dialyflow.plans import telemetry as T
from dialyflow.sources.tables import Tables, read_table

# HLL sketch size for distinct-patient estimates: 2^14 buckets, about 0.8%
# relative standard error; small counts are held exactly in the sketch's list mode.
HLL_LG_K = 14

# Quantile summary accuracy: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10_000


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("long")


def interdialytic_weight_gain(sessions: DataFrame, weights: DataFrame) -> DataFrame:
    """Per eligible session, the weight gained since the patient's previous
    eligible session: net pre weight now minus net post weight then."""
    w = S.day_rows(weights, None, ["hdid", "preweight", "clothweight", "wchairweight",
                                   "postweight", "clothweight2", "wchairweight2"])
    one = (w.groupBy("hdid", "run_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.first(X.net_weight("preweight", "clothweight", "wchairweight")).alias("pre"),
        F.first(X.net_weight("postweight", "clothweight2", "wchairweight2")).alias("post"))
        .where("n = 1"))
    s = S.active_sessions(sessions).select(
        "id", "patientid", "hddate", X.calendar_day("hddate").alias("run_date"))
    e = s.join(one, (s.id == one.hdid) & (s.run_date == one.run_date)).drop(one.run_date)
    order = Window.partitionBy("patientid").orderBy("hddate", "id")
    prev = e.select(
        "patientid", F.col("id").alias("hd_id"), "hddate", "pre", "run_date",
        F.lag("id").over(order).alias("prev_hd_id"),
        F.lag("run_date").over(order).alias("prev_day"),
        F.lag("post").over(order).alias("prev_post"))
    return prev.select(
        "patientid", "hd_id", "hddate", "prev_hd_id",
        F.datediff("run_date", "prev_day").cast("int").alias("days_between"),
        F.col("pre").cast("double").alias("weight_pre_dialysis"),
        (F.col("pre") - F.col("prev_post")).cast("double").alias("idwg"))


def running_once(readings: DataFrame) -> DataFrame:
    """Running readings of every day, once per reading_id, with their day."""
    return (readings.where(F.col("startflag") == "1")
            .withColumn("day", X.calendar_day("hddate"))
            .dropDuplicates(["reading_id"]))


def card_owners(cards: DataFrame) -> DataFrame:
    return cards.select("nfcno", "patientid").distinct()


def patient_day_vitals_summary(readings: DataFrame, cards: DataFrame) -> DataFrame:
    """Per patient and day, the range of machine blood pressure and venous pressure.

    Readings are first reduced per card and day (all figures are decomposable:
    counts, sums, extremes), and only those partial rows are joined to the
    card owners, so a card carrying a large share of the readings never
    meets the join or the final shuffle as raw rows.
    """
    per_card = running_once(readings).groupBy("nfcno", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count("systolic").alias("n_bp"),
        F.sum("systolic").alias("sum_sys"),
        F.min("systolic").alias("min_sys"), F.max("systolic").alias("max_sys"),
        F.max("vp").alias("max_vp"),
        F.min("hddate").alias("first_at"), F.max("hddate").alias("last_at"))
    j = per_card.join(card_owners(cards), "nfcno")
    out = j.groupBy("patientid", "day").agg(
        F.sum("n").alias("n_readings"), F.sum("n_bp").alias("n_bp"),
        F.min("min_sys").alias("min_systolic"), F.max("max_sys").alias("max_systolic"),
        F.sum("sum_sys").alias("sum_sys"),
        F.max("max_vp").alias("max_vp"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    return out.select(
        "patientid", "day", F.col("n_readings").cast("long"), F.col("n_bp").cast("long"),
        "min_systolic", "max_systolic",
        F.try_divide(F.col("sum_sys"), F.col("n_bp")).cast("double").alias("avg_systolic"),
        "max_vp", "first_at", "last_at")


def bp_source_mix(t: Tables, n: int = T.DEFAULT_N) -> DataFrame:
    """Per day, where the telemetry blood pressure came from."""
    j = T.patient_readings(t.sessions, t.readings, t.cards, t.manual_vitals, None, n, False)

    def source(machine, charted):
        return (F.when(F.col(machine).isNotNull(), F.lit("machine"))
                .when(F.col(charted).isNotNull(), F.lit("charted")).otherwise(F.lit("none")))
    sys_src = source("systolic", "mv_systolic")
    dia_src = source("diastolic", "mv_diastolic")
    return j.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(F.col("systolic").isNotNull()).alias("n_machine"),
        _count_if(F.col("systolic").isNull() & F.col("bps").isNotNull()).alias("n_charted"),
        _count_if(F.col("bps").isNull()).alias("n_missing"),
        _count_if(sys_src != dia_src).alias("n_mixed"))


def medication_flag_prevalence(sessions: DataFrame, drug_orders: DataFrame,
                               drug_codes: DataFrame) -> DataFrame:
    """Per day, the patients in treatment carrying each medication flag."""
    cohort = S.latest_sessions(sessions).select("patientid", "run_date")
    flags = S.medication_flags(drug_orders, drug_codes)
    j = cohort.join(flags, "patientid", "left")
    return j.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_patients"),
        *[_count_if(F.col(f) == 1).alias(f.replace("has_", "n_")) for f in S.FLAG_COLUMNS])


def daily_treatment_census(sessions: DataFrame) -> DataFrame:
    """Per day: sessions, sessions in treatment, patients treated, patients with
    several sessions, open sessions and unknown status codes."""
    s = sessions.withColumn("day", X.calendar_day("hddate")).withColumn(
        "active", X.in_treatment("rcdstatus"))
    per_patient = s.where("active").groupBy("day", "patientid").agg(
        F.count(F.lit(1)).alias("k"), _count_if(F.col("enddt").isNull()).alias("open"))
    patients = per_patient.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_patients"), _count_if(F.col("k") >= 2).alias("n_multi"),
        F.sum("k").alias("n_active"), F.sum("open").cast("long").alias("n_open"))
    bad = F.col("rcdstatus").isNull() | ~F.col("rcdstatus").isin("1", "2", "3", "4", "5")
    days = s.groupBy("day").agg(F.count(F.lit(1)).alias("n_sessions"),
                                _count_if(bad).alias("n_bad_status"))
    j = days.join(patients, "day", "left")
    return j.select(
        "day", "n_sessions", F.coalesce("n_active", F.lit(0)).cast("long").alias("n_active"),
        F.coalesce("n_patients", F.lit(0)).cast("long").alias("n_patients"),
        F.coalesce("n_multi", F.lit(0)).cast("long").alias("n_multi"),
        F.coalesce("n_open", F.lit(0)).cast("long").alias("n_open"), "n_bad_status")


def machine_daily_usage(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Per machine and day: readings, running readings, cards seen, and whether a
    vendor unit correction applies to the machine."""
    valid = C.valid_rules(rules)
    r = (readings.select("reading_id", "machineid", "nfcno", "startflag", "hddate").distinct()
         .withColumn("day", X.calendar_day("hddate")))
    return r.groupBy("machineid", "day").agg(
        F.count(F.lit(1)).alias("n_readings"),
        _count_if(F.col("startflag") == "1").alias("n_running"),
        F.countDistinct("nfcno").alias("n_cards"),
    ).withColumn("calibrated", C.any_vendor(valid))


def calibrated_uf_by_vendor(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Per day and matching uf_rate vendor rule, corrected ultrafiltration figures."""
    valid = C.valid_rules(rules)
    r = readings.where(F.col("startflag") == "1").select(
        "reading_id", X.calendar_day("hddate").alias("day"), "machineid",
        F.col("ufrate").cast("float").alias("uf_rate"),
        F.col("ufvolumn").cast("float").alias("total_uf")).distinct()
    r = C.calibrate(r, valid).withColumn("vendor_prefix", C.matched_prefix(valid, "uf_rate"))
    return r.groupBy("day", "vendor_prefix").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg(F.col("uf_rate").cast("double")).alias("avg_uf_rate"),
        F.max(F.col("uf_rate").cast("double")).alias("max_uf_rate"),
        F.avg(F.col("total_uf").cast("double")).alias("avg_total_uf"))


def approx_daily_patients(readings: DataFrame, cards: DataFrame) -> DataFrame:
    """Per day, an HLL estimate of distinct patients with running readings and the
    exact number of resolved readings.

    Readings are counted per card and day before the card join; a reading of a
    card with several owners still counts once.
    """
    per_card = running_once(readings).groupBy("nfcno", "day").agg(
        F.count(F.lit(1)).alias("n"))
    owners = card_owners(cards)
    resolved = per_card.join(owners.select("nfcno").distinct(), "nfcno", "left_semi")
    ids = resolved.groupBy("day").agg(F.sum("n").cast("long").alias("n_readings"))
    patients = per_card.join(owners, "nfcno").groupBy("day").agg(
        F.hll_sketch_agg("patientid", HLL_LG_K).alias("sketch"))
    return patients.join(ids, "day").select(
        "day", F.hll_sketch_estimate("sketch").cast("long").alias("n_patients_est"),
        "n_readings")


def approx_vital_percentiles(readings: DataFrame) -> DataFrame:
    """Per day, approximate median and 90th percentile of machine systolic
    pressure and venous pressure over running readings."""
    r = (readings.where(F.col("startflag") == "1").select("reading_id", "hddate", "systolic", "vp").distinct()
         .withColumn("day", X.calendar_day("hddate")))
    out = r.groupBy("day").agg(
        F.count("systolic").alias("n_systolic"),
        F.percentile_approx("systolic", [0.5, 0.9], PERCENTILE_ACCURACY).alias("s"),
        F.count("vp").alias("n_vp"),
        F.percentile_approx("vp", [0.5, 0.9], PERCENTILE_ACCURACY).alias("v"))
    return out.select(
        "day", "n_systolic", F.col("s")[0].cast("int").alias("systolic_p50"),
        F.col("s")[1].cast("int").alias("systolic_p90"), "n_vp",
        F.col("v")[0].cast("decimal(10,2)").alias("vp_p50"),
        F.col("v")[1].cast("decimal(10,2)").alias("vp_p90"))


def approx_top_cards(readings: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k cards with the most readings.

    Counts are computed with a two-level aggregate (reading ids per card and day,
    then cards per day), whose partial aggregation keeps a dominating card from
    concentrating rows; the counts are therefore exact, inside every error bound.
    """
    r = (readings.where(F.col("nfcno").isNotNull())
         .select(X.calendar_day("hddate").alias("day"), "nfcno", "reading_id").distinct())
    per_card = r.groupBy("day", "nfcno").agg(F.count(F.lit(1)).alias("est_count"))
    per_day = per_card.groupBy("day").agg(F.sum("est_count").cast("long").alias("n_day"))
    top = top_n_per_key(per_card, ["day"], [F.col("est_count").desc(), F.col("nfcno").asc()],
                        k, rank_col="rank")
    return top.join(per_day, "day").select(
        "day", F.col("rank").cast("int"), "nfcno", "est_count", "n_day")


def session_duration_summary(sessions: DataFrame) -> DataFrame:
    """Per day, how long sessions in treatment lasted and how many are still open,
    ran past midnight or end before they start, to find unclosed or mistyped
    sessions before they distort the features."""
    s = S.active_sessions(sessions).withColumn("day", X.calendar_day("hddate"))
    closed = F.col("startdt").isNotNull() & F.col("enddt").isNotNull()
    minutes = F.floor(F.expr("timestampdiff(MICROSECOND, startdt, enddt)") / F.lit(60_000_000))
    return s.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        _count_if(closed).alias("n_closed"),
        _count_if(F.col("enddt").isNull()).alias("n_open"),
        _count_if(closed & (X.calendar_day("enddt") > X.calendar_day("startdt")))
        .alias("n_overnight"),
        _count_if(closed & (F.col("enddt") < F.col("startdt"))).alias("n_negative"),
        F.avg(F.when(closed, minutes)).cast("double").alias("avg_minutes"),
        F.max(F.when(closed, minutes)).cast("long").alias("max_minutes"))


def uf_goal_attainment(readings: DataFrame, cards: DataFrame, rules: DataFrame) -> DataFrame:
    """Per patient and day, the ultrafiltration volume at the day's last running
    reading against the machine's goal, both after unit correction.

    The last reading of each card and day is chosen before the card join, then
    the last among the patient's cards; a ratio far from 1 flags a unit mismatch
    between the volume and the goal.
    """
    r = running_once(readings).where(F.col("nfcno").isNotNull())
    order = ["hddate", "reading_id"]
    last_card = top_n_per_key(r, ["nfcno", "day"], order, 1)
    j = last_card.join(card_owners(cards), "nfcno")
    last = top_n_per_key(j, ["patientid", "day"], order, 1)
    out = last.select("patientid", "day", "reading_id", "machineid",
                      F.col("ufvolumn").cast("float").alias("total_uf"),
                      F.col("ufgoal").cast("float").alias("target_uf"))
    out = C.calibrate(out, C.valid_rules(rules))
    ratio = F.when(F.col("target_uf") != 0,
                   F.col("total_uf").cast("double") / F.col("target_uf").cast("double"))
    return out.withColumn("attainment", ratio)


def reading_session_alignment(t: Tables, n: int = T.DEFAULT_N) -> DataFrame:
    """Per day, how the telemetry rows' reading times sit against the session they
    are sent with: before its start, after its end, inside it, or with the
    session still open. Readings attach to the patient's latest session of the
    day, so readings of an earlier session that day show up as before start."""
    rows = T.telemetry_backfill(t.sessions, t.plans, t.readings, t.cards, t.manual_vitals,
                                t.calibration_rules, n)
    at, start, end = F.col("transfer_time"), F.col("start_time"), F.col("end_time")
    before = start.isNotNull() & (at < start)
    after = end.isNotNull() & (at > end)
    return rows.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(before).alias("n_before_start"),
        _count_if(after).alias("n_after_end"),
        _count_if(end.isNull() & ~F.coalesce(before, F.lit(False))).alias("n_open_session"),
        _count_if(start.isNotNull() & end.isNotNull() & (at >= start) & (at <= end))
        .alias("n_within"))


# ---------------------------------------------------------------- jobs over a table root

def interdialytic_weight_gain_job(spark, root: str) -> DataFrame:
    """Weight gained between consecutive eligible sessions."""
    t = Tables(spark, root)
    return interdialytic_weight_gain(t.sessions, t.weights)


def patient_day_vitals_summary_job(spark, root: str) -> DataFrame:
    """Per patient and day, machine pressure ranges."""
    t = Tables(spark, root)
    return patient_day_vitals_summary(t.readings, t.cards)


def bp_source_mix_job(spark, root: str, n: int = T.DEFAULT_N) -> DataFrame:
    """Daily sources of the telemetry blood pressure."""
    return bp_source_mix(Tables(spark, root), n)


def medication_flag_prevalence_job(spark, root: str) -> DataFrame:
    """Daily counts of patients in treatment per medication flag."""
    t = Tables(spark, root)
    return medication_flag_prevalence(t.sessions, t.drug_orders, t.drug_codes)


def daily_treatment_census_job(spark, root: str) -> DataFrame:
    """Daily session and patient counts."""
    return daily_treatment_census(read_table(spark, root, "sessions"))


def machine_daily_usage_job(spark, root: str) -> DataFrame:
    """Daily use of each machine."""
    t = Tables(spark, root)
    return machine_daily_usage(t.readings, t.calibration_rules)


def calibrated_uf_by_vendor_job(spark, root: str) -> DataFrame:
    """Daily corrected ultrafiltration per vendor rule."""
    t = Tables(spark, root)
    return calibrated_uf_by_vendor(t.readings, t.calibration_rules)


def approx_daily_patients_job(spark, root: str) -> DataFrame:
    """Estimated distinct patients per day."""
    t = Tables(spark, root)
    return approx_daily_patients(t.readings, t.cards)


def approx_vital_percentiles_job(spark, root: str) -> DataFrame:
    """Approximate daily pressure percentiles."""
    return approx_vital_percentiles(read_table(spark, root, "readings"))


def approx_top_cards_job(spark, root: str, k: int = 10) -> DataFrame:
    """The heaviest cards per day."""
    return approx_top_cards(read_table(spark, root, "readings"), k)


# ---------------------------------------------------------------- reference SQL
# What the analytics above return, over views named after the tables; the tests
# run these on DuckDB and compare.

INTERDIALYTIC_WEIGHT_GAIN_SQL = """
WITH w AS (SELECT hdid, CAST(hddate AS DATE) AS d, count(*) AS n,
             any_value(preweight - coalesce(clothweight, 0) - coalesce(wchairweight, 0)) AS pre,
             any_value(postweight - coalesce(clothweight2, 0) - coalesce(wchairweight2, 0))
               AS post
           FROM weights GROUP BY ALL HAVING count(*) = 1),
e AS (SELECT s.patientid, s.id, s.hddate, w.pre, w.post FROM sessions s
      JOIN w ON w.hdid = s.id AND w.d = CAST(s.hddate AS DATE)
      WHERE s.rcdstatus BETWEEN '2' AND '4')
SELECT patientid, id AS hd_id, hddate,
  lag(id) OVER o AS prev_hd_id,
  CAST(CAST(hddate AS DATE) - CAST(lag(hddate) OVER o AS DATE) AS INT) AS days_between,
  CAST(pre AS DOUBLE) AS weight_pre_dialysis, CAST(pre - lag(post) OVER o AS DOUBLE) AS idwg
FROM e WINDOW o AS (PARTITION BY patientid ORDER BY hddate, id)
"""

PATIENT_DAY_VITALS_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings WHERE startflag = '1'),
j AS (SELECT DISTINCT r.reading_id, c.patientid, r.hddate, r.systolic, r.vp
      FROM r JOIN cards c ON c.nfcno = r.nfcno)
SELECT patientid, CAST(hddate AS DATE) AS day, count(*) AS n_readings,
  count(systolic) AS n_bp, min(systolic) AS min_systolic, max(systolic) AS max_systolic,
  avg(systolic) AS avg_systolic, max(vp) AS max_vp, min(hddate) AS first_at,
  max(hddate) AS last_at
FROM j GROUP BY ALL
"""

MEDICATION_FLAG_PREVALENCE_SQL = f"""
WITH s AS (SELECT DISTINCT patientid, CAST(hddate AS DATE) AS run_date FROM sessions
           WHERE rcdstatus BETWEEN '2' AND '4'),
f AS ({S.MEDICATION_FLAGS_SQL})
SELECT run_date, count(*) AS n_patients,
  count(*) FILTER (WHERE has_c09ca = 1) AS n_c09ca, count(*) FILTER (WHERE has_c07ag = 1) AS n_c07ag,
  count(*) FILTER (WHERE has_c08ca = 1) AS n_c08ca, count(*) FILTER (WHERE has_c03ca = 1) AS n_c03ca,
  count(*) FILTER (WHERE has_a10ab = 1) AS n_a10ab, count(*) FILTER (WHERE has_c01da = 1) AS n_c01da
FROM s LEFT JOIN f USING (patientid) GROUP BY run_date
"""

DAILY_TREATMENT_CENSUS_SQL = """
WITH s AS (SELECT *, CAST(hddate AS DATE) AS day, rcdstatus BETWEEN '2' AND '4' AS active
           FROM sessions),
p AS (SELECT day, patientid, count(*) AS k FROM s WHERE active GROUP BY ALL)
SELECT day, count(*) AS n_sessions, count(*) FILTER (WHERE active) AS n_active,
  (SELECT count(*) FROM p WHERE p.day = s.day) AS n_patients,
  (SELECT count(*) FROM p WHERE p.day = s.day AND k >= 2) AS n_multi,
  count(*) FILTER (WHERE active AND enddt IS NULL) AS n_open,
  count(*) FILTER (WHERE rcdstatus IS NULL OR rcdstatus NOT IN ('1', '2', '3', '4', '5'))
    AS n_bad_status
FROM s GROUP BY day
"""

MACHINE_DAILY_USAGE_SQL = """
WITH r AS (SELECT DISTINCT reading_id, machineid, startflag, nfcno, hddate FROM readings),
v AS (SELECT DISTINCT vendor_prefix FROM calibration_rules
      WHERE left(factor, 1) IN ('*', '/')
        AND regexp_full_match(substr(factor, 2), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
        AND NOT (left(factor, 1) = '/' AND CAST(substr(factor, 2) AS DOUBLE) = 0)
        AND field IN ('dry_weight', 'arterial_blood_flow', 'blood_temperature',
          'dialysate_conductivity', 'dialysate_temperature', 'dialysisate_flow_rate',
          'heparin_delivery_rate', 'target_arterial_blood_flow', 'target_sodium', 'target_uf',
          'tmp', 'total_uf', 'uf_rate', 'venous_pressure'))
SELECT machineid, CAST(hddate AS DATE) AS day, count(*) AS n_readings,
  count(*) FILTER (WHERE startflag = '1') AS n_running, count(DISTINCT nfcno) AS n_cards,
  coalesce((SELECT bool_or(length(machineid) > 0
     AND starts_with(upper(machineid), upper(v.vendor_prefix))) FROM v), false) AS calibrated
FROM r GROUP BY ALL
"""

BP_SOURCE_MIX_SQL = f"""
WITH {T.DAILY_TELEMETRY_CTES.format(sodium='NULL', timely='')},
x AS (SELECT s.run_date, k.systolic, k.diastolic, v.systolic AS ms, v.diastolic AS md,
        coalesce(k.systolic, v.systolic) AS bps
      FROM s JOIN k ON k.patientid = s.patientid AND k.run_date = s.run_date
      LEFT JOIN v ON v.hdid = s.id AND v.run_date = s.run_date)
SELECT run_date, count(*) AS n_rows, count(*) FILTER (WHERE systolic IS NOT NULL) AS n_machine,
  count(*) FILTER (WHERE systolic IS NULL AND bps IS NOT NULL) AS n_charted,
  count(*) FILTER (WHERE bps IS NULL) AS n_missing,
  count(*) FILTER (WHERE
    (CASE WHEN systolic IS NOT NULL THEN 'm' WHEN ms IS NOT NULL THEN 'c' ELSE 'n' END)
    <> (CASE WHEN diastolic IS NOT NULL THEN 'm' WHEN md IS NOT NULL THEN 'c' ELSE 'n' END))
    AS n_mixed
FROM x GROUP BY run_date
"""

CALIBRATED_UF_BY_VENDOR_SQL = f"""
WITH {T.VALID_RULES_CTE},
r AS (SELECT DISTINCT reading_id, machineid, CAST(hddate AS DATE) AS day,
        CAST(ufrate AS FLOAT) AS uf_rate, CAST(ufvolumn AS FLOAT) AS total_uf
      FROM readings WHERE startflag = '1'),
c AS (SELECT day, r_uf_rate.vendor_prefix AS vendor_prefix,
        {T.calibrated_sql('uf_rate', 'uf_rate')} AS uf, {T.calibrated_sql('total_uf', 'total_uf')} AS tu
      FROM r {T.rule_joins(['uf_rate', 'total_uf'])})
SELECT day, vendor_prefix, count(*) AS n_readings, avg(CAST(uf AS DOUBLE)) AS avg_uf_rate,
  max(CAST(uf AS DOUBLE)) AS max_uf_rate, avg(CAST(tu AS DOUBLE)) AS avg_total_uf
FROM c GROUP BY ALL
"""


def session_duration_summary_job(spark, root: str) -> DataFrame:
    """Daily session lengths and unclosed sessions."""
    return session_duration_summary(read_table(spark, root, "sessions"))


def uf_goal_attainment_job(spark, root: str) -> DataFrame:
    """Daily ultrafiltration volume against goal per patient."""
    t = Tables(spark, root)
    return uf_goal_attainment(t.readings, t.cards, t.calibration_rules)


SESSION_DURATION_SUMMARY_SQL = """
WITH s AS (SELECT *, CAST(hddate AS DATE) AS day,
             startdt IS NOT NULL AND enddt IS NOT NULL AS closed,
             floor(date_diff('microsecond', startdt, enddt) / 60000000) AS minutes
           FROM sessions WHERE rcdstatus BETWEEN '2' AND '4')
SELECT day, count(*) AS n_sessions, count(*) FILTER (WHERE closed) AS n_closed,
  count(*) FILTER (WHERE enddt IS NULL) AS n_open,
  count(*) FILTER (WHERE closed AND CAST(enddt AS DATE) > CAST(startdt AS DATE)) AS n_overnight,
  count(*) FILTER (WHERE closed AND enddt < startdt) AS n_negative,
  avg(minutes) FILTER (WHERE closed) AS avg_minutes,
  CAST(max(minutes) FILTER (WHERE closed) AS BIGINT) AS max_minutes
FROM s GROUP BY day
"""

UF_GOAL_ATTAINMENT_SQL = f"""
WITH {T.VALID_RULES_CTE},
r AS (SELECT DISTINCT * FROM readings WHERE startflag = '1' AND nfcno IS NOT NULL),
j AS (SELECT r.*, c.patientid, CAST(r.hddate AS DATE) AS day
      FROM r JOIN (SELECT DISTINCT nfcno, patientid FROM cards) c USING (nfcno)),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patientid, day
        ORDER BY hddate DESC, reading_id DESC) AS rn FROM j) WHERE rn = 1),
x AS (SELECT patientid, day, reading_id, machineid, CAST(ufvolumn AS FLOAT) AS total_uf,
        CAST(ufgoal AS FLOAT) AS target_uf FROM l),
c AS (SELECT patientid, day, reading_id, machineid,
        {T.calibrated_sql('total_uf', 'total_uf')} AS total_uf,
        {T.calibrated_sql('target_uf', 'target_uf')} AS target_uf
      FROM x {T.rule_joins(['total_uf', 'target_uf'])})
SELECT *, CASE WHEN target_uf <> 0 THEN CAST(total_uf AS DOUBLE) / CAST(target_uf AS DOUBLE) END
  AS attainment
FROM c
"""


def reading_session_alignment_job(spark, root: str, n: int = T.DEFAULT_N) -> DataFrame:
    """Daily placement of telemetry reading times against their session."""
    return reading_session_alignment(Tables(spark, root), n)


READING_SESSION_ALIGNMENT_SQL = f"""
WITH t AS ({T.TELEMETRY_BACKFILL_SQL})
SELECT run_date, count(*) AS n_rows,
  count(*) FILTER (WHERE start_time IS NOT NULL AND transfer_time < start_time) AS n_before_start,
  count(*) FILTER (WHERE end_time IS NOT NULL AND transfer_time > end_time) AS n_after_end,
  count(*) FILTER (WHERE end_time IS NULL
                   AND NOT coalesce(start_time IS NOT NULL AND transfer_time < start_time, false))
    AS n_open_session,
  count(*) FILTER (WHERE start_time IS NOT NULL AND end_time IS NOT NULL
                   AND transfer_time >= start_time AND transfer_time <= end_time) AS n_within
FROM t GROUP BY run_date
"""
