"""Operator semantics on small rows built here, including odd ones."""

import datetime as dt
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from dialyflow import schemas
from dialyflow.functions import calibration as C
from dialyflow.functions import expressions as X
from dialyflow.operators import predictions as P
from dialyflow.plans import delivery as D
from dialyflow.plans import static as S
from dialyflow.plans import telemetry as T

D15 = dt.datetime(2024, 1, 15)


def _sessions(spark, rows):
    full = [dict({f.name: None for f in schemas.SESSIONS.fields}, **r) for r in rows]
    return spark.createDataFrame(full, schemas.SESSIONS)


def test_day_slice_and_status(spark):
    s = _sessions(spark, [
        {"id": 1, "patientid": "1", "hddate": D15.replace(hour=23, minute=59, second=59),
         "rcdstatus": "2"},
        {"id": 2, "patientid": "2", "hddate": dt.datetime(2024, 1, 16), "rcdstatus": "2"},
        *[{"id": 10 + i, "patientid": "3", "hddate": D15, "rcdstatus": st}
          for i, st in enumerate(["1", "2", "25", "4", "40", None, " 3", ""])],
    ])
    ids = sorted(r.id for r in S.active_sessions(s, "2024-01-15").collect())
    assert ids == [1, 11, 12, 13]


def test_status_filter_comes_before_the_choice(spark):
    s = _sessions(spark, [
        {"id": 1, "patientid": "7", "hddate": D15.replace(hour=8), "rcdstatus": "3"},
        {"id": 2, "patientid": "7", "hddate": D15.replace(hour=14), "rcdstatus": "5"},
    ])
    assert [r.id for r in S.latest_session(s, "2024-01-15").collect()] == [1]


def test_net_weights_and_delta(spark):
    s = _sessions(spark, [{"id": 1, "patientid": "7", "hddate": D15, "rcdstatus": "3"}])
    def dec(x):
        return None if x is None else Decimal(str(x))
    w = spark.createDataFrame([
        (1, D15, dec(60), dec(70), dec(67), dec(1), None, dec(0.5), None),
        (1, D15, dec(60), dec(70), None, dec(1), None, dec(0.5), None),
    ], schemas.WEIGHTS)
    got = sorted(((r.weight_pre_dialysis, r.weight_post_dialysis, r.delta_weight)
                  for r in S.net_weights(s, w, "2024-01-15").collect()), key=str)
    assert got == sorted([(69.0, 66.5, 2.5), (69.0, None, None)], key=str)


def test_gender_and_age(spark):
    df = spark.createDataFrame([("1",), ("2",), ("3",), (None,), (" 1",), ("M",)], "sex string")
    assert [r.g for r in df.select(X.gender_code("sex").alias("g")).collect()] == \
        [0, 1, None, None, 0, None]
    b = spark.createDataFrame([(dt.date(2000, 2, 29),)], "b date")
    ages = b.select(X.age_years("b", "2023-02-28").alias("a"),
                    X.age_years("b", "2023-03-01").alias("c")).first()
    assert (ages.a, ages.c) == (22, 23)


def test_sodium_text(spark):
    texts = ["138 mEq/L", "Na:140.5", "138-140", "-5", "n/a", "1.2.3", " 137 ", "１３８",
             "Na 135→140", ".", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [None if r.v is None else float(r.v)
           for r in df.select(X.number_in_text("t").alias("v")).collect()]
    assert got == [138, 140.5, 138140, 5, None, None, 137, None, 135140, None, None, None]


def test_rules_and_calibration(spark):
    rules = spark.createDataFrame([
        ("NIKKISO", "uf_rate", "*1000"), ("ACME", "uf_rate", "/100"), ("ZED", "uf_rate", "+5"),
        ("ZED", "tmp", "*abc"), ("ZED", "total_uf", "/0"), ("ZED", "bps", "*2"),
        ("ZED", "UF_RATE", "*2"), ("ZED", "dry_weight", ""), ("ZED", "tmp", None),
    ], schemas.CALIBRATION_RULES)
    reasons = {(r.field, r.factor): r.reason for r in C.check_rules(rules).collect()}
    assert reasons == {
        ("uf_rate", "*1000"): "ok", ("uf_rate", "/100"): "ok",
        ("uf_rate", "+5"): "unknown_operator", ("tmp", "*abc"): "bad_number",
        ("total_uf", "/0"): "zero_divisor", ("bps", "*2"): "integer_field",
        ("UF_RATE", "*2"): "unknown_field", ("dry_weight", ""): "missing_factor",
        ("tmp", None): "missing_factor"}
    df = spark.createDataFrame(
        [("nikkiso-01", 0.35), ("X-NIKKISO", 0.35), (None, 0.35), (" NIKKISO-1", 0.35),
         ("acme 7", 50.0), ("ZED", 50.0), ("NIKKISO", None)],
        "machineid string, uf_rate float")
    got = [r.uf_rate for r in C.calibrate(df, C.valid_rules(rules)).collect()]
    assert got == [350.0, 0.3499999940395355, 0.3499999940395355, 0.3499999940395355,
                   0.5, 50.0, None]


def test_local_time_rendering(spark):
    df = spark.createDataFrame([("2024-01-15 20:30:00.9",)], "t string").select(
        F.to_timestamp_ntz("t").alias("t"))
    got = df.select(X.format_local("t", "Asia/Taipei").alias("a"),
                    X.format_local("t").alias("b")).first()
    assert (got.a, got.b) == ("2024-01-16 04:30:00", "2024-01-15 20:30:00")


def test_score_text(spark):
    df = spark.createDataFrame([("0.1",), ("1",), ("0.75",), (None,), ("1e-7",)], "t string")
    got = [r.s for r in df.select(P.score_text(F.col("t")).alias("s")).collect()]
    assert got[:4] == ["0.10000000149011612", "1", "0.75", None]
    assert abs(float(got[4]) - 1.0000000116860974e-07) < 1e-20


def test_reply_edge_cases(spark):
    # Made-up replies: empty, null, cut short, failed, and one entry missing an index.
    good = {"model": {"0": "a", "1": "b"}, "predict": {"0": 1, "1": None},
            "probability": {"0": 0.75, "1": None}, "threshold": {"0": 0.5, "1": 0.1}}
    bad = {"model": {"0": "a", "1": "b"}, "predict": {"0": 1},
           "probability": {"0": 0.5, "1": 0.5}, "threshold": {"0": 0.5, "1": 0.5, "2": 1}}
    bodies = [(1, 200, "null"), (2, 200, " [] "), (3, 200, '[{"C7": {"prediction"'),
              (4, 500, "Internal Server Error"),
              (5, 200, json.dumps([{"C7": {"prediction": good}, "C8": {"prediction": bad}}]))]
    replies = spark.createDataFrame(
        [(i, "telemetry", dt.date(2024, 1, 15), D15, s, b) for i, s, b in bodies],
        schemas.MODEL_REPLIES)
    classified = P.classify_replies(replies)
    entries = P.reply_entries(classified)
    flat = sorted((r.reply_id, r.patient_key, r.category, r.result, r.probability, r.threshold)
                  for r in P.flatten(entries).collect())
    assert flat == [(5, "C7", "a", "1", "0.75", "0.5"),
                    (5, "C7", "b", None, None, "0.10000000149011612")]
    rej = sorted((r.reply_id, r.patient_key, r.reason)
                 for r in P.rejects(classified, entries).collect())
    assert rej == [(3, None, "malformed"), (4, None, "status"), (5, "C8", "missing_index")]


def test_newest_per_card_and_two_cards(spark):
    base = D15.replace(hour=8)
    rows = []
    for card, first in (("A", 0), ("B", 100)):
        for i in range(5):
            rows.append(dict({f.name: None for f in schemas.READINGS.fields},
                             reading_id=first + i, nfcno=card, startflag="1",
                             hddate=base + dt.timedelta(hours=i),
                             received_at=base + dt.timedelta(hours=i, minutes=1)))
    rows.append(dict(rows[4]))  # a load copy of the newest reading of card A
    readings = spark.createDataFrame(rows, schemas.READINGS)
    cards = spark.createDataFrame([("A", "p1"), ("B", "p1")], schemas.CARDS)
    got = T.last_n_readings(readings, cards, "2024-01-15", 3).collect()
    assert sorted((r.nfcno, r.rn, r.reading_id) for r in got) == [
        ("A", 1, 4), ("A", 2, 3), ("A", 3, 2), ("B", 1, 104), ("B", 2, 103), ("B", 3, 102)]


def test_shared_card_splits_slots(spark):
    base = D15.replace(hour=8)
    rows = [dict({f.name: None for f in schemas.READINGS.fields}, reading_id=i, nfcno="S",
                 startflag="1", hddate=base + dt.timedelta(minutes=i), received_at=base)
            for i in range(4)]
    readings = spark.createDataFrame(rows, schemas.READINGS)
    cards = spark.createDataFrame([("S", "p1"), ("S", "p2")], schemas.CARDS)
    got = sorted((r.rn, r.reading_id, r.patientid)
                 for r in T.last_n_readings(readings, cards, "2024-01-15", 3).collect())
    assert got == [(1, 3, "p1"), (2, 3, "p2"), (3, 2, "p1")]


def test_backfill_write_is_partitioned_by_day(spark, sf001, tmp_path):
    out = str(tmp_path / "telemetry")
    n = D.write_telemetry_backfill_job(spark, sf001, out)
    parts = [p for p in os.listdir(out) if p.startswith("run_date=")]
    assert n == spark.read.parquet(out).count() and len(parts) > 20


def test_partial_top_n_collapses_copies_and_keeps_newest(spark):
    from dialyflow.operators.recency import partial_top_n
    base = D15.replace(hour=8)
    rows = []
    # One reading loaded 300 times, two older readings, and a second card.
    rows += [("A", 1, base + dt.timedelta(hours=3))] * 300
    rows += [("A", 2, base + dt.timedelta(hours=1)), ("A", 3, base + dt.timedelta(hours=2)),
             ("A", 4, base), ("B", 9, base), (None, 7, base)]
    df = spark.createDataFrame(rows, "nfcno string, reading_id long, hddate timestamp_ntz") \
        .repartition(3)
    out = partial_top_n(df, ["nfcno"], ["hddate", "reading_id"], "reading_id", 3).collect()
    per_card = {}
    for r in out:
        per_card.setdefault(r.nfcno, []).append(r.reading_id)
    assert len(out) <= 3 * 3 * 3
    # Each of the 3 partitions keeps at most its own newest 3 of card A.
    assert {1, 2, 3} <= set(per_card["A"]) and per_card["A"].count(1) <= 3
    assert len(per_card["A"]) <= 9
    assert per_card["B"] == [9] and per_card[None] == [7]


def test_empty_bodies_with_any_white_space(spark):
    replies = spark.createDataFrame(
        [(i, "cohort", dt.date(2024, 1, 15), D15, 200, b)
         for i, b in enumerate(["\n[]\t", " null\r\n", "[ ]"])], schemas.MODEL_REPLIES)
    got = [r.outcome for r in P.classify_replies(replies).orderBy("reply_id").collect()]
    assert got == ["empty", "empty", "empty"]
