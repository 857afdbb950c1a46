"""Session reports, card holders and the fate of predictions, on small rows made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

from dialyflow import schemas
from dialyflow.plans import follow_up as U


def at(text):
    return dt.datetime.fromisoformat(f"2024-01-{text}") if text else None


def day(text):
    return dt.date.fromisoformat(f"2024-01-{text}") if text else None


def table(spark, name, rows):
    """Rows given as dicts; columns left out are NULL."""
    schema = schemas.TABLES[name]
    def value(row, field):
        given = row.get(field.name)
        return Decimal(given) if given is not None and field.dataType.typeName() == "decimal" else given
    return spark.createDataFrame([tuple(value(r, f) for f in schema.fields) for r in rows], schema)


def sessions(spark):
    return table(spark, "sessions", [
        dict(id=1, patientid="p", chartid="c", hddate=at("02 18:00"), startdt=at("02 18:00"), enddt=at("03 00:30"), systolics=150),
        dict(id=2, patientid="p", chartid="c", hddate=at("02 20:00"), startdt=at("02 20:00"), enddt=at("02 21:00")),
        dict(id=3, patientid="p", chartid="c", hddate=at("05 08:00"), startdt=at("05 08:00"), systolics=140),
        dict(id=4, patientid="q", chartid="d", hddate=at("05 08:00"))])


def readings(spark):
    def one(i, when, **values):
        return dict(reading_id=i, nfcno="A", startflag="1", hddate=at(when), received_at=at(when), machineid="m") | values
    return table(spark, "readings", [
        one(1, "02 17:59"), one(2, "02 19:00", systolic=120), one(2, "02 19:00", systolic=120), one(3, "02 20:30"),
        one(4, "03 00:30", systolic=110), one(5, "03 00:31"), one(6, "05 23:59"), one(7, "06 00:00"),
        one(8, "02 19:00", startflag="0"), one(9, "02 19:00", nfcno=None)])


def cards(spark):
    return table(spark, "cards", [dict(nfcno="A", patientid=p) for p in ("p", "p", "q")])


def test_readings_join_the_session_that_encloses_them(spark):
    got = U.session_readings(readings(spark), cards(spark), sessions(spark))
    assert {(r.reading_id, r.patientid): r.hd_id for r in got.collect()} == {
        (2, "p"): 1, (3, "p"): 2, (4, "p"): 1, (6, "p"): 3}
    assert got.count() == 4


def test_session_report(spark):
    weights = table(spark, "weights", [
        *[dict(hdid=1, hddate=at("02 18:00"), preweight=72, postweight=70)] * 2,
        dict(hdid=3, hddate=at("05 08:00"), preweight=72, postweight=70),
        dict(hdid=3, hddate=at("05 08:00"), preweight=73, postweight=70)])
    plans = table(spark, "plans", [dict(hdid=i, hddate=at("02 18:00"), dryweight=69) for i in (1, 3)])
    vitals = table(spark, "manual_vitals", [dict(record_id=1, hdid=1, systolic=100), dict(record_id=2, hdid=3)])
    rules = table(spark, "calibration_rules", [])
    got = {r.hd_id: r for r in U.session_report(
        sessions(spark), weights, plans, readings(spark), cards(spark), vitals, rules).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    one = got[1]
    assert (one.n_readings, one.minutes, one.lowest_systolic, one.systolic_drop) == (2, 390.0, 100, 50)
    assert (one.weight_removed, one.excess_before) == (2.0, 3.0)
    assert (got[3].n_readings, got[3].weight_removed, got[3].excess_before, got[3].minutes) == (1, None, None, None)
    assert (got[4].n_readings, got[4].lowest_systolic) == (0, None)


def test_card_holders(spark):
    def held(i, start, end=None, card="A"):
        return dict(registration_id=i, nfcno=card, patientid=f"p{i}", valid_from=day(start), valid_to=day(end))
    registrations = table(spark, "card_registrations", [
        held(1, None), held(2, None), held(3, "02"), held(4, "03", "04"), held(5, "10", "09"), held(6, "02", card="a")])
    holdings = U.card_holdings(registrations)
    days = U.card_days(readings(spark), holdings)
    got = {r.registration_id: (r.first_day, r.last_day, r.n_readings)
           for r in U.card_owner_history(holdings, days).collect()}
    assert got == {2: (None, day("01"), 0), 3: (day("02"), day("02"), 3), 4: (day("03"), day("04"), 2),
                   6: (day("02"), None, 0)}
    holders = {r.reading_id: r.patientid for r in U.readings_by_holder(readings(spark), days).collect()}
    assert holders == {1: "p3", 2: "p3", 3: "p3", 4: "p4", 5: "p4", 6: None, 7: None, 9: None}


def reply(i, job, when, key, result, probability=0.5):
    maps = {"model": {"0": "risk"}, "predict": {"0": result}, "probability": {"0": probability},
            "threshold": {"0": 0.5}}
    return dict(reply_id=i, job=job, run_date=at(when).date(), received_at=at(when), http_status=200,
                body=json.dumps([{key: {"prediction": maps}}]))


def test_predictions_are_followed_to_the_next_session(spark):
    replies = table(spark, "model_replies", [
        reply(1, "telemetry", "02 18:00", "c", 1), reply(2, "cohort", "02 21:00", "p", 1),
        reply(3, "cohort", "02 21:00", "p", 1), reply(4, "cohort", "05 08:00", "p", 1)])
    report = spark.createDataFrame(
        [(2, 10, 200.0, 1.0, None), (3, 30, None, 2.0, None)],
        "hd_id long, systolic_drop int, mean_blood_flow double, weight_removed double, excess_before double")
    got = {r.job: tuple(r)[3:] for r in U.prediction_follow_up(replies, sessions(spark), report).collect()}
    assert got == {"telemetry": (1, 1, 10.0, 200.0, 1.0, None), "cohort": (3, 2, 30.0, None, 2.0, None)}


def test_risk_episodes_join_both_jobs(spark):
    replies = table(spark, "model_replies", [
        reply(1, "telemetry", "02 10:00", "c", 1, 0.6), reply(2, "cohort", "03 10:00", "p", 1, 0.875),
        reply(3, "cohort", "04 10:00", "p", None), reply(4, "cohort", "05 10:00", "p", 0),
        reply(5, "cohort", "06 10:00", "p", 0), reply(6, "telemetry", "07 10:00", "c", 1, None),
        reply(7, "telemetry", "07 10:00", "unknown", 1)])
    got = sorted(map(tuple, U.risk_episodes(replies, sessions(spark)).collect()), key=lambda r: r[2])
    assert got == [("p", "risk", 1, at("02 10:00"), at("03 10:00"), at("05 10:00"), 2, 0.875),
                   ("p", "risk", 6, at("07 10:00"), at("07 10:00"), None, 1, None)]


def test_unscored_patients_and_why(spark):
    broken = reply(2, "cohort", "02 10:00", "q", 1)
    broken["body"] = broken["body"].replace('"threshold": {"0": 0.5}', '"threshold": {}')
    replies = table(spark, "model_replies", [
        reply(1, "cohort", "02 10:00", "p", 1), broken,
        dict(reply_id=3, job="cohort", run_date=day("03"), received_at=at("03 10:00"), http_status=500, body="down")])
    due = spark.createDataFrame(
        [(day("02"), "cohort", k) for k in ("p", "q", "r", None)]
        + [(day("03"), "cohort", "p"), (day("03"), "telemetry", "c"), (day("04"), "cohort", "p")],
        "run_date date, job string, patient_key string")
    got = {tuple(r)[:3]: r.reason for r in U.unscored_patients(due, replies).collect()}
    assert got == {(day("02"), "cohort", "q"): "rejected", (day("02"), "cohort", "r"): "absent",
                   (day("03"), "cohort", "p"): "failed", (day("03"), "telemetry", "c"): "absent"}
