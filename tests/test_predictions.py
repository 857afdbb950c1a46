"""Reply flattening checked against a plain-Python reading of the same replies."""

import json
import struct
from collections import Counter, defaultdict

import duckdb
import pytest

from dialyflow.functions.calibration import check_rules
from dialyflow.operators import predictions as P
from dialyflow.plans import predictions as PR
from dialyflow.sources.tables import read_table


def _text(x):
    if x is None:
        return None
    f = struct.unpack("f", struct.pack("f", float(x)))[0]
    return str(int(f)) if f == int(f) else repr(f)


def brute_force(root):
    con = duckdb.connect()
    rows = con.sql(f"SELECT reply_id, job, run_date, received_at, http_status, body "
                   f"FROM '{root}/model_replies.parquet'").fetchall()
    flat, rejects, status = [], [], []
    for rid, job, day, rec, code, body in rows:
        if code != 200:
            rejects.append((rid, job, day, None, "status"))
            status.append((rid, day, job, "status", 0, 0))
            continue
        if body is not None and body.strip() in ("null", "[]"):
            status.append((rid, day, job, "empty", 0, 0))
            continue
        try:
            doc = json.loads(body)
            assert isinstance(doc, list)
            for el in doc:
                assert isinstance(el, dict)
                for ent in el.values():
                    p = ent["prediction"]
                    assert isinstance(p["model"], dict)
                    for m in ("predict", "probability", "threshold"):
                        for v in p[m].values():
                            assert v is None or isinstance(v, (int, float))
        except (ValueError, AssertionError, KeyError, TypeError, AttributeError):
            rejects.append((rid, job, day, None, "malformed"))
            status.append((rid, day, job, "malformed", 0, 0))
            continue
        keys = bad = 0
        for pos, el in enumerate(doc):
            for key, ent in el.items():
                keys += 1
                p = ent["prediction"]
                maps = [p[m] for m in ("predict", "probability", "threshold")]
                if any(i not in mp for i in p["model"] for mp in maps):
                    bad += 1
                    rejects.append((rid, job, day, key, "missing_index"))
                    continue
                for i, name in p["model"].items():
                    flat.append((rid, job, day, key, name, *[_text(mp[i]) for mp in maps],
                                 rec, pos))
        status.append((rid, day, job, "ok", keys, bad))
    return flat, rejects, status


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    root = request.getfixturevalue(request.param)
    return root, brute_force(root)


def test_flatten(spark, case):
    root, (flat, _, _) = case
    got = Counter(map(tuple, PR.flatten_predictions_job(spark, root).collect()))
    assert got == Counter(r[:8] for r in flat)
    assert len(flat) > 0


def test_rejects(spark, case):
    root, (_, rejects, _) = case
    got = Counter(map(tuple, PR.prediction_rejects_job(spark, root).collect()))
    assert got == Counter(rejects)


def test_status_summary(spark, case):
    root, (_, _, status) = case
    want = defaultdict(lambda: [0] * 7)
    for rid, day, job, outcome, keys, bad in status:
        w = want[(day, job)]
        w[0] += 1
        w[{"status": 1, "empty": 2, "malformed": 3, "ok": 4}[outcome]] += 1
        w[5] += keys
        w[6] += bad
    got = {(r.run_date, r.job): [r.n_replies, r.n_failed, r.n_empty, r.n_malformed, r.n_ok,
                                 r.n_keys, r.n_rejected_entries]
           for r in PR.reply_status_summary_job(spark, root).collect()}
    assert got == dict(want)


def test_daily_summary(spark, case):
    root, (flat, _, _) = case
    want = defaultdict(lambda: [0, 0, 0, set()])
    for rid, job, day, key, cat, res, *_ in flat:
        w = want[(day, job, cat)]
        w[0] += 1
        w[1] += res == "1"
        w[2] += res is None
        w[3].add(key)
    want = {k: [a, b, c, len(d)] for k, (a, b, c, d) in want.items()}
    got = {(r.run_date, r.job, r.category): [r.n_rows, r.n_positive, r.n_missing, r.n_keys]
           for r in PR.prediction_daily_summary_job(spark, root).collect()}
    assert got == want


def test_latest(spark, case):
    root, (flat, _, _) = case
    best = {}
    for rid, job, day, key, cat, res, prob, thr, rec, pos in flat:
        k = (job, key, cat)
        cand = ((rec, rid, pos), (job, key, cat, rid, rec, res, prob, thr))
        if k not in best or cand[0] > best[k][0]:
            best[k] = cand
    got = sorted(map(tuple, PR.latest_patient_predictions_job(spark, root).collect()), key=str)
    assert got == sorted((v[1] for v in best.values()), key=str)


def test_append_reads_back(spark, sf001):
    out = PR.append_predictions_job(spark, sf001)
    flat = PR.flatten_predictions(read_table(spark, sf001, "model_replies"))
    assert out.count() == flat.count()
    tele = out.where("patientuuid IS NOT NULL AND patientid IS NULL").count()
    cohort = out.where("patientid IS NOT NULL AND patientuuid IS NULL").count()
    assert tele + cohort == out.count()


def test_bodies_of_another_shape_are_malformed(spark):
    # Made-up reply bodies.
    def body(model='"a"', predict="1"):
        return (f'[{{"p": {{"prediction": {{"model": {{"0": {model}}}, "predict": {{"0": {predict}}}, '
                '"probability": {"0": 0.5}, "threshold": {"0": 0.5}}}}]')
    bodies = {
        "good": body(), "null score": body(predict="null"), "text after": body() + " more", "two lists": body() + body(),
        "two lists, comma": body() + "," + body(), "single quotes": body().replace('"', "'"),
        "quoted number": body(predict='"1"'), "number as name": body(model="7"), "list for map": body().replace('{"0": 1}', "[1]"),
        "cut short": body()[:-5],
    }
    replies = spark.createDataFrame([(k, 200, v) for k, v in bodies.items()], "name string, http_status int, body string")
    outcomes = {r["name"]: r["outcome"] for r in P.classify_replies(replies).collect()}
    assert outcomes == {k: "ok" if k in ("good", "null score") else "malformed" for k in bodies}


def test_divisors_that_vanish_in_single_precision_are_refused(spark):
    rules = spark.createDataFrame([("A", "tmp", "/0." + "0" * 50 + "1")], "vendor_prefix string, field string, factor string")
    assert check_rules(rules).first()["reason"] == "zero_divisor"
