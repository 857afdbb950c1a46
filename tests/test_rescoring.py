"""Requests that repeat past days, on items made up for the test."""

import json
from collections import Counter, defaultdict

from dialyflow.plans import rescoring as R
from dialyflow.sources.service import post_requests
from tests.test_follow_up import at, day, table


def items(changed=None):
    rows = [(day(d), "telemetry", unit, json.dumps({"patient_uuid": unit, "n": n}))
            for d in ("02", "03") for unit, size in [("a", 1), ("b", 2), ("c", 7), ("d", 3), (None, 2)] for n in range(size)]
    rows += [(day(d), "cohort", "7", '"7"') for d in ("02", "03") for _ in range(12)]
    return rows + ([(day("03"), "cohort", changed, f'"{changed}"')] if changed else [])


def packed(spark, rows, partitions):
    df = spark.createDataFrame(rows, "run_date date, job string, unit string, item string")
    return [tuple(r) for r in R.requests(df.repartition(partitions), 5).collect()]


def test_requests_follow_from_their_own_day(spark):
    got = packed(spark, items(), 1)
    assert sorted(got) == sorted(packed(spark, items()[::-1], 7))
    assert len({r[0] for r in got}) == len(got)
    assert Counter((r[1], r[2], json.dumps(i)) for r in got for i in json.loads(r[4])) == Counter(
        (d, job, item) for d, job, _, item in items())
    homes = defaultdict(set)
    for request_id, date, job, n, body in got:
        held = json.loads(body)
        assert n == len(held) > 0
        if job == "telemetry":
            units = {i["patient_uuid"] for i in held}
            assert n <= 5 or len(units) == 1
            for unit in units:
                homes[date, unit].add(request_id)
        else:
            assert n <= 5
    assert all(len(ids) == 1 for ids in homes.values())
    after = set(packed(spark, items("8"), 3))
    assert {r for r in got if (r[1], r[2]) != (day("03"), "cohort")} <= after


def test_cohort_items_are_due_the_next_day(spark):
    sessions = table(spark, "sessions", [
        dict(id=1, patientid="p", hddate=at("02 18:00"), rcdstatus="3"),
        dict(id=2, patientid='"q', hddate=at("02 23:59"), rcdstatus="2"),
        dict(id=3, hddate=at("03 00:00"), rcdstatus="4"), dict(id=4, patientid="p", hddate=at("03 10:00"), rcdstatus="9")])
    got = {(r.run_date, json.loads(r.item)) for r in R.cohort_items(sessions).collect()}
    assert got == {(day("03"), "p"), (day("03"), '"q'), (day("04"), None)}


def test_requests_are_sent_with_their_ids(spark):
    sent = spark.createDataFrame([("x", 1, "[1]"), ("y", 1, "[1]")], "request_id string, n_items int, body string")
    got = {r.request_id: r.response for r in post_requests(sent, lambda body, request_id: (200, request_id)).collect()}
    assert got == {"x": "x", "y": "y"}
