import datetime as dt
import json
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dialyflow.operators import payloads
from dialyflow.operators.payloads import STATIC_SPEC
from dialyflow.plans import delivery as D
from dialyflow.plans import static as S
from dialyflow.sources.service import answered, post_bodies, with_request_ids
from tests.stand_in import LocalRiskModel
from tests.compare import assert_same_rows, duck

CASES = [
    (D.cohort_ids_job, D.COHORT_IDS_SQL),
    (D.static_payload_job, D.STATIC_PAYLOAD_SQL),
    (D.telemetry_payload_job, D.TELEMETRY_PAYLOAD_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("size", [1, 3, 500])
def test_cohort_batches_keep_every_id(spark, sf001, size):
    bodies = D.cohort_request_batches_job(spark, sf001, batch_size=size).collect()
    ids = Counter(r.patientid for r in D.cohort_ids_job(spark, sf001).collect())
    got = Counter()
    for b in bodies:
        items = json.loads(b.body)
        assert 1 <= len(items) <= size and len(items) == b.n_ids
        got.update(items)
    assert got == ids and len({b.batch_no for b in bodies}) == len(bodies)


@pytest.mark.parametrize("size", [1, 4, 500])
def test_telemetry_batches_keep_patients_whole(spark, sf001, size):
    bodies = D.telemetry_request_batches_job(spark, sf001, batch_size=size).collect()
    payload = D.telemetry_payload_job(spark, sf001).collect()
    seen = {}
    records = Counter()
    for b in bodies:
        items = json.loads(b.body)
        assert items and len(items) == b.n_rows
        keys = {i["patient_uuid"] for i in items}
        assert len(items) <= size or len(keys) == 1
        for k in keys:
            assert seen.setdefault(k, b.batch_no) == b.batch_no
        records.update(json.dumps(i, sort_keys=True) for i in items)
    assert sum(records.values()) == len(payload)
    assert len({b.batch_no for b in bodies}) == len(bodies)


def test_records_without_a_key_are_spread(spark):
    rows = [(None, f"{k}") for k in range(95)] + [("a", "1000")] * 30 + [("b", "2000")] * 4 + [(None, "7")] * 20
    df = spark.createDataFrame(rows, "k string, v string")
    bodies = [(b.n_rows, json.loads(b.body)) for b in payloads.pack_records(df, F.col("v"), "k", 10).collect()]
    assert Counter(v for _, items in bodies for v in items) == Counter(int(v) for _, v in rows)
    assert all(n == len(items) and (n <= 10 or set(items) == {1000}) for n, items in bodies)
    assert [sum(key in items for _, items in bodies) for key in (1000, 2000)] == [1, 1]


@pytest.mark.parametrize("rows_at_once", [1, 3, 100])
def test_bodies_are_the_same_however_rows_arrive(rows_at_once):
    keys = [None, None, "a", "a", "a", "b", "c", "c", "c", "c", "c", "d"]
    rows = pd.DataFrame({"__k": keys, "__v": [str(k) for k in range(12)], "pid": 3})
    batches = [rows[k:k + rows_at_once] for k in range(0, 12, rows_at_once)]

    def packed(whole_keys):
        return [(r.pid, r.chunk, r.n_rows, json.loads(r.body)) for part in payloads._bodies(iter(batches), 4, whole_keys)
                for r in part.itertuples()]

    assert packed(True) == [(3, 0, 2, [0, 1]), (3, 1, 4, [2, 3, 4, 5]), (3, 2, 5, [6, 7, 8, 9, 10]), (3, 3, 1, [11])]
    assert packed(False) == [(3, k, 4, list(range(4 * k, 4 * k + 4))) for k in range(3)]
    assert not [r for part in payloads._bodies(iter([]), 4, True) for r in part.itertuples()]


def test_local_model_reply_flattens(spark, sf001):
    out = D.score_cohort_job(spark, sf001, LocalRiskModel())
    ids = D.cohort_ids_job(spark, sf001).distinct().count()
    assert out.count() == ids * len(LocalRiskModel.MODELS)
    assert out.where("patientuuid IS NOT NULL").count() == 0


def test_score_telemetry_keys_by_chart(spark, sf001):
    out = D.score_telemetry_job(spark, sf001, LocalRiskModel())
    charts = D.telemetry_payload_job(spark, sf001).select("patient_uuid").distinct().count()
    assert out.count() == charts * len(LocalRiskModel.MODELS)
    assert out.where("patientid IS NOT NULL").count() == 0


def test_outcomes_report_failures(spark, sf001):
    def refusing(body, request_id):
        return 503, "busy"
    out = D.delivery_outcomes_job(spark, sf001, transport=refusing).collect()
    assert out and all(not r.ok and r.status == 503 and r.error == "busy" for r in out)


class Recording:
    """A transport that leaves one file per request id in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, body, request_id):
        with open(os.path.join(self.folder, request_id), "a") as f:
            f.write(body)
        return 200, "[]"


def test_empty_day_sends_nothing(spark, sf001, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    out = D.publish_static_features_job(spark, sf001, run_date="2023-06-01",
                                        transport=Recording(str(calls)))
    assert out.count() == 0 and not os.listdir(calls)


def test_recording_transport_sees_requests(spark, sf001, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    out = D.publish_static_features_job(spark, sf001, transport=Recording(str(calls)))
    assert len(os.listdir(calls)) == out.count() > 0


def test_empty_cohort_writes_nothing(spark, sf001, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    table = str(tmp_path / "predictions")
    out = D.score_cohort_job(spark, sf001, run_date="2023-06-02",
                             transport=Recording(str(calls)), table=table)
    assert out.count() == 0 and not os.listdir(calls)
    assert not os.path.exists(table) and not os.path.exists(table + "_rejects")


def test_static_payload_defaults(spark, sf001):
    rows = D.static_payload_job(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.X_ray_Image == "N/A" and r.Timestamp == "2024-01-15 00:00:00"
        assert r.patient_uuid is not None and r.Bed_Name is not None
        assert None not in (r.Gender, r.Age, r.BPS, r.BPD, r.HR, r.DeltaWeight, r.CA)


def test_telemetry_payload_fixed_fields(spark, sf001):
    rows = D.telemetry_payload_job(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.TargetArterialBloodFlow == 220.0
        assert r.ArterialPressure is None and r.BloodFlowRate is None
        assert r.HeparinAccumulatedVolume == 0.0 and r.HR == float(r.Pulse)


def test_publish_acknowledges_every_feature_row(spark, sf001):
    def acknowledging(body, request_id):
        items = json.loads(body)
        return 200, json.dumps({"received": len(items), "fields": sorted(items[0])})
    out = D.publish_static_features_job(spark, sf001, transport=acknowledging).collect()
    payload = D.static_payload_job(spark, sf001).count()
    assert out and sum(r.n_rows for r in out) == payload and all(r.ok for r in out)
    fields = sorted(f.name for f in STATIC_SPEC)
    for r in out:
        ack = json.loads(r.response)
        assert ack["received"] == r.n_rows and ack["fields"] == fields


def test_nothing_is_sent_without_a_transport(spark, sf001):
    for job in (D.score_cohort_job, D.score_telemetry_job, D.publish_static_features_job, D.delivery_outcomes_job):
        with pytest.raises(TypeError):
            job(spark, sf001)


def test_long_error_texts_stay_whole(spark):
    bodies = spark.createDataFrame([(1, 2, "[]")], "batch_no int, n_rows int, body string")
    row = post_bodies(bodies, lambda body, request_id: (500, "e" * 5000)).first()
    assert row.error == row.response == "e" * 5000


def test_runs_into_one_table_return_their_own_rows(spark, sf001, tmp_path):
    table = str(tmp_path / "predictions")
    runs = [D.score_cohort_job(spark, sf001, LocalRiskModel(), table=table) for _ in range(2)]
    assert runs[0].count() == runs[1].count() > 0
    assert spark.read.parquet(table).count() == 2 * runs[0].count()


def test_repeated_requests_carry_the_same_id(spark):
    bodies = spark.createDataFrame([(1, 1, "[1]"), (2, 1, "[1]")], "batch_no int, n_rows int, body string")

    def ids(run):
        return [r.response for r in post_bodies(bodies, lambda body, request_id: (200, request_id), run).collect()]
    first = ids("cohort/2024-01-15")
    assert first == ids("cohort/2024-01-15") and len({*first, *ids("cohort/2024-01-16")}) == 4


def test_features_are_written_by_day_and_returned(spark, sf001, tmp_path):
    out = str(tmp_path / "features")
    stored = D.stored_static_features_job(spark, sf001, out=out)
    D.stored_static_features_job(spark, sf001, "2024-01-16", out=out)
    want = S.static_features_job(spark, sf001)
    assert stored.dtypes == want.dtypes and sorted(map(str, stored.collect())) == sorted(map(str, want.collect()))
    assert sorted(f for f in os.listdir(out) if "=" in f) == ["run_date=2024-01-15", "run_date=2024-01-16"]
    assert D.stored_static_features_job(spark, sf001, "2023-06-01", out=out).count() == 0


def requests_of(spark, n):
    bodies = spark.createDataFrame([(k, 1, f"[{k}]") for k in range(n)], "batch_no int, n_rows int, body string")
    return with_request_ids(bodies)


def test_only_requests_without_an_answer_are_sent_again(spark, tmp_path):
    calls, ledger = tmp_path / "calls", str(tmp_path / "ledger")
    calls.mkdir()
    recording = Recording(str(calls))

    def failing(body, request_id):
        recording(body, request_id)
        return (500, "busy") if body in ("[3]", "[8]") else (200, body)
    first = answered(requests_of(spark, 20), failing, ledger).collect()
    assert sorted(r.batch_no for r in first if not r.ok) == [3, 8]
    again = answered(requests_of(spark, 20), recording, ledger).collect()
    assert all(r.ok for r in again) and sorted(r.batch_no for r in again) == list(range(20))
    sent = sorted(open(calls / name).read() for name in os.listdir(calls))
    assert sent == sorted(f"[{k}]" * (2 if k in (3, 8) else 1) for k in range(20))


def test_answers_survive_a_run_that_dies(spark, tmp_path):
    calls, ledger = tmp_path / "calls", str(tmp_path / "ledger")
    calls.mkdir()
    recording = Recording(str(calls))

    class Killed(BaseException):
        """Not an answer that could be recorded: it ends the task."""

    def dying(body, request_id):
        if len(os.listdir(calls)) >= 30:
            raise Killed
        return recording(body, request_id)
    with pytest.raises(Exception, match="Killed"):
        answered(requests_of(spark, 60), dying, ledger, at_once=10).collect()
    kept = spark.read.parquet(ledger).where("ok").count()
    assert 0 < kept <= 30
    before = set(os.listdir(calls))
    assert answered(requests_of(spark, 60), recording, ledger, at_once=10).where("ok").count() == 60
    repeated = [name for name in before if open(calls / name).read().count("[") > 1]
    assert len(os.listdir(calls)) == 60 and len(repeated) <= len(before) - kept


def test_a_dead_service_is_left_alone(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    recording = Recording(str(calls))

    def silent(body, request_id):
        recording(body, request_id)
        raise TimeoutError("no answer")
    got = answered(requests_of(spark, 200), silent, str(tmp_path / "ledger"), at_once=50, parallel=2).collect()
    assert len(got) == 200 and not any(r.ok for r in got) and all(r.error for r in got)
    assert 0 < len(os.listdir(calls)) <= 2 * 3


def test_a_resumed_run_stores_nothing_twice(spark, sf001, tmp_path):
    table = str(tmp_path / "predictions")
    first = D.score_cohort_job(spark, sf001, LocalRiskModel(), table=table, run="monday").count()

    def never(body, request_id):
        raise AssertionError("sent again")
    assert D.score_cohort_job(spark, sf001, never, table=table, run="monday").count() == first > 0
    assert spark.read.parquet(table).count() == first
    D.score_cohort_job(spark, sf001, LocalRiskModel(), table=table, run="tuesday")
    assert spark.read.parquet(table).count() == 2 * first


def test_long_bodies_are_held_a_few_at_a_time(spark):
    def held(body, request_id):
        """Answers with the most bodies that any frame in this process holds."""
        import gc
        return 200, str(max(len(o) for o in gc.get_objects() if isinstance(o, pd.DataFrame) and "body" in o))

    bodies = spark.range(0, 40, 1, 1).select(
        F.col("id").cast("int").alias("batch_no"), F.lit(1).alias("n_rows"), F.repeat(F.lit("x"), 1_000_000).alias("body"))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    got = D.send(bodies, held, "test").collect()
    assert len(got) == 40 and max(int(r.response) for r in got) <= 10
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
