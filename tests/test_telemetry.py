import pytest

from dialyflow.plans import telemetry as T
from tests.compare import assert_same_rows, duck

CASES = [
    (T.card_readings_job, T.CARD_READINGS_SQL),
    (T.last_n_readings_job, T.LAST_N_READINGS_SQL),
    (T.latest_manual_vitals_job, T.LATEST_MANUAL_VITALS_SQL),
    (T.vitals_fallback_job, T.VITALS_FALLBACK_SQL),
    (T.target_sodium_job, T.TARGET_SODIUM_SQL),
    (T.calibration_rule_check_job, T.CALIBRATION_RULE_CHECK_SQL),
    (T.unit_calibration_job, T.UNIT_CALIBRATION_SQL),
    (T.telemetry_snapshot_job, T.TELEMETRY_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_backfill_day_equals_snapshot_of_timely_readings(spark, sf001):
    """A backfill day is the day's snapshot over readings received by day end."""
    from pyspark.sql import functions as F
    from dialyflow.sources.tables import Tables
    t = Tables(spark, sf001)
    back = T.telemetry_backfill_job(spark, sf001).where(F.col("run_date") == "2024-01-15")
    timely = t.readings.where(F.col("received_at") < F.lit("2024-01-16").cast("timestamp_ntz"))
    snap = T.telemetry_snapshot(t.sessions, t.plans, timely, t.cards, t.manual_vitals,
                                t.calibration_rules, "2024-01-15")
    a = sorted(map(tuple, back.drop("run_date").collect()), key=str)
    b = sorted(map(tuple, snap.collect()), key=str)
    assert a == b and len(a) > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backfill_matches_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(T.telemetry_backfill_job(spark, root), duck(root), T.TELEMETRY_BACKFILL_SQL)


def test_bounded_backfill_is_a_slice(spark, sf001):
    import datetime as dt
    from pyspark.sql import functions as F
    from dialyflow.sources.tables import Tables
    t = Tables(spark, sf001)
    part = T.telemetry_backfill(t.sessions, t.plans, t.readings, t.cards, t.manual_vitals,
                                t.calibration_rules, days=(dt.date(2024, 1, 10),
                                                           dt.date(2024, 1, 12)))
    full = T.telemetry_backfill_job(spark, sf001).where(
        F.col("run_date").between("2024-01-10", "2024-01-12"))
    assert sorted(map(tuple, part.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)


def test_day_partitioned_readings_are_pruned(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from dialyflow.sources.tables import read_table
    root = str(tmp_path)
    (read_table(spark, sf001, "readings").withColumn("day", F.to_date("hddate"))
     .write.partitionBy("day").parquet(f"{root}/readings.parquet"))
    read_table(spark, sf001, "cards").write.parquet(f"{root}/cards.parquet")
    got = T.last_n_readings_job(spark, root)
    import contextlib
    import io
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        got.explain("formatted")
    assert "PartitionFilters: [isnotnull(day" in text.getvalue()
    want = T.last_n_readings_job(spark, sf001)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
