"""Feature drift against a brute-force count, on rows made up for the test."""

import datetime as dt
import random

from dialyflow.plans.drift import feature_drift


def share_up_to(values, x):
    return sum(v <= x for v in values) / len(values)


def test_drift_equals_brute_force(spark):
    rng = random.Random(5)
    monday = dt.date(2024, 1, 1)
    rows = [(monday + dt.timedelta(days=d), "p", rng.choice([None, rng.randint(0, 6) + d // 7]),
             rng.choice([0.1, 0.1000000001, -2.5, 3.0]) + d // 14, None if d < 7 else 1.0)
            for d in range(21) for _ in range(rng.randint(1, 6))]
    features = spark.createDataFrame(rows, "run_date date, patientid string, age int, height double, late double")
    got = {(r.feature, r.week_start): r for r in feature_drift(features).collect()}
    assert len(got) == 9
    for at, name in enumerate(("age", "height", "late"), start=2):
        first = [round(r[at], 6) for r in rows if r[0] < monday + dt.timedelta(days=7) and r[at] is not None]
        for week in range(3):
            start = monday + dt.timedelta(days=7 * week)
            all_values = [r[at] for r in rows if start <= r[0] < start + dt.timedelta(days=7)]
            values = [round(v, 6) for v in all_values if v is not None]
            row = got[name, start]
            assert row.n_rows == len(all_values)
            assert abs(row.missing_share - all_values.count(None) / len(all_values)) < 1e-12
            if values:
                assert abs(row["mean"] - sum(values) / len(values)) < 1e-6
            else:
                assert row["mean"] is None
            if values and first:
                want = max(abs(share_up_to(values, x) - share_up_to(first, x)) for x in values + first)
                assert abs(row.drift - want) < 1e-12
            else:
                assert row.drift is None
