"""Unit corrections that vendors seem to need, against pandas and on made-up readings."""

import math
import re
from functools import reduce

import pytest

from dialyflow.functions.calibration import valid_rules
from dialyflow.plans import audits as A
from dialyflow.plans import telemetry as T
from dialyflow.sources.tables import Tables


def expected(readings, rules):
    readings = readings[readings.startflag == "1"].drop_duplicates("reading_id")
    vendor = readings.machineid.map(lambda m: (re.match("[^A-Z]*[A-Z]+", (m or "").upper()) or [None])[0])
    out = {}
    for field, source in T.READING_FIELDS.items():
        values = readings[source].astype(float)
        medians = values[values > 0].groupby(vendor).median()
        usual = medians.median()
        for name, median in medians.items():
            needed = min((10.0 ** k for k in range(-9, 10)), key=lambda f: abs(math.log(median * f / usual)))
            applied = reduce(lambda a, r: a * float(r.factor) if r.operator == "*" else a / float(r.factor),
                             (r for r in rules if r.field == field and name.startswith(r.vendor_prefix.upper())), 1.0)
            if not math.isclose(needed, applied, rel_tol=1e-6):
                out[name, field] = median, usual, needed, applied
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_factors_equal_pandas(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    got = {(r.vendor, r.field): tuple(r)[2:] for r in A.unit_factor_check(t.readings, t.calibration_rules).collect()}
    want = expected(t.readings.toPandas(), valid_rules(t.calibration_rules))
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)


def test_only_inconsistent_vendors_are_reported(spark):
    # Made-up readings: LITRE reports ufgoal in litres and has a rule for ufrate only;
    # WRONG has a rule it doesn't need; one vendor has most rows, some of them absurd.
    values = {"BIG-1": (2500, 500), "BIG-2": (2400, 510), "litre x": (2.6, 0.49), " WRONG/7": (2450, 505), "Fine": (2550, 495)}
    rows, n = [], 0
    for machine, (goal, rate) in values.items():
        for k in range(60 if machine.startswith("BIG") else 5):
            n += 1
            rows.append((n, machine, "1", goal, 99999.0 if machine == "BIG-1" and k < 20 else rate))
    rows += [(n + 1, None, "1", 1.0, 1.0), (n + 2, "123", "1", 1.0, 1.0), (n + 3, "Fine", "0", 0.001, 0.001), rows[0]]
    frame = spark.createDataFrame([tuple(map(lambda v: float(v) if isinstance(v, (int, float)) and v is not r[0] else v, r))
                                   for r in rows], "reading_id long, machineid string, startflag string, ufgoal double, ufrate double")
    for source in set(T.READING_FIELDS.values()) - {"ufgoal", "ufrate"}:
        frame = frame.selectExpr("*", f"CAST(NULL AS DOUBLE) AS {source}")
    rules = spark.createDataFrame([("Litre", "uf_rate", "*1000"), (" wrong", "target_uf", "/1000"), ("BIG", "tmp", "*10")],
                                  "vendor_prefix string, field string, factor string")
    got = {(r.vendor, r.field): (r.needed_factor, r.applied_factor) for r in A.unit_factor_check(frame, rules).collect()}
    assert got == {("LITRE", "target_uf"): (1000.0, 1.0), (" WRONG", "target_uf"): (1.0, 0.001)}
    assert A.unit_factor_check(frame.limit(0), rules).count() == 0
