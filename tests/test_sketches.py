"""Approximate dashboard figures checked against exact counts within their bounds."""

import math
from collections import Counter, defaultdict

import duckdb

from dialyflow.plans import analytics as N


def _exact(root, sql):
    return duckdb.connect().sql(sql.format(root=root)).fetchall()


def test_daily_patients_within_bounds(spark, sf001):
    exact = dict((d, (p, r)) for d, p, r in _exact(sf001, """
        WITH r AS (SELECT DISTINCT reading_id, nfcno, CAST(hddate AS DATE) AS day
                   FROM '{root}/readings.parquet' WHERE startflag = '1')
        SELECT day, count(DISTINCT c.patientid), count(DISTINCT reading_id)
        FROM r JOIN '{root}/cards.parquet' c USING (nfcno) GROUP BY day"""))
    got = {r.day: (r.n_patients_est, r.n_readings)
           for r in N.approx_daily_patients_job(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for day, (p, n) in exact.items():
        est, m = got[day]
        assert m == n
        assert est == p if p < 100 else abs(est - p) <= 0.05 * p


def test_percentiles_are_values_near_their_rank(spark, sf001):
    vals = defaultdict(lambda: ([], []))
    rows = _exact(sf001, """SELECT DISTINCT reading_id, CAST(hddate AS DATE) AS day, systolic,
                            CAST(vp AS DOUBLE) FROM '{root}/readings.parquet'
                            WHERE startflag = '1'""")
    for _, day, s, vp in rows:
        if s is not None:
            vals[day][0].append(s)
        if vp is not None:
            vals[day][1].append(vp)
    for r in N.approx_vital_percentiles_job(spark, sf001).collect():
        sys_vals, vp_vals = (sorted(v) for v in vals[r.day])
        assert r.n_systolic == len(sys_vals) and r.n_vp == len(vp_vals)
        for data, got in ((sys_vals, [r.systolic_p50, r.systolic_p90]),
                          (vp_vals, [r.vp_p50, r.vp_p90])):
            for q, est in zip((0.5, 0.9), got):
                n = len(data)
                want_rank = math.ceil(q * n)
                ranks = [i + 1 for i, v in enumerate(data) if v == float(est)]
                assert ranks and min(abs(k - want_rank) for k in ranks) <= max(1, 0.01 * n)


def test_top_cards_within_bounds(spark, sf001):
    rows = _exact(sf001, """SELECT DISTINCT reading_id, CAST(hddate AS DATE), nfcno
                            FROM '{root}/readings.parquet' WHERE nfcno IS NOT NULL""")
    per_day = defaultdict(Counter)
    for _, day, card in rows:
        per_day[day][card] += 1
    got = defaultdict(list)
    for r in N.approx_top_cards_job(spark, sf001).collect():
        got[r.day].append(r)
    for day, counts in per_day.items():
        n = sum(counts.values())
        listed = sorted(got[day], key=lambda r: r.rank)
        assert all(r.n_day == n for r in listed)
        assert [r.rank for r in listed] == list(range(1, len(listed) + 1))
        assert all(a.est_count >= b.est_count for a, b in zip(listed, listed[1:]))
        names = {r.nfcno for r in listed}
        heavy = {c for c, k in counts.items() if k > 0.01 * n}
        assert heavy <= names or len(listed) == 10
        for r in listed:
            assert abs(r.est_count - counts[r.nfcno]) <= 0.005 * n
