import pytest

from dialyflow.plans import static as S
from tests.compare import assert_same_rows, duck
from tests.test_follow_up import at, day, table

CASES = [
    (S.active_sessions_job, S.ACTIVE_SESSIONS_SQL),
    (S.latest_session_job, S.LATEST_SESSION_SQL),
    (S.net_weights_job, S.NET_WEIGHTS_SQL),
    (S.latest_labs_job, S.LATEST_LABS_SQL),
    (S.latest_labs_as_of_job, S.LATEST_LABS_AS_OF_SQL),
    (S.classified_drug_orders_job, S.CLASSIFIED_DRUG_ORDERS_SQL),
    (S.medication_flags_job, S.MEDICATION_FLAGS_SQL),
    (S.demographics_job, S.DEMOGRAPHICS_SQL),
    (S.static_features_job, S.STATIC_FEATURES_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backfill_matches_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(S.static_features_backfill_job(spark, root), duck(root),
                     S.STATIC_FEATURES_BACKFILL_SQL)


def test_latest_labs_by_hand(spark):
    """Rows made up for the test: ties go to the greater id, undated rows are the newest."""
    labs = table(spark, "labs", [
        dict(lab_id=1, patientid="p", date=at("02 09:00"), nexam18=10, nexam40=1),
        dict(lab_id=2, patientid="p", date=at("03 00:00"), nexam18=11),
        dict(lab_id=3, patientid="p", date=at("03 00:00"), nexam18=12),
        dict(lab_id=4, patientid="p", nexam46=4), dict(lab_id=5, patientid="p", nexam46=5),
        dict(lab_id=6, patientid="p", date=at("04 09:00"), nexam46=6),
        dict(lab_id=7, patientid="q", date=at("04 09:00"))])
    latest = {r.patientid: r for r in S.latest_labs(labs).collect()}
    assert [latest["p"][c] for c in ("hgb", "creat", "k_concentration", "ca")] == [12, 1, 5, None]
    assert latest["q"].hgb is None
    days = spark.createDataFrame([("p", day("01")), ("p", day("02")), ("p", day("03")), ("r", day("03"))],
                                 "patientid string, run_date date")
    got = {(r.patientid, r.run_date.day): (r.hgb, r.creat, r.k_concentration)
           for r in S.latest_labs_per_day(labs, days).collect()}
    # The labs of midnight belong to the day that begins with it.
    assert got == {("p", 1): (None, None, 5), ("p", 2): (10, 1, 5), ("p", 3): (12, 1, 5), ("r", 3): (None,) * 3}


def test_medication_flags_by_hand(spark):
    orders = table(spark, "drug_orders", [
        dict(patientid="p", feecode="a", onflag="1"), dict(patientid="p", feecode="b", onflag="0"),
        dict(patientid="q", feecode="b", onflag="1"), dict(patientid="q", feecode="x", onflag="1"),
        dict(patientid="r", feecode="c", onflag="1"), dict(patientid="s", feecode=None, onflag="1")])
    codes = table(spark, "drug_codes", [
        dict(feecode="a", atc_code="C09CA"), dict(feecode="b", atc_code="A10AB"), dict(feecode="c", atc_code="N02BE")])
    got = {r.patientid: [c for c in S.FLAG_COLUMNS if r[c]] for r in S.medication_flags(orders, codes).collect()}
    assert got == {"p": ["has_c09ca"], "q": ["has_a10ab"]}
