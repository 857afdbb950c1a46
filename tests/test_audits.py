import pytest

from dialyflow.plans import analytics as N
from dialyflow.plans import audits as A
from tests.compare import assert_same_rows, duck

CASES = [
    (A.duplicate_day_rows_job, A.DUPLICATE_DAY_ROWS_SQL),
    (A.unmatched_readings_job, A.UNMATCHED_READINGS_SQL),
    (A.shared_cards_job, A.SHARED_CARDS_SQL),
    (A.orphan_manual_vitals_job, A.ORPHAN_MANUAL_VITALS_SQL),
    (A.reading_duplicates_job, A.READING_DUPLICATES_SQL),
    (A.late_readings_job, A.LATE_READINGS_SQL),
    (A.sodium_text_audit_job, A.SODIUM_TEXT_AUDIT_SQL),
    (A.lab_freshness_job, A.LAB_FRESHNESS_SQL),
    (N.interdialytic_weight_gain_job, N.INTERDIALYTIC_WEIGHT_GAIN_SQL),
    (N.patient_day_vitals_summary_job, N.PATIENT_DAY_VITALS_SUMMARY_SQL),
    (N.medication_flag_prevalence_job, N.MEDICATION_FLAG_PREVALENCE_SQL),
    (N.daily_treatment_census_job, N.DAILY_TREATMENT_CENSUS_SQL),
    (N.machine_daily_usage_job, N.MACHINE_DAILY_USAGE_SQL),
    (A.feature_coverage_job, A.FEATURE_COVERAGE_SQL),
    (A.telemetry_coverage_job, A.TELEMETRY_COVERAGE_SQL),
    (N.bp_source_mix_job, N.BP_SOURCE_MIX_SQL),
    (N.calibrated_uf_by_vendor_job, N.CALIBRATED_UF_BY_VENDOR_SQL),
    (N.session_duration_summary_job, N.SESSION_DURATION_SUMMARY_SQL),
    (N.uf_goal_attainment_job, N.UF_GOAL_ATTAINMENT_SQL),
    (N.reading_session_alignment_job, N.READING_SESSION_ALIGNMENT_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root), sql)
