"""Each query against an independently written DuckDB statement, on two data sets.

``odd`` holds nulls, repeated rows and repeated keys; ``sf0.01`` is a regular extract.
"""

from __future__ import annotations

import pytest

from retentio.oracle import duckdb_frame, frames_differ
from retentio.plans import evaluation as ev
from retentio.plans import features, followup, monitoring, reports, supports

CASES = [
    ("term_headcounts", reports.term_headcounts, reports.TERM_HEADCOUNTS_SQL, ["term", "home_college"]),
    ("retention_label", reports.retention_label, reports.RETENTION_LABEL_SQL, ["student_id", "term_order"]),
    ("prior_term_gpa", reports.prior_term_gpa, reports.PRIOR_TERM_GPA_SQL, ["student_id", "term_order"]),
    ("first_registration", reports.first_registration, reports.FIRST_REGISTRATION_SQL, ["student_id", "term"]),
    ("ever_early_college", reports.ever_early_college, reports.EVER_EARLY_COLLEGE_SQL, ["student_id"]),
    ("test_waiver_flag", reports.test_waiver_flag, reports.TEST_WAIVER_FLAG_SQL, ["student_id", "term_order"]),
    ("pell_eligibility", reports.pell_eligibility, reports.PELL_ELIGIBILITY_SQL, ["student_id", "term"]),
    ("best_scores_as_of", reports.best_scores_as_of, reports.BEST_SCORES_AS_OF_SQL, ["student_id", "term_order"]),
    ("source_key_violations", reports.source_key_violations, reports.SOURCE_KEY_VIOLATIONS_SQL,
     ["student_id", "term_order"]),
    ("eligible_cohort", reports.eligible_cohort, reports.ELIGIBLE_COHORT_SQL, ["student_id", "term_order"]),
    ("retention_rates", reports.retention_rates, reports.RETENTION_RATES_SQL, ["start_term", "home_college"]),
    ("load_sources", reports.load_report, reports.LOAD_SOURCES_SQL, ["table_name"]),
    ("build_features", features.feature_table, features.BUILD_FEATURES_SQL, ["student_id", "start_term"]),
    ("build_features_fall", features.fall_features, features.BUILD_FEATURES_FALL_SQL, ["student_id", "start_term"]),
    ("attach_actuals", ev.attach_actuals, ev.ATTACH_ACTUALS_SQL, ["student_id", "start_term"]),
    ("latest_scores", ev.latest_scores, ev.LATEST_SCORES_SQL, ["student_id"]),
    ("tier_scores", ev.tier_scores, ev.TIER_SCORES_SQL, ["student_id"]),
    ("tier_scores_fall_policy", ev.tier_scores_fall_policy, ev.TIER_SCORES_FALL_POLICY_SQL, ["student_id"]),
    ("tier_distribution", ev.tier_distribution, ev.TIER_DISTRIBUTION_SQL, ["start_term", "home_college", "tier"]),
    ("classification_metrics", ev.classification_metrics, ev.CLASSIFICATION_METRICS_SQL,
     ["start_term", "home_college"]),
    ("roc_auc", ev.roc_auc, ev.ROC_AUC_SQL, ["start_term"]),
    ("confusion_matrix", ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL, ["start_term", "actual"]),
    ("brier_skill", ev.brier_skill, ev.BRIER_SKILL_SQL, ["start_term"]),
    ("calibration_curve", ev.calibration_curve, ev.CALIBRATION_CURVE_SQL, ["start_term", "bin"]),
    ("reregistration_progress", followup.reregistration_progress, followup.REREGISTRATION_PROGRESS_SQL,
     ["home_college", "tier", "week"]),
    ("cohort_persistence", followup.cohort_persistence, followup.COHORT_PERSISTENCE_SQL,
     ["cohort_order", "terms_later"]),
    ("score_drift", monitoring.score_drift, monitoring.SCORE_DRIFT_SQL, ["start_term", "home_college"]),
    ("tier_stability", monitoring.tier_stability, monitoring.TIER_STABILITY_SQL, ["start_term"]),
    ("support_effect", supports.support_effect, supports.SUPPORT_EFFECT_SQL, ["start_term"]),
    ("threshold_curves", ev.threshold_curves, ev.THRESHOLD_CURVES_SQL, ["start_term", "threshold"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, location, name, job, sql, key):
    expected = duckdb_frame(location, sql)
    problems = frames_differ(job(spark, location), expected, key)
    assert not problems, f"{name}: {problems}"
