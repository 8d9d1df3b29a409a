"""Declared schemas of the source relations and of the tables the jobs write.

Student ids are text so that leading zeros survive; timestamps are local wall
clock times without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STUDENT_TERMS = _schema(
    ("student_id", S), ("term", S), ("term_order", I), ("enrolled", S),
    ("instructional_area", S), ("early_college", S), ("gpa_cumulative", D),
    ("retention_status", S), ("starting_cohort_term", S), ("home_college", S),
    ("gender", S), ("age_at_census", I), ("ethnicity", S), ("star_eligibility", S),
    ("declared_degree", S), ("full_or_part_time", S), ("athletic_indicator", S),
    ("academic_plan", S),
)

DEGREES = _schema(("student_id", S), ("term_order", I), ("degree", S), ("awarded_on", DT))

REGISTRATIONS = _schema(
    ("event_id", L), ("colleague_id", S), ("term", S), ("class_section", S),
    ("status", S), ("academic_level", S), ("status_date", TS),
)

CLASS_SECTIONS = _schema(
    ("class_section", S), ("term", S), ("college", S), ("course_title", S),
    ("start_date", DT), ("meeting_mode", S),
)

TESTS = _schema(
    ("student_id", S), ("test", S), ("test_category", S), ("high_score", D),
    ("term_taken_order", I),
)

FINANCIAL_AID = _schema(
    ("student_id", S), ("federal_id", S), ("aid_year", I), ("pell_candidacy", S),
    ("offered_amount", D),
)

SERVICE_INDICATORS = _schema(
    ("student_id", S), ("term", S), ("reason", S), ("placed_at", TS), ("comment", S),
)

SCORE_HISTORY = _schema(
    ("student_id", S), ("start_term", S), ("home_college", S), ("gateway_bridge", I),
    ("score_1", D), ("predicted_label", I), ("model_version", S), ("scored_at", TS),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "student_terms": STUDENT_TERMS,
    "degrees": DEGREES,
    "registrations": REGISTRATIONS,
    "class_sections": CLASS_SECTIONS,
    "tests": TESTS,
    "financial_aid": FINANCIAL_AID,
    "service_indicators": SERVICE_INDICATORS,
    "score_history": SCORE_HISTORY,
}

# The feature table: key, label, 35 predictors (spring). The fall table drops gateway_bridge.
FEATURES = _schema(
    ("student_id", S), ("start_term", S), ("gpa_at_start", D), ("retained", I),
    ("new_student", I), ("ptest_exists", I), ("aleks", D), ("sat_english", D),
    ("sat_math", D), ("act_composite", D), ("cccrtw", D), ("count_tests", I),
    ("test_waiver", I), ("home_college", S), ("hc_da", I), ("hc_kk", I), ("hc_mx", I),
    ("hc_oh", I), ("hc_tr", I), ("hc_wr", I), ("hc_other", I), ("first_reg", I),
    ("gender_male", I), ("gender_unknown", I), ("age", I), ("eth_black", I),
    ("eth_asian", I), ("eth_white", I), ("eth_other", I), ("star_status", I),
    ("deg_cert", I), ("deg_terminal", I), ("ft", I), ("ever_early_college", I),
    ("athletic", I), ("pell_eligible", I), ("gateway_bridge", I),
)

FEATURE_COLUMNS = [f.name for f in FEATURES.fields]
FALL_FEATURE_COLUMNS = [c for c in FEATURE_COLUMNS if c != "gateway_bridge"]
FALL_FEATURES = T.StructType([f for f in FEATURES.fields if f.name != "gateway_bridge"])

TEST_COLUMNS = ["aleks", "sat_english", "sat_math", "act_composite", "cccrtw"]
SCALED_COLUMNS = [f"{c}_scaled" for c in TEST_COLUMNS] + ["max_placement_score"]

TRAINING_SNAPSHOT = T.StructType(
    FEATURES.fields + [T.StructField(c, D, True) for c in SCALED_COLUMNS]
    + [T.StructField("snapshot_date", DT, True)]
)

# What was scored in each run: the predictors as they stood, then the prediction made from them.
SCORED_SNAPSHOTS = T.StructType(FEATURES.fields + _schema(
    ("max_placement_score", D), ("label", I), ("score_0", D), ("score_1", D), ("model_version", S),
    ("snapshot_date", DT)).fields)

PUBLISHED = _schema(
    ("student_id", S), ("start_term", S), ("retention_score", D), ("tier", S), ("hc", S),
)

APPENDED = _schema(
    ("student_id", S), ("start_term", S), ("retention_score", D), ("hc_percentile", D),
    ("tier", S), ("hc", S), ("published_on", DT),
)

FEATURE_SNAPSHOT = T.StructType(FEATURES.fields + [T.StructField("snapshot_date", DT, True)])


def with_snapshot_date(schema: T.StructType) -> T.StructType:
    """A copy of ``schema`` with a trailing ``snapshot_date`` column."""
    return T.StructType(schema.fields + [T.StructField("snapshot_date", DT, True)])
