"""Properties of jobs without a single fixed answer, and hand-computed edge cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from retentio.operators import ranking, sampling
from retentio.operators.cohort import eligible_rows
from retentio.operators.evaluation import brier_skill, roc_auc
from retentio.operators.registration import first_registration
from retentio.operators.scaling import scaled_test_scores
from retentio.operators.timeline import prior_term_gpa, retention_label
from retentio.plans.features import build_features, fall_spec, spring_spec
from retentio.sources.schemas import REGISTRATIONS, SOURCE_SCHEMAS, STUDENT_TERMS
from retentio.sources.warehouse import load_sources


def _terms(spark, rows):
    # Made-up student-term rows for the test: (id, term, order, enrolled, gpa).
    full = [(sid, term, order, enr, "Semester Credit", "no", gpa, "continuing", None, "DA", "Male", 20,
             "Black", "NST", "AA", "Full-Time", "no", "Plan-AA") for sid, term, order, enr, gpa in rows]
    return spark.createDataFrame(full, STUDENT_TERMS)


def test_label_ignores_return_after_gap(spark):
    st = _terms(spark, [("1", "2022FA", 202202, "yes", 3.0), ("1", "2023SP", 202203, "yes", 3.1),
                        ("1", "2024SP", 202303, "yes", 3.2)])
    got = {r.term_order: r.retained for r in retention_label(st).collect()}
    assert got == {202202: 1, 202203: 0, 202303: 0}


@pytest.mark.parametrize(("spec", "term", "order"), [(spring_spec(), "2024SP", 202303), (fall_spec(), "2024FA", 202402)])
def test_feature_table_keeps_its_lookups_off_the_driver(spark, capsys, tmp_path, spec, term, order):
    # Made-up rows for the test, in tables that Spark knows to be small and would therefore broadcast.
    day = dt.datetime(2024, 1, 10, 9)
    rows = {
        "tests": [("1", "ACT - Composite", "act", 21.0, 202202), ("1", "Waiver", "placement test waiver", None, 202202)],
        "registrations": [(1, "1", term, "A", "E", "cred", day)],
        "class_sections": [("A", term, "TR", "Title", dt.date(2024, 1, 16), "Online")],
        "financial_aid": [("1", "PELL", 2024, "yes", 1.0), ("1", "PELL", 2025, "yes", 1.0)],
        "service_indicators": [("1", term, "BRIDG", day, None)],
        "degrees": [("2", order, "AA", dt.date(2024, 5, 1))],
    }
    tables = {name: spark.createDataFrame(held, SOURCE_SCHEMAS[name]) for name, held in rows.items()}
    tables["student_terms"] = _terms(spark, [("1", term, order, "yes", 3.0)])
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    got = build_features(load_sources(spark, str(tmp_path)), spec)
    found = got.first()
    assert (found.act_composite, found.count_tests, found.test_waiver, found.first_reg, found.pell_eligible) == (21, 1, 1, -6, 1)
    got.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_first_registration_keeps_section_copies_off_the_driver(spark, capsys):
    # Made-up events for the test; the section of student 2 is missing.
    day = dt.datetime(2024, 1, 10, 9)
    events = spark.createDataFrame([(1, "1", "2024SP", "A", "E", "cred", day), (2, "2", "2024SP", "B", "E", "cred", day)],
                                   REGISTRATIONS)
    # A table that Spark knows to be small, and would therefore broadcast.
    sections = spark.sql("SELECT 'A' AS class_section, DATE'2024-01-16' AS start_date")
    got = first_registration(events, sections)
    got.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(row) for row in got.collect()} == {("1", "2024SP", -6), ("2", "2024SP", None)}


def test_cohort_keeps_awards_off_the_driver(spark, capsys):
    # Made-up student-terms for the test; student 2 got a degree in the term.
    rows = [(i, "2024SP", 202403, "yes", "semester credit", "no", "aa", "associate in arts-aa") for i in ("1", "2")]
    terms = spark.createDataFrame(rows, "student_id string, term string, term_order int, enrolled string, "
                                        "instructional_area string, early_college string, declared_degree string, "
                                        "academic_plan string")
    # A table that Spark knows to be small, and would therefore broadcast.
    degrees = spark.sql("SELECT * FROM VALUES ('2', 202403), ('3', 202402) AS awards(student_id, term_order)")
    got = eligible_rows(terms, degrees, ["2024SP"])
    got.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [row["student_id"] for row in got.collect()] == ["1"]


def test_prior_gpa_skips_unenrolled_terms(spark):
    st = _terms(spark, [("1", "2022FA", 202202, "yes", 3.0), ("1", "2023SP", 202203, "no", 2.0),
                        ("1", "2023FA", 202302, "yes", 3.5)])
    got = {r.term_order: r.gpa_at_start for r in prior_term_gpa(st).collect()}
    assert got == {202202: None, 202302: 3.0}


def test_percentile_average_rank(spark):
    df = spark.createDataFrame([("A", s) for s in [0.1, 0.2, 0.2, 0.4, 0.9]] + [("A", None)],
                               "g string, s double")
    got = sorted((r.s, r.p) for r in ranking.percentile_rank(df, "s", ["g"], "p").collect()
                 if r.s is not None)
    assert got == [(0.1, 0.2), (0.2, 0.5), (0.2, 0.5), (0.4, 0.8), (0.9, 1.0)]


def test_approx_percentile_error_bound(spark):
    rows = [("A", round((i * 7919 % 1000) / 1000, 2)) for i in range(5000)] + [("B", 0.5)]
    df = spark.createDataFrame(rows, "g string, s double")
    exact = ranking.percentile_rank(df, "s", ["g"], "p").select("g", "s", "p").distinct()
    approx = ranking.approx_percentile_rank(df, "s", ["g"], "q").select("g", "s", "q").distinct()
    worst = exact.join(approx, ["g", "s"]).agg(F.max(F.abs(F.col("p") - F.col("q")))).first()[0]
    assert worst <= 0.01


def test_auc_brier_skill(spark):
    df = spark.createDataFrame([("t", 1, 0.9), ("t", 0, 0.2), ("t", 1, 0.6), ("t", 0, 0.6)],
                               "start_term string, retained int, score_1 double")
    assert roc_auc(df, ["start_term"]).first().auc == 0.875
    b = brier_skill(df, ["start_term"], rate=0.61).first()
    assert abs(b.brier - 0.1425) < 1e-12 and abs(b.brier_reference - 0.2621) < 1e-12
    assert abs(b.brier_skill - (1 - 0.1425 / 0.2621)) < 1e-12


def test_scaler_population_std(spark):
    cols = "aleks double, sat_english double, sat_math double, act_composite double, cccrtw double"
    df = spark.createDataFrame([(1.0, None, None, None, None), (2.0, None, None, None, -1.0),
                                (3.0, None, None, None, None), (None, None, None, None, None)], cols)
    got = [(r.aleks_scaled, r.max_placement_score) for r in scaled_test_scores(df).collect()]
    assert [round(a, 4) if a is not None else None for a, _ in got] == [-1.2247, 0.0, 1.2247, None]
    assert got[3][1] is None


def test_sample_split_and_folds_are_exact_and_stable(spark):
    df = spark.range(1003).select(F.col("id").cast("string").alias("k"),
                                  (F.col("id") % 3 == 0).cast("int").alias("y"))
    one = sampling.sample_rows(df, 100, 7, ["k"])
    two = sampling.sample_rows(df.repartition(5), 100, 7, ["k"])
    assert one.count() == 100
    assert sorted(r.k for r in one.collect()) == sorted(r.k for r in two.collect())
    split = sampling.holdout_split(df, 0.7, 1, ["k"])
    assert split.filter("part = 'test'").count() == 301
    assert sampling.holdout_size(10, 0.7) == 3
    folds = sampling.assign_folds(df, 10, 1, ["k"], "y").groupBy("y", "fold").count().toPandas()
    spread = folds.groupby("y")["count"].agg(lambda s: s.max() - s.min())
    assert (spread <= 1).all()


def test_snapshot_round_trip_keeps_types(spark, data_dir):
    from retentio.plans.publishing import snapshot_round_trip
    from retentio.plans.features import spring_features

    location = f"{data_dir}/sf0.001"
    back = snapshot_round_trip(spark, location, snapshot_date=dt.date(2024, 1, 15))
    feats = spring_features(spark, location).filter(F.col("start_term") != "2024SP")
    assert back.drop("snapshot_date").exceptAll(feats).count() == 0
    assert back.count() == feats.count()
    assert dict(back.dtypes)["student_id"] == "string" and dict(back.dtypes)["retained"] == "int"
