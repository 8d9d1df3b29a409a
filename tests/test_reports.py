"""Reports and evaluations against pandas, from the tables that they are made of."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from retentio.plans import evaluation, publishing, reports
from retentio.session import work_dir
from retentio.sources import query


@pytest.fixture(scope="module")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def terms(odd) -> pd.DataFrame:
    """Student-term rows in the form in which the warehouse compares them."""
    rows = pd.read_parquet(f"{odd}/student_terms.parquet")
    for name in rows.select_dtypes(["object", "string"]).columns.drop("student_id"):
        rows[name] = rows[name].str.rstrip(" ").str.lower()
    for name in ("term", "starting_cohort_term"):
        rows[name] = rows[name].str.replace(" ", "")
    return rows.drop_duplicates()


@pytest.fixture(scope="module")
def actuals(spark, odd) -> pd.DataFrame:
    return evaluation.attach_actuals(spark, odd).toPandas()


def agree(got: pd.DataFrame, want: pd.DataFrame, key: list[str]) -> None:
    got, want = (df.fillna({name: "none" for name in key}).set_index(key).sort_index() for df in (got, want))
    pd.testing.assert_frame_equal(got, want[got.columns], check_dtype=False, check_index_type=False, check_names=False)


def test_approximate_headcounts_are_near_the_exact_ones(spark, odd):
    exact, near = (job(spark, odd).toPandas().fillna("none").set_index(["term", "home_college"]).iloc[:, 0]
                   for job in (reports.term_headcounts, reports.approx_term_headcounts))
    assert set(exact.index) == set(near.index)
    assert ((near[exact.index] - exact).abs() <= np.where(exact < 40, 2, 0.05 * exact)).all()


def test_retention_by_week_of_first_registration(spark, odd):
    cohort = reports.eligible_cohort(spark, odd, terms=("2023SP", "2022FA")).toPandas()
    labels = reports.retention_label(spark, odd).toPandas()
    first = reports.first_registration(spark, odd).toPandas().rename(columns={"term": "start_term"})
    rows = cohort.merge(labels, on=["student_id", "term_order"]).merge(first, how="left")
    rows["reg_week"] = np.floor(rows.first_reg / 7)
    want = rows.groupby(["start_term", "reg_week"], dropna=False).retained.agg(["size", "sum", "mean"]).reset_index()
    got = reports.retention_by_registration_timing(spark, odd).toPandas()
    got = got[got.start_term.isin(["2023SP", "2022FA"])]
    want = want.set_axis(["start_term", "reg_week", "n", "retained", "rate"], axis=1)
    assert want.reg_week.isna().any() and (want.reg_week < 0).any()
    agree(got.astype({"reg_week": float}), want, ["start_term", "reg_week"])


def test_gateway_and_bridge_students(spark, odd, terms):
    flags = pd.read_parquet(f"{odd}/service_indicators.parquet")
    flags = flags[flags.term.str.strip().str.upper() == "2024SP"]
    reason = flags.reason.str.strip().str.lower()
    bridge, gateway = set(flags.student_id[reason == "bridg"]), set(flags.student_id[reason.isin(["gw1", "gwy"])])
    new = terms.retention_status.isin(["new", "transfer in"]) | (terms.starting_cohort_term == terms.term)
    member = terms.student_id.isin(bridge) | (terms.student_id.isin(gateway) & new)
    rows = terms.assign(new_student=new.astype(int), gateway_bridge=(member & (terms.home_college == "tr")).astype(int))
    want = rows.groupby(["student_id", "term_order"])[["new_student", "gateway_bridge"]].max().reset_index()
    assert want.gateway_bridge.sum() > 0
    agree(reports.gateway_bridge_flag(spark, odd).toPandas(), want, ["student_id", "term_order"])


def test_attribute_flags(spark, odd, terms):
    rows = terms[~terms.duplicated(["student_id", "term_order"], keep=False)]
    college, ethnicity, degree = rows.home_college, rows.ethnicity, rows.declared_degree
    colleges = ["da", "kk", "mx", "oh", "tr", "wr"]
    want = rows[["student_id", "term_order"]].assign(
        home_college=college.str.upper(),
        new_student=rows.retention_status.isin(["new", "transfer in"]) | (rows.starting_cohort_term == rows.term),
        **{f"hc_{name}": college == name for name in colleges},
        hc_other=college.notna() & ~college.isin([*colleges, "hw"]),
        gender_male=rows.gender == "male", gender_unknown=rows.gender == "(blank)", age=rows.age_at_census.fillna(0),
        **{f"eth_{name}": ethnicity == name for name in ("black", "asian", "white")},
        eth_other=ethnicity.notna() & ~ethnicity.isin(["black", "hispanic", "white", "asian"]),
        star_status=rows.star_eligibility == "str", deg_cert=degree.isin(["ac", "bc"]),
        deg_terminal=degree.isin(["aas", "ags"]), ft=rows.full_or_part_time == "full-time",
        athletic=rows.athletic_indicator != "no")
    numbers = want.columns.drop(["student_id", "home_college"])
    want[numbers] = want[numbers].astype(int)
    got = reports.student_attribute_flags(spark, odd).toPandas()
    agree(got.fillna({"home_college": "none"}), want.fillna({"home_college": "none"}), ["student_id", "term_order"])


def test_tier_outcomes(spark, odd, actuals):
    parts = [evaluation.tier_scores(spark, odd, term).toPandas() for term in actuals.start_term.unique()]
    rows = actuals.merge(pd.concat(parts)[["student_id", "start_term", "tier"]])
    assert len(rows) == len(actuals)
    key = ["start_term", "home_college", "tier"]
    want = rows.groupby(key, dropna=False).agg(
        n=("retained", "size"), retained=("retained", "sum"), rate=("retained", "mean"), mean_score=("score_1", "mean"))
    agree(evaluation.tier_outcomes(spark, odd).toPandas(), want.reset_index(), key)


def test_calibration_within_the_observed_range(spark, odd, actuals):
    got = evaluation.calibration_curve_data_bounds(spark, odd).toPandas().set_index(["start_term", "bin"])
    assert len(got) == 9 * actuals.start_term.nunique()
    for term, rows in actuals.groupby("start_term"):
        edges = np.linspace(rows.score_1.min(), rows.score_1.max(), 10)
        for number, (low, high) in enumerate(zip(edges, edges[1:])):
            part, row = rows[(rows.score_1 > low) & (rows.score_1 <= high)], got.loc[term, number]
            assert (row.bin_lo, row.bin_hi, row.n) == (pytest.approx(low), pytest.approx(high), len(part))
            assert [row.mean_score, row.mean_outcome] == pytest.approx(
                [part.score_1.mean(), part.retained.mean()], nan_ok=True)


def test_backtest_and_subgroups(spark, odd, terms, actuals):
    got = evaluation.backtest(spark, odd).toPandas().set_index("start_term")
    areas = evaluation.roc_auc(spark, odd).toPandas().set_index("start_term").auc
    assert set(got.index) == set(actuals.start_term)
    for term, rows in actuals.groupby("start_term"):
        y, label = rows.retained, rows.predicted_label
        brier, reference = ((rows.score_1 - y) ** 2).mean(), ((0.61 - y) ** 2).mean()
        assert got.loc[term].tolist() == pytest.approx([
            len(rows), y.mean(), (y == label).mean(), y[label == 1].mean(), label[y == 1].mean(), areas[term],
            brier, reference, 1 - brier / reference])

    season = actuals.start_term.str[4:]
    year = actuals.start_term.str[:4].astype(int) - (season == "SP")
    people = terms.groupby(["student_id", "term_order"])[["gender", "ethnicity"]].agg(
        lambda values: min(values.dropna(), default=None)).reset_index()
    rows = actuals.assign(term_order=year * 100 + season.map({"FA": 2, "SP": 3})).merge(people, how="left")
    rows["accuracy"] = (rows.predicted_label == rows.retained).astype(float)
    rows["brier"] = (rows.score_1 - rows.retained) ** 2
    long = rows.melt(["start_term", "retained", "score_1", "accuracy", "brier"], ["gender", "ethnicity"], "attribute")
    key = ["start_term", "attribute", "value"]
    want = long.groupby(key, dropna=False).agg(
        n=("retained", "size"), actual_rate=("retained", "mean"), mean_score=("score_1", "mean"),
        accuracy=("accuracy", "mean"), brier=("brier", "mean")).reset_index()
    agree(evaluation.subgroup_metrics(spark, odd).toPandas(), want, key)


def test_appended_runs_publish_each_student_by_the_first_run(spark, odd):
    target = work_dir(spark, "append-test")
    got = publishing.append_runs(spark, odd, target).toPandas()
    rows = pd.read_parquet(f"{odd}/score_history.parquet").assign(day=lambda df: df.scored_at.dt.date)
    rows = rows.sort_values(["day", "score_1"], ascending=[True, False]).drop_duplicates(["student_id", "start_term"])
    run = rows.groupby(["start_term", "day", "home_college"]).score_1
    rows = rows.assign(retention_score=rows.score_1 * 100, hc=rows.home_college, published_on=rows.day,
                       hc_percentile=run.rank() / run.transform("size"))
    agree(got.drop(columns="tier"), rows, ["student_id", "start_term"])
    assert publishing.append_runs(spark, odd, target).count() == len(got)


def test_snapshots_of_terms_published_on_one_day_stay_apart(spark, odd):
    target = work_dir(spark, "publish-test")
    counts = {term: publishing.publish_term(spark, odd, term, target, run_date="2024-05-01").count()
              for term in ("2024SP", "2023SP")}
    assert counts == {term: spark.read.parquet(f"{target}_snapshots/{term}").count() for term in counts}


def test_user_sql_sees_the_sources_and_term_parameters(spark, odd, terms):
    sql = "SELECT count(DISTINCT student_id) AS n FROM student_terms WHERE upper(rtrim(term)) = :term1"
    got = query.run_query(spark, odd, sql, {"term1": "2022FA"}).first().n
    assert got == terms.student_id[terms.term == "2022fa"].nunique() > 0
