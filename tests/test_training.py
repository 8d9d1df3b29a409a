"""Preparation, validation and search of the risk models: what must hold whatever the data."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from retentio.operators import modeling as md
from retentio.plans import training
from retentio.sources.schemas import TEST_COLUMNS


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return training.training_rows(spark, f"{data_dir}/sf0.001").checkpoint()


@pytest.fixture(scope="module")
def frame(rows) -> pd.DataFrame:
    return rows.toPandas().sort_values(md.KEY, ignore_index=True)


@pytest.fixture
def run(monkeypatch, spark, rows):
    """Run a training job on the snapshot rows, which are built only once."""
    monkeypatch.setattr(training, "training_rows", lambda *_: rows)
    monkeypatch.setattr(training, "_TRAINED", {})
    return lambda job, **options: job(spark, "", **options).toPandas()


def in_order(got: pd.DataFrame) -> pd.DataFrame:
    return got.sort_values(md.KEY, ignore_index=True)


def test_roles_of_the_snapshot_columns(run, frame):
    got = run(training.feature_roles)
    assert got.column_name.tolist() == frame.columns.tolist() and len(got) == 43
    assert got.distinct_values.tolist() == frame.nunique().tolist()
    roles = got.groupby("role").column_name.apply(set)
    assert roles["target"] == {"retained"}
    assert roles["numeric"] == {"count_tests", "gpa_at_start", "age", "first_reg", "max_placement_score"}
    assert roles["ignored"] == {"student_id", "start_term", "gateway_bridge", "home_college", *TEST_COLUMNS,
                                *(f"{name}_scaled" for name in TEST_COLUMNS)}
    assert len(roles["categorical"]) == 23


def test_gaps_are_filled_then_scaled_then_encoded(run, frame):
    filled = in_order(run(training.impute_features))
    assert filled[md.KEY].equals(frame[md.KEY])
    for name in filled.columns.drop([*md.KEY, "retained"]):
        known = frame[name].astype(float)
        typical = known.mean() if name in md.NUMERIC else known.mode().min()
        assert filled[name].tolist() == pytest.approx(known.fillna(typical).tolist()), name
    numbers = filled[md.NUMERIC]
    want = (numbers - numbers.mean()) / numbers.std(ddof=0).replace(0, 1)
    scaled = in_order(run(training.normalize_features))
    np.testing.assert_allclose(scaled[md.NUMERIC], want, atol=1e-9)
    flags = [name for name in filled.columns if name not in (*md.KEY, "retained", *md.NUMERIC)]
    encoded = in_order(run(training.encode_features))
    np.testing.assert_allclose(np.stack(encoded.features), np.hstack([want, filled[flags]]), atol=1e-9)


def test_a_missing_flag_takes_the_commonest_value_and_the_smallest_of_equals(spark):
    # Made-up flags: two ones and two zeros in the first, more ones in the second.
    table = spark.createDataFrame([(1, 1, 2.0), (1, 1, None), (0, 1, 4.0), (0, 0, None), (None, None, None)],
                                  "a int, b int, x double")
    assert md.fit_imputation(table, md.Roles(("x",), ("a", "b"))) == {"a": 0, "b": 1, "x": 3.0}


def test_folds_are_scored_by_models_that_never_saw_them(run, frame):
    got = run(training.cross_validate, model="majority_class", k=3).set_index("fold")
    folds = run(training.assign_folds, k=3)
    assert set(got.index) == {"0", "1", "2", "mean", "std"}
    for fold, part in folds.groupby("fold"):
        commonest = int(folds.retained[folds.fold != fold].mean() > 0.5)
        assert got.accuracy[str(fold)] == pytest.approx((part.retained == commonest).mean())
        assert got.auc[str(fold)] == 0.5
    per_fold = got.drop(["mean", "std"]).astype(float)
    for name in got.columns:
        values = per_fold[name].dropna()
        if len(values):
            assert [got[name]["mean"], got[name]["std"]] == pytest.approx([values.mean(), values.std(ddof=0)])


def test_the_search_tunes_the_candidate_that_ranks_first(run, monkeypatch):
    names = {"naive_bayes": md.CANDIDATES["naive_bayes"], "linear_svm": md.CANDIDATES["linear_svm"]}
    monkeypatch.setattr(md, "CANDIDATES", names)
    board = run(training.compare_models).sort_values("rank")
    assert board["rank"].tolist() == [1, 2]
    assert board.accuracy.is_monotonic_decreasing
    assert board.set_index("model").auc.isna().to_dict() == {"naive_bayes": False, "linear_svm": True}
    got = run(training.tune_model, draws=3)
    assert got.draw.tolist() == [0, 1, 2]
    assert got.chosen.sum() == 1 and got.accuracy[got.chosen == 1].item() == got.accuracy.max()
    assert ("regParam" in got.settings[0]) == (board.model.iloc[0] == "linear_svm")


def test_boosting_lowers_the_training_loss(run, rows):
    got = run(training.training_curve, iterations=6)
    assert got.iteration.tolist() == [1, 2, 3, 4, 5, 6]
    assert got.train_log_loss.iloc[-1] <= got.train_log_loss.iloc[0]
    train, _ = training.split(rows)
    model = md.fit_model(train, md.spring_roles(rows.columns), "gradient_boosted_trees", {"maxIter": 6})
    scored = md.predict(model, train, ["retained"], places=None).toPandas()
    loss = [-math.log(p if y else 1 - p) for y, p in zip(scored.retained, scored.score_1)]
    assert got.train_log_loss.iloc[-1] == pytest.approx(np.mean(loss))


@pytest.mark.parametrize("name", ["random_forest", "logistic_regression", "naive_bayes"])
def test_importances_cover_every_predictor_once(rows, name):
    roles = md.spring_roles(rows.columns)
    ranked = md.importances(md.fit_model(rows, roles, name))
    assert sorted(predictor for predictor, _ in ranked) == sorted(roles.predictors)
    values = [value for _, value in ranked]
    assert values == sorted(values, reverse=True) and values[-1] >= 0 < values[0]
    if name == "random_forest":
        assert sum(values) == pytest.approx(1)
