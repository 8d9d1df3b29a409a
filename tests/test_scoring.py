"""Saved models and the scoring job: replace, append, and a second run on the same day."""

from __future__ import annotations

from retentio.operators import modeling as md
from retentio.plans import training


def test_search_repeats_settings_of_a_small_grid_and_needs_probabilities(spark, data_dir):
    assert md.draw_settings("naive_bayes", 10, 1) == [{}] * 10
    rows = training.training_rows(spark, f"{data_dir}/sf0.001").checkpoint()
    folds = training.folds_of(rows, 2)
    board = md.compare_models(folds, md.spring_roles(rows.columns), ["naive_bayes", "linear_svm", "majority_class"])
    assert board.count() == 3
    assert md.best_with_probability(board) != "linear_svm"
