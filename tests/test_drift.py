"""Distances between two samples against their definition."""

from __future__ import annotations

import numpy as np
import pytest

from retentio.operators import drift
from retentio.plans import features, monitoring
from retentio.sources.schemas import TEST_COLUMNS


def plain_distance(before: np.ndarray, after: np.ndarray) -> float | None:
    """The largest gap between the shares up to any value of either sample."""
    if not len(before) or not len(after):
        return None
    return max(abs((before <= t).mean() - (after <= t).mean()) for t in {*before, *after})


def test_distances_of_groups_with_gaps_ties_and_one_sided_samples(spark):
    rng = np.random.default_rng(1)
    samples = {"same": ([0.1, 0.2, 0.2], [0.2, 0.1, 0.2]), "apart": ([0.1, -5.5], [3.0]), None: ([1.0], [1.0, 2.0]),
               "gone": ([0.3, None], []), "unknown": ([None], [None]), "flat": ([0.1] * 3, [0.7]),
               "large": (rng.normal(size=400).round(1).tolist(), rng.normal(0.4, 90, size=300).round(1).tolist())}
    rows = [(group, value, int(side)) for group, sides in samples.items() for side in (0, 1) for value in sides[side]]
    counts = (spark.createDataFrame(rows, "g string, value double, late int").groupBy("g", "value")
              .agg({"late": "sum", "*": "count"}).selectExpr("g", "value", "`count(1)` - `sum(late)` AS before",
                                                             "`sum(late)` AS after"))
    got = {r.g: r for r in drift.compare_samples(counts, ["g"]).collect()}
    assert set(got) == set(samples)
    for group, sides in samples.items():
        before, after = (np.array([v for v in side if v is not None]) for side in sides)
        row = got[group]
        assert (row.rows_before, row.rows_after, row.n_before, row.n_after) == (
            len(sides[0]), len(sides[1]), len(before), len(after))
        assert row.mean_before == (pytest.approx(before.mean()) if len(before) else None)
        assert row.mean_after == (pytest.approx(after.mean()) if len(after) else None)
        assert row.deviation_before == (pytest.approx(before.std()) if len(before) else None)
        assert row.ks == (None if plain_distance(before, after) is None else pytest.approx(plain_distance(before, after)))
    assert got["same"].ks == 0 and got["apart"].ks == 1 and got["flat"].deviation_before == 0


def test_feature_drift_equals_its_definition(spark, data_dir):
    location = f"{data_dir}/sf0.001"
    rows = features.spring_features(spark, location).toPandas()
    scores = rows[TEST_COLUMNS].astype(float)
    rows["max_placement_score"] = ((scores - scores.mean()) / scores.std(ddof=0).replace(0, 1)).max(axis=1)
    got = {r.column_name: r for r in monitoring.feature_drift(spark, location).collect()}
    assert len(got) == 28
    now = rows.start_term == "2024SP"
    for name, row in got.items():
        train, current = rows[name][~now].astype(float), rows[name][now].astype(float)
        deviation = train.std(ddof=0)
        want = [train.isna().mean(), current.isna().mean(), train.mean(), current.mean(),
                (current.mean() - train.mean()) / deviation if deviation > 0 else None,
                plain_distance(train.dropna().to_numpy(), current.dropna().to_numpy())]
        assert list(row)[1:] == [value if value is None else pytest.approx(value) for value in want], name
        if set(rows[name].dropna()) <= {0, 1}:
            assert row.ks == pytest.approx(abs(row.mean_train - row.mean_current))
