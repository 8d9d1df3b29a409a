"""Recalibrated scores, low-rate groups, restated values and rolling back-tests against plain definitions."""

from __future__ import annotations

import itertools
import random

import pytest

from retentio.operators import groups, recalibration, restatements
from retentio.plans import features


def plain_curve(points: dict[float, list[int]]) -> dict[float, float]:
    """The best curve that never falls: at each score the max over starts of the min over ends of the mean between."""
    xs = sorted(points)

    def mean(i: int, j: int) -> float:
        inside = [y for x in xs[i:j + 1] for y in points[x]]
        return sum(inside) / len(inside)

    return {x: max(min(mean(i, j) for j in range(k, len(xs))) for i in range(k + 1)) for k, x in enumerate(xs)}


def test_recalibrated_scores_follow_the_best_rising_curve(spark):
    rng = random.Random(3)
    past = [(round(rng.random(), 1) if i % 3 else round(rng.random(), 2), 0) for i in range(120)]
    past = [(score, int(rng.random() < score ** 2)) for score, _ in past]
    points: dict[float, list[int]] = {}
    for score, label in past:
        points.setdefault(score, []).append(label)
    curve = plain_curve(points)
    xs = sorted(curve)
    between = [(a + b) / 2 for a, b in itertools.pairwise(xs)]
    asked = [*xs, *between, 0.0, 1.0, None, 1.5, float("nan")]
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(asked)], "id int, score_1 double")
    history = spark.createDataFrame([*past, (None, 1), (7.0, 0)], "score_1 double, retained int")
    got = {r.id: r.calibrated for r in recalibration.recalibrate(rows, history).collect()}
    want = [*curve.values(), *[(curve[a] + curve[b]) / 2 for a, b in itertools.pairwise(xs)],
            curve[xs[0]], curve[xs[-1]], None, None, None]
    assert [got[i] for i in range(len(asked))] == [w if w is None else pytest.approx(w) for w in want]
    assert {r.calibrated for r in recalibration.recalibrate(rows, history.limit(0)).collect()} == {None}


def test_low_rate_groups_equal_a_search_of_all_sets(spark):
    rng = random.Random(4)
    names = ["e", "b", "a", "d", "c", "f"]
    rows = []
    for _ in range(500):
        flags = [None if rng.random() < 0.05 else int(rng.random() < 0.5) for _ in names]
        rows.append((*flags, int(rng.random() < 0.8 - 0.2 * ((flags[0] or 0) + (flags[2] or 0) * (flags[3] or 0)))))
    table = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in [*names, "back"]))

    def group(flags: tuple[str, ...]) -> tuple[int, int]:
        held = [r for r in rows if all(r[names.index(c)] == 1 for c in flags)]
        return len(held), sum(r[-1] for r in held)

    want = {}
    for size in range(1, len(names) + 1):
        for flags in itertools.combinations(sorted(names), size):
            n, back = group(flags)
            wider = [group(tuple(c for c in flags if c != left_out)) for left_out in flags]
            if n * 100 >= 4 * len(rows) and all(back * m < hits * n for m, hits in wider):
                want[" + ".join(flags)] = (size, n, back, pytest.approx(back / n))
    got = {r.flags: (r.size, r.n, r.hits, r.rate) for r in groups.low_rate_groups(table, names, "back", 4).collect()}
    assert got == want and any(size > 1 for size, *_ in want.values())
    assert groups.low_rate_groups(table.limit(0), names, "back").count() == 0


def test_restated_values_are_counted_and_swap_with_the_versions(spark):
    schema = "id string, college string, gpa double, tests int"
    old = spark.createDataFrame([("1", "DA", 3.0, 1), ("2", "tr ", None, 2), ("3", None, 2.0, None), ("4", "DA", 1.0, 1)], schema)
    new = spark.createDataFrame([("1", "HW", 3.5, 1), ("2", "TR", 2.0, 5), ("3", "MX", float("nan"), None), ("5", "DA", 1.0, 1)],
                                schema)
    columns = ["college", "gpa", "tests"]
    got = {r.column_name: tuple(r)[1:] for r in restatements.compare_versions(old, new, "id", columns).collect()}
    assert got == {"college": (3, 1, 1, 1, 0, 1, None), "gpa": (3, 1, 1, 1, 1, 1, 0.5), "tests": (3, 1, 1, 0, 0, 1, 1.5)}
    back = {r.column_name: r for r in restatements.compare_versions(new, old, "id", columns).collect()}
    for name, (_, _, _, appeared, vanished, altered, change) in got.items():
        row = back[name]
        assert (row.appeared, row.vanished, row.altered) == (vanished, appeared, altered)
        assert row.mean_change == (None if change is None else -change)
