"""Snapshots, scaled scores and the published scores table.

Outputs go under a folder given by the caller; when none is given, a fresh
folder for this run is taken under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.text import code_literal
from retentio.operators import scores, tiers
from retentio.operators.scaling import fit_scaler, scaled_test_scores
from retentio.plans.features import build_features, prior_terms, spring_spec
from retentio.session import work_dir
from retentio.sources import published, snapshots
from retentio.sources.schemas import (
    APPENDED, FEATURE_SNAPSHOT, FEATURES, PUBLISHED, SCALED_COLUMNS, TRAINING_SNAPSHOT, with_snapshot_date,
)
from retentio.sources.warehouse import load_sources

DEFAULT_TERM = "2024SP"


def snapshot_round_trip(spark: SparkSession, location: str, terms: tuple[str, ...] | None = None,
                        snapshot_date: dt.date | str | None = None, path: str | None = None) -> DataFrame:
    """Write feature rows of ``terms`` as a dated snapshot and read them back."""
    terms = terms or tuple(prior_terms(DEFAULT_TERM, 3))
    path = path or work_dir(spark, "feature-snapshots")
    feats = build_features(load_sources(spark, location), spring_spec(DEFAULT_TERM))
    rows = feats.filter(F.col("start_term").isin([code_literal(t) for t in terms]))
    day = snapshots.write_snapshot(rows, path, snapshot_date)
    return snapshots.read_snapshot(spark, path, FEATURE_SNAPSHOT, day)


def training_rows(spark: SparkSession, location: str, current: str = DEFAULT_TERM,
                  train_terms: tuple[str, ...] | None = None) -> DataFrame:
    """Training springs with scaled test scores fitted over all four terms.

    The scaler sees the current term too, as the spring model was trained.
    """
    train_terms = train_terms or tuple(prior_terms(current, 3))
    spec = spring_spec(current, len(train_terms))
    feats = build_features(load_sources(spark, location), spec)
    scaled = scaled_test_scores(feats)
    return (scaled.filter(F.col("start_term").isin([code_literal(t) for t in train_terms]))
            .select(*FEATURES.fieldNames(), *SCALED_COLUMNS))


def training_snapshot(spark: SparkSession, location: str, current: str = DEFAULT_TERM,
                      train_terms: tuple[str, ...] | None = None,
                      snapshot_date: dt.date | str | None = None, path: str | None = None) -> DataFrame:
    """Freeze the training rows under a date (never overwritten) and read them back."""
    path = path or work_dir(spark, "training-snapshots")
    rows = training_rows(spark, location, current, train_terms)
    day = snapshots.write_snapshot(rows, path, snapshot_date)
    return snapshots.read_snapshot(spark, path, TRAINING_SNAPSHOT, day)


def scaled_scores(spark: SparkSession, location: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Scaled test scores of one term's feature rows, fitted on those rows."""
    feats = build_features(load_sources(spark, location), spring_spec(term))
    rows = feats.filter(F.col("start_term") == code_literal(term))
    return scaled_test_scores(rows, fit_scaler(rows)).select("student_id", "start_term", *SCALED_COLUMNS)


def _published_rows(tiered: DataFrame) -> DataFrame:
    return tiered.select("student_id", "start_term",
                         (F.col("score_1") * 100).cast("double").alias("retention_score"), "tier",
                         F.col("home_college").alias("hc"))


def publish_term(spark: SparkSession, location: str, term: str = DEFAULT_TERM,
                 target: str | None = None, snapshot_path: str | None = None,
                 run_date: dt.date | str | None = None) -> DataFrame:
    """Tier a term's stored scores, snapshot them, then replace the term's partition.

    Each term has a snapshot folder of its own under ``snapshot_path``.
    """
    target = target or work_dir(spark, "published")
    snapshot_path = f"{snapshot_path or f'{target}_snapshots'}/{code_literal(term)}"
    src = load_sources(spark, location)
    latest = scores.latest_scores(src.score_history, term)
    tiered = tiers.rank_and_tier(latest, tiers.tier_policy(spark, "spring"),
                                 ["start_term", "home_college"])
    day = snapshots.write_snapshot(tiered, snapshot_path, run_date, overwrite=True)
    frozen = snapshots.read_snapshot(spark, snapshot_path,
                                     with_snapshot_date(tiered.schema), day)
    published.publish_scores(_published_rows(frozen), target, term)
    return published.read_published(spark, target, PUBLISHED, term)


def replay_runs(score_history: DataFrame, policy: DataFrame) -> DataFrame:
    """Scoring runs replayed as appends: each student-term published by its first run.

    A run is the rows sharing a start term and a scoring date. A student's first
    run wins; within it the larger score is kept. Percentiles and tiers are
    computed over the rows each run appends. This is the sequential replay
    expressed as one aggregation, so it does not loop over runs.
    """
    sh = (score_history.withColumn("start_term", F.upper(F.regexp_replace("start_term", r"\s", "")))
          .withColumn("run_date", F.to_date("scored_at")))
    first = (sh.groupBy("student_id", "start_term")
             .agg(F.min("run_date").alias("run_date")))
    best = (sh.join(first, ["student_id", "start_term", "run_date"], "inner")
            .groupBy("student_id", "start_term", "run_date")
            .agg(F.max(F.struct("score_1", "scored_at", "home_college", "gateway_bridge")).alias("_b"))
            .select("student_id", "start_term", "run_date", "_b.score_1",
                    F.upper(F.rtrim("_b.home_college")).alias("home_college"), "_b.gateway_bridge"))
    tiered = tiers.rank_and_tier(best, policy, ["start_term", "run_date", "home_college"])
    return tiered.select("student_id", "start_term",
                         (F.col("score_1") * 100).cast("double").alias("retention_score"),
                         "hc_percentile", "tier", F.col("home_college").alias("hc"),
                         F.col("run_date").alias("published_on"))


def append_runs(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Append every scoring run's new students to the published table and read it back."""
    target = target or work_dir(spark, "appended")
    src = load_sources(spark, location)
    rows = replay_runs(src.score_history, tiers.tier_policy(spark, "spring"))
    published.append_scores(rows, target, APPENDED)
    return published.read_published(spark, target, APPENDED)


__all__ = ["snapshot_round_trip", "training_rows", "training_snapshot", "scaled_scores", "publish_term",
           "replay_runs", "append_runs"]
