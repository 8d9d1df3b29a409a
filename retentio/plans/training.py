"""Training jobs: roles, preparation, splits, cross-validation, search and saved models.

The spring model trains on the three springs before the current one, with test
scores scaled over all four terms. Its search (leaderboard, then a random
search over the best model's grid) is run once per session and location; the
jobs that need the chosen model reuse it. The leaderboard alone needs no search.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.text import code_literal
from retentio.operators import modeling as md
from retentio.operators import profile, sampling
from retentio.operators.scaling import scaled_test_scores
from retentio.operators.smote import smote, smote_balancer
from retentio.plans.features import build_features, fall_spec, prior_terms
from retentio.plans.publishing import training_rows, training_snapshot
from retentio.session import path_exists, shared_dir
from retentio.sources.schemas import FALL_FEATURE_COLUMNS, SCALED_COLUMNS
from retentio.sources.warehouse import load_sources

SEED = 1
KEY = ["student_id", "start_term"]
DEFAULT_TERM = "2024SP"
_TRAINED: dict[tuple, dict] = {}


def split(snapshot: DataFrame, fraction: float = 0.7, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Training part and holdout of a snapshot."""
    parts = sampling.holdout_split(snapshot, fraction, seed, KEY).checkpoint(eager=True)
    return (parts.filter(F.col("part") == "train").drop("part"),
            parts.filter(F.col("part") == "test").drop("part"))


def folds_of(train: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    return sampling.assign_folds(train, k, seed, KEY, md.TARGET).checkpoint(eager=True)


def _spring_rows(spark: SparkSession, location: str, current: str = DEFAULT_TERM) -> DataFrame:
    """Training rows, checkpointed so that model fits plan against a short lineage."""
    return training_rows(spark, location, current).checkpoint(eager=True)


def feature_roles(spark: SparkSession, location: str) -> DataFrame:
    """Role and distinct count of every training-snapshot column."""
    return md.role_table(_spring_rows(spark, location))


def holdout_split(spark: SparkSession, location: str, fraction: float = 0.7, seed: int = SEED) -> DataFrame:
    """70/30 split of the training rows, reproducible from the seed."""
    rows = _spring_rows(spark, location)
    return sampling.holdout_split(rows, fraction, seed, KEY).select(*KEY, "retained", "part")


def assign_folds(spark: SparkSession, location: str, k: int = 10, seed: int = SEED) -> DataFrame:
    """Stratified folds of the training part."""
    train, _ = split(_spring_rows(spark, location), seed=seed)
    return folds_of(train, k, seed).select(*KEY, "retained", "fold")


def impute_features(spark: SparkSession, location: str) -> DataFrame:
    """Predictors with NULLs filled by training means (numeric) and modes (categorical)."""
    rows = _spring_rows(spark, location)
    roles = md.spring_roles(rows.columns)
    filled = SQLTransformer(statement=md.imputation_sql(roles, md.fit_imputation(rows, roles))).transform(rows)
    return filled.select(*KEY, "retained", *roles.numeric, *[F.col(c).cast("int") for c in roles.categorical])


def normalize_features(spark: SparkSession, location: str) -> DataFrame:
    """Imputed numeric predictors z-scored with the snapshot's population statistics."""
    rows = _spring_rows(spark, location)
    roles = md.spring_roles(rows.columns)
    filled = SQLTransformer(statement=md.imputation_sql(roles, md.fit_imputation(rows, roles))).transform(rows)
    scaled = SQLTransformer(statement=md.normalization_sql(
        md.fit_normalization(filled, roles.numeric))).transform(filled)
    return scaled.select(*KEY, *roles.numeric)


def encode_features(spark: SparkSession, location: str) -> DataFrame:
    """The model input matrix: prepared predictor vector per row, as an array."""
    rows = _spring_rows(spark, location)
    prep = md.fit_preparation(rows, md.spring_roles(rows.columns))
    return prep.transform(rows).select(*KEY, "retained", vector_to_array("features").alias("features"))


def _spring_folds(spark: SparkSession, location: str, k: int = 10) -> tuple[DataFrame, md.Roles]:
    rows = _spring_rows(spark, location)
    train, _ = split(rows)
    return folds_of(train, k), md.spring_roles(rows.columns)


def cross_validate(spark: SparkSession, location: str, model: str = "logistic_regression",
                   k: int = 10) -> DataFrame:
    """Per-fold metrics of one classifier, with mean and spread."""
    folds, roles = _spring_folds(spark, location, k)
    return md.cross_validate(folds, roles, model)


def compare_models(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """Leaderboard of the candidate classifiers by cross-validated accuracy."""
    return _leaderboard(spark, location, k)["board"]


def tune_model(spark: SparkSession, location: str, draws: int = 10, seed: int = SEED) -> DataFrame:
    """Random search over the settings of the candidate that ranks first."""
    first = _leaderboard(spark, location)["board"].filter("rank = 1").first()["model"]
    return _search(spark, location, first, draws, seed)["tuning"]


def _leaderboard(spark: SparkSession, location: str, k: int = 10, current: str = DEFAULT_TERM) -> dict:
    key = ("leaderboard", location, k, code_literal(current))
    if key not in _TRAINED:
        rows = _spring_rows(spark, location, current)
        train, holdout = split(rows)
        folds = folds_of(train, k).checkpoint(eager=True)
        roles = md.spring_roles(rows.columns)
        _TRAINED[key] = {"rows": rows, "train": train, "holdout": holdout, "folds": folds, "roles": roles,
                         "board": md.compare_models(folds, roles).checkpoint(eager=True)}
    return _TRAINED[key]


def _search(spark: SparkSession, location: str, model: str, draws: int = 10, seed: int = SEED,
            current: str = DEFAULT_TERM) -> dict:
    key = ("search", location, model, draws, seed, code_literal(current))
    if key not in _TRAINED:
        found = _leaderboard(spark, location, current=current)
        tuning = md.tune_model(found["folds"], found["roles"], model, draws, seed).checkpoint(eager=True)
        chosen = json.loads(tuning.filter(F.col("chosen") == 1).first()["settings"])
        _TRAINED[key] = found | {"tuning": tuning, "model": model, "settings": chosen}
    return _TRAINED[key]


def model_store(spark: SparkSession) -> str:
    return shared_dir(spark, "models")


def save_model(model: PipelineModel, store: str, name: str, day: dt.date | None = None) -> str:
    """Save under ``<store>/<name>-<date>-<run>``, a path of its own for every save."""
    day = day or dt.date.today()
    path = f"{store.rstrip('/')}/{name}-{day.strftime('%Y%m%d')}-{uuid.uuid4().hex[:12]}"
    model.write().save(path)
    return path


def spring_model(spark: SparkSession, location: str, store: str | None = None,
                 current: str = DEFAULT_TERM) -> dict:
    """The chosen model for a spring, refitted on all its snapshot rows.

    It is the best candidate that gives probabilities, as it has to score
    students. Saved once per session, location, store and spring.
    """
    store = store or model_store(spark)
    key = ("model", location, store, code_literal(current))
    if key not in _TRAINED:
        best = md.best_with_probability(_leaderboard(spark, location, current=current)["board"])
        found = _search(spark, location, best, current=current)
        final = md.fit_model(found["rows"], found["roles"], found["model"], found["settings"])
        _TRAINED[key] = found | {"final": final, "path": save_model(final, store, "spring-retention")}
    return _TRAINED[key]


def train_risk_classifier(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Train, compare, tune and save the spring model; score the holdout with the tuned model.

    Also writes the training snapshot, its profile, the leaderboard and the
    search next to the saved model.
    """
    store = store or model_store(spark)
    snapshot = training_snapshot(spark, location, path=f"{store}/training-snapshots-{uuid.uuid4().hex[:12]}")
    found = spring_model(spark, location, store)
    base = found["path"]
    if not path_exists(spark, f"{base}-profile"):
        cols = profile.numeric_columns(snapshot, ("student_id", "start_term", "home_college"))
        profile.describe_columns(snapshot, cols).write.parquet(f"{base}-profile")
        found["board"].write.parquet(f"{base}-leaderboard")
        found["tuning"].write.parquet(f"{base}-search")
    tuned = md.fit_model(found["train"], found["roles"], found["model"], found["settings"])
    return md.predict(tuned, found["holdout"], [*KEY, "retained"]).select(*KEY, "retained", "score_1", "label")


def current_rows(spark: SparkSession, location: str, term: str = DEFAULT_TERM,
                 without: DataFrame | None = None) -> DataFrame:
    """The current term's feature rows with test scores scaled over those rows.

    Students in ``without`` (column student_id) are left out before scaling.
    """
    from retentio.plans.features import spring_spec

    feats = build_features(load_sources(spark, location), spring_spec(term))
    rows = feats.filter(F.col("start_term") == code_literal(term))
    if without is not None:
        rows = rows.join(without.select("student_id").distinct(), "student_id", "left_anti")
    return scaled_test_scores(rows)


def save_and_reload_model(spark: SparkSession, location: str) -> DataFrame:
    """Scores of the current term from the fitted model and from its saved copy."""
    found = spring_model(spark, location)
    reloaded = PipelineModel.load(found["path"])
    rows = current_rows(spark, location).persist()
    saved = md.predict(found["final"], rows).select(*KEY, F.col("score_1").alias("score_saved"))
    again = md.predict(reloaded, rows).select(*KEY, F.col("score_1").alias("score_reloaded"))
    return saved.join(again, KEY, "full")


def predict_scores(spark: SparkSession, location: str, model_path: str | None = None) -> DataFrame:
    """Predicted label and both class probabilities for the current term's rows."""
    model = PipelineModel.load(model_path) if model_path else spring_model(spark, location)["final"]
    preds = md.predict(model, current_rows(spark, location))
    return preds.select(*KEY, "label", F.bround(F.lit(1.0) - F.col("score_1"), 4).alias("score_0"),
                        "score_1")


def feature_importance(spark: SparkSession, location: str) -> DataFrame:
    """The saved model's predictors ranked by importance."""
    model = PipelineModel.load(spring_model(spark, location)["path"])
    ranked = md.importances(model)
    rows = [(name, value, i + 1) for i, (name, value) in enumerate(ranked)]
    return spark.createDataFrame(rows, "predictor string, importance double, rank int")


def training_curve(spark: SparkSession, location: str, iterations: int = 100) -> DataFrame:
    """Training and holdout log loss after each boosting iteration."""
    rows = _spring_rows(spark, location)
    train, holdout = split(rows)
    roles = md.spring_roles(rows.columns)
    model = md.fit_model(train, roles, "gradient_boosted_trees", {"maxIter": iterations})
    return md.log_loss_curve(model, train, holdout)


# ---------------------------------------------------------------------------
# Fall model: same-term GPA, five folds, tree ensembles, SMOTE inside training folds.

FALL_CANDIDATES = ["gradient_boosted_trees", "random_forest"]


def fall_rows(spark: SparkSession, location: str, current: str = "2024FA") -> DataFrame:
    """Feature rows of the three falls before ``current`` with scaled test scores."""
    terms = prior_terms(current, 3)
    spec = fall_spec(terms[0], 2)
    feats = build_features(load_sources(spark, location), spec)
    return scaled_test_scores(feats).select(*FALL_FEATURE_COLUMNS, *SCALED_COLUMNS).checkpoint(eager=True)


def smote_balance(spark: SparkSession, location: str, neighbours: int = 5, seed: int = SEED) -> DataFrame:
    """One balanced training fold of the fall model (fold 0 held out)."""
    rows = fall_rows(spark, location)
    train, _ = split(rows)
    folds = folds_of(train, 5)
    fold_train = folds.filter(F.col("fold") != 0)
    roles = md.fall_roles(rows.columns)
    prep = md.fit_preparation(fold_train, roles)
    prepared = prep.transform(fold_train).select("features", "retained")
    return smote(prepared, "retained", "features", neighbours, seed)


def train_risk_classifier_fall(spark: SparkSession, location: str, store: str | None = None,
                               draws: int = 10) -> DataFrame:
    """Train the fall model with SMOTE-balanced training folds; save it; score the holdout."""
    rows = fall_rows(spark, location)
    train, holdout = split(rows)
    folds = folds_of(train, 5)
    roles = md.fall_roles(rows.columns)
    balance = smote_balancer(5, SEED)
    board = md.compare_models(folds, roles, FALL_CANDIDATES, balance)
    best = md.best_with_probability(board)
    tuning = md.tune_model(folds, roles, best, draws, SEED, balance)
    settings = json.loads(tuning.filter(F.col("chosen") == 1).first()["settings"])
    final = md.fit_model(rows, roles, best, settings, balance)
    save_model(final, store or model_store(spark), "fall-retention")
    tuned = md.fit_model(train, roles, best, settings, balance)
    return md.predict(tuned, holdout, [*KEY, "retained"]).select(*KEY, "retained", "score_1", "label")


