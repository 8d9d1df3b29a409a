"""Model preparation, training, cross-validation and scoring with Spark MLlib.

Preparation is fitted with Spark aggregates and frozen into ``SQLTransformer``
stages (mean/mode imputation, population z-scores), so the saved
``PipelineModel`` holds preparation and classifier together, runs entirely in
the JVM, and needs no custom Python stage to reload. Cross-validation fits each
fold's preparation on that fold's training rows only. Folds run in a small
thread pool: each fit is a distributed job over one persisted frame.
"""

from __future__ import annotations

import functools
import itertools
import json
import random
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression, NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.operators.evaluation import metric_columns
from retentio.operators.ranking import count_by, prefix_sums, ratio
from retentio.sources.schemas import SCALED_COLUMNS, TEST_COLUMNS

TARGET = "retained"
KEY = ["student_id", "start_term"]
# Columns the spring model never uses as predictors.
IGNORED = ["student_id", "start_term", *TEST_COLUMNS, *SCALED_COLUMNS[:-1], "gateway_bridge",
           "home_college"]
NUMERIC = ["count_tests", "gpa_at_start", "age", "first_reg", "max_placement_score"]


@dataclass(frozen=True)
class Roles:
    """Predictor roles: numeric (imputed by mean, optionally z-scored) and categorical."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    string_categorical: tuple[str, ...] = ()
    normalize: bool = True

    @property
    def predictors(self) -> list[str]:
        return [*self.numeric, *self.categorical, *self.string_categorical]


def spring_roles(columns: Sequence[str]) -> Roles:
    """28 predictors: 5 numeric, the other non-ignored columns categorical 0/1 flags."""
    skip = set(IGNORED) | {TARGET, "snapshot_date"}
    cats = tuple(c for c in columns if c not in skip and c not in NUMERIC)
    return Roles(tuple(NUMERIC), cats)


def fall_roles(columns: Sequence[str]) -> Roles:
    """The spring predictors plus home_college as a text categorical; no z-scores."""
    base = spring_roles(columns)
    return Roles(base.numeric, base.categorical, ("home_college",), normalize=False)


def role_table(df: DataFrame) -> DataFrame:
    """Role and distinct non-NULL value count of every column but snapshot_date."""
    cols = [c for c in df.columns if c != "snapshot_date"]
    roles = spring_roles(cols)

    def role(c):
        if c == TARGET:
            return "target"
        if c in IGNORED:
            return "ignored"
        return "numeric" if c in roles.numeric else "categorical"

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                      for c in cols])
    distinct = (df.select(F.explode(pairs).alias("_p")).select("_p.*")
                .filter(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.lit(1).alias("_one"))
                .groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values")))
    names = df.sparkSession.createDataFrame([(c, role(c), i) for i, c in enumerate(cols)],
                                            "column_name string, role string, _pos int")
    return (names.join(distinct, "column_name", "left")
            .select("column_name", "role",
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    "_pos")
            .orderBy("_pos").drop("_pos"))


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return repr(float(value)) if isinstance(value, float) else str(value)


def fit_imputation(train: DataFrame, roles: Roles) -> dict[str, object]:
    """Mean of each numeric predictor, most frequent value (ties: smallest) of each categorical."""
    means = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in roles.numeric]).first()
    fill: dict[str, object] = {c: means[c] for c in roles.numeric}
    cats = [*roles.categorical, *roles.string_categorical]
    if cats:
        pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cats])
        counts = (train.select(F.explode(pairs).alias("_p")).select("_p.*").filter(F.col("v").isNotNull())
                  .groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")))
        # most frequent, then smallest value: order by count desc, value asc
        w = Window.partitionBy("c").orderBy(F.desc("n"), F.asc_nulls_last("_sort"), F.asc("v"))
        typed = counts.withColumn("_sort", F.col("v").try_cast("double"))
        top = (typed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
               .select("c", "v").collect())
        modes = {r["c"]: r["v"] for r in top}
        for c in roles.categorical:
            fill[c] = int(float(modes[c])) if modes.get(c) is not None else None
        for c in roles.string_categorical:
            fill[c] = modes.get(c)
    return fill


def imputation_sql(roles: Roles, fill: dict[str, object]) -> str:
    """SELECT statement that fills NULL predictors with the fitted values."""
    exprs = [f"coalesce(CAST({c} AS DOUBLE), {_sql_literal(fill[c])}) AS {c}" for c in roles.numeric]
    exprs += [f"coalesce({c}, {_sql_literal(fill[c])}) AS {c}" for c in roles.categorical]
    exprs += [f"coalesce({c}, {_sql_literal(fill[c])}) AS {c}" for c in roles.string_categorical]
    replaced = set(roles.predictors)
    return ("SELECT " + ", ".join(exprs) + ", " +
            "* EXCEPT (" + ", ".join(sorted(replaced)) + ") FROM __THIS__")


def fit_normalization(imputed: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation (0 taken as 1) of each column."""
    row = imputed.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        out[c] = (m if m is not None else 0.0, s if s not in (None, 0.0) else 1.0)
    return out


def normalization_sql(stats: dict[str, tuple[float, float]]) -> str:
    exprs = [f"({c} - {_sql_literal(float(m))}) / {_sql_literal(float(s))} AS {c}"
             for c, (m, s) in stats.items()]
    return ("SELECT " + ", ".join(exprs) + ", * EXCEPT (" + ", ".join(sorted(stats)) + ") FROM __THIS__")


def fit_preparation(train: DataFrame, roles: Roles) -> PipelineModel:
    """Fitted preparation: imputation, optional z-scores, encoding, feature vector."""
    fill = fit_imputation(train, roles)
    stages = [SQLTransformer(statement=imputation_sql(roles, fill))]
    if roles.normalize and roles.numeric:
        imputed = stages[0].transform(train)
        stages.append(SQLTransformer(statement=normalization_sql(
            fit_normalization(imputed, roles.numeric))))
    vector_inputs = [*roles.numeric, *roles.categorical]
    pre = PipelineModel(stages=stages)
    if roles.string_categorical:
        idx = [f"{c}_idx" for c in roles.string_categorical]
        ohe = [f"{c}_ohe" for c in roles.string_categorical]
        encoders = Pipeline(stages=[
            StringIndexer(inputCols=list(roles.string_categorical), outputCols=idx,
                          handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=idx, outputCols=ohe, handleInvalid="keep"),
        ]).fit(pre.transform(train))
        stages += encoders.stages
        vector_inputs += ohe
    stages.append(VectorAssembler(inputCols=vector_inputs, outputCol="features", handleInvalid="keep"))
    return PipelineModel(stages=stages)


def feature_names(prep: PipelineModel) -> list[tuple[str, str]]:
    """(predictor, encoded feature) names in vector order."""
    names: list[tuple[str, str]] = []
    labels: dict[str, list[str]] = {}
    for st in prep.stages:
        if st.__class__.__name__ == "StringIndexerModel":
            for col, lab in zip(st.getInputCols(), st.labelsArray):
                labels[f"{col}_idx"] = list(lab)
    assembler = prep.stages[-1]
    for c in assembler.getInputCols():
        if c.endswith("_ohe"):
            base = c[:-4]
            # one-hot with handleInvalid='keep' and dropLast: size = number of labels
            for lab in labels.get(f"{base}_idx", []):
                names.append((base, f"{base}={lab}"))
        else:
            names.append((c, c))
    return names


# ---------------------------------------------------------------------------
# Candidate classifiers, with modest defaults and the grids searched by tuning.

@dataclass
class Candidate:
    name: str
    make: Callable[[dict], object]
    grid: dict[str, list] = field(default_factory=dict)
    defaults: dict = field(default_factory=dict)


class MajorityClass:
    """Always predicts the training majority class; its probability is the training rate."""

    def __init__(self, **_):
        pass

    def fit(self, df: DataFrame):
        rate = df.agg(F.avg(F.col(TARGET).cast("double"))).first()[0] or 0.0
        return SQLTransformer(statement=f"SELECT *, CAST({float(rate)!r} AS DOUBLE) AS p_retained FROM __THIS__")


CANDIDATES: dict[str, Candidate] = {
    "gradient_boosted_trees": Candidate(
        "gradient_boosted_trees", lambda p: GBTClassifier(labelCol=TARGET, seed=1, **p),
        {"maxDepth": [2, 3, 4, 5], "maxIter": [10, 20, 40], "stepSize": [0.05, 0.1, 0.2]},
        {"maxDepth": 3, "maxIter": 20}),
    "random_forest": Candidate(
        "random_forest", lambda p: RandomForestClassifier(labelCol=TARGET, seed=1, **p),
        {"numTrees": [10, 20, 40], "maxDepth": [3, 5, 7], "featureSubsetStrategy": ["sqrt", "onethird", "all"]},
        {"numTrees": 20, "maxDepth": 5}),
    "decision_tree": Candidate(
        "decision_tree", lambda p: DecisionTreeClassifier(labelCol=TARGET, seed=1, **p),
        {"maxDepth": [2, 3, 4, 5, 6, 8], "minInstancesPerNode": [1, 5, 20]}, {"maxDepth": 5}),
    "logistic_regression": Candidate(
        "logistic_regression", lambda p: LogisticRegression(labelCol=TARGET, **p),
        {"regParam": [0.0, 0.001, 0.01, 0.1, 1.0], "elasticNetParam": [0.0, 0.5, 1.0]},
        {"maxIter": 50, "regParam": 0.01}),
    "naive_bayes": Candidate(
        "naive_bayes", lambda p: NaiveBayes(labelCol=TARGET, modelType="gaussian", **p), {}, {}),
    "linear_svm": Candidate(
        "linear_svm", lambda p: LinearSVC(labelCol=TARGET, **p),
        {"regParam": [0.0, 0.001, 0.01, 0.1, 1.0], "maxIter": [25, 50, 100]}, {"maxIter": 50, "regParam": 0.01}),
    "majority_class": Candidate("majority_class", lambda p: MajorityClass(**p), {}, {}),
}


def make_classifier(name: str, settings: dict | None = None):
    cand = CANDIDATES[name]
    return cand.make({**cand.defaults, **(settings or {})})


def fit_model(train: DataFrame, roles: Roles, name: str, settings: dict | None = None,
              balance: Callable[[DataFrame], DataFrame] | None = None) -> PipelineModel:
    """Preparation fitted on ``train``, then the classifier; optional balancing of prepared rows."""
    prep = fit_preparation(train, roles)
    prepared = prep.transform(train).select("features", F.col(TARGET).cast("double").alias(TARGET))
    if balance is not None:
        prepared = balance(prepared)
    clf = make_classifier(name, settings).fit(prepared)
    return PipelineModel(stages=[*prep.stages, clf])


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] = KEY,
            places: int | None = 4) -> DataFrame:
    """keep columns plus score_1 (probability of retained, NULL without one) and label.

    The probability is rounded to ``places``, or left as it is for None.
    """
    out = model.transform(df)
    if "p_retained" in out.columns:
        p1 = F.col("p_retained")
    elif "probability" in out.columns:
        p1 = vector_to_array("probability")[1]
    else:
        p1 = F.lit(None).cast("double")
    if "prediction" in out.columns:
        label = F.when(p1.isNotNull(), (p1 > 0.5).cast("int")).otherwise(F.col("prediction").cast("int"))
    else:
        label = (p1 > 0.5).cast("int")
    score = p1 if places is None else F.bround(p1, places)
    return out.select(*keep, score.alias("score_1"), label.alias("label"))


def fold_metrics(preds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Metrics of held-out predictions per group: classification counts and AUC."""
    y, p = F.col(TARGET), F.col("label")

    def cnt(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    counts = preds.groupBy(*by).agg(cnt((p == 1) & (y == 1)).alias("tp"), cnt((p == 1) & (y == 0)).alias("fp"),
                                    cnt((p == 0) & (y == 0)).alias("tn"), cnt((p == 0) & (y == 1)).alias("fn"))
    m = metric_columns()
    scored = preds.filter(F.col("score_1").isNotNull())
    cum = prefix_sums(count_by(scored, by, "score_1", TARGET), by, "score_1", ["_neg"])
    area = F.col("_pos").cast("double") * (F.col("_neg_below") + F.col("_neg") / F.lit(2.0))
    auc = (cum.groupBy(*by).agg(F.sum("_pos").alias("P"), F.sum("_neg").alias("N"), F.sum(area).alias("A"))
           .select(*by, ratio(F.col("A"), F.col("P") * F.col("N")).alias("auc")))
    return counts.join(auc, list(by), "left").select(
        *by, m["accuracy"].alias("accuracy"), "auc", m["recall"].alias("recall"),
        m["precision"].alias("precision"), m["f1"].alias("f1"), m["kappa"].alias("kappa"),
        m["mcc"].alias("mcc"))


METRICS = ["accuracy", "auc", "recall", "precision", "f1", "kappa", "mcc"]

#: Rows in one partition of a fold. Fitting reads a fold dozens of times, so it must
#: not be cut finer than its size calls for.
FOLD_PARTITION_ROWS = 50_000
#: Fits running at a time.
FITS_AT_ONCE = 8

# Prepared (and balanced) rows of each fold, shared by every candidate and search draw.
_PREPARED: dict[tuple, tuple] = {}


def _compact(df: DataFrame, rows: int) -> DataFrame:
    return df.coalesce(max(1, -(-rows // FOLD_PARTITION_ROWS))).checkpoint(eager=True)


def prepared_fold(folds: DataFrame, f: int, roles: Roles, rows: int,
                  balance: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Prepared rows of all other folds, for fitting, and of fold ``f``, held out.

    The preparation is fitted on the other folds alone. ``rows`` is the number of
    rows in all folds.
    """
    key = (id(folds), f, roles, id(balance) if balance else None)
    if key not in _PREPARED:
        train = folds.filter(F.col("fold") != f)
        prep = fit_preparation(train, roles)
        data = prep.transform(train).select("features", F.col(TARGET).cast("double").alias(TARGET))
        if balance is not None:
            data = balance(data)
        held_out = prep.transform(folds.filter(F.col("fold") == f)).select(*KEY, TARGET, "features")
        _PREPARED[key] = (_compact(data, rows), _compact(held_out, rows), folds, balance)
    data, held_out, _, _ = _PREPARED[key]
    return data, held_out


def evaluate_settings(folds: DataFrame, roles: Roles, settings: Sequence[tuple[str, dict | None]],
                      balance: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Held-out metrics for each classifier with its settings (column ``number``) and fold.

    All fits share one pool, and the metrics of all are computed in one job.
    """
    sizes = {r["fold"]: r["count"] for r in folds.groupBy("fold").count().collect()}
    rows = sum(sizes.values())

    def run(job: tuple[int, int]) -> DataFrame:
        number, f = job
        data, held_out = prepared_fold(folds, f, roles, rows, balance)
        model = PipelineModel(stages=[make_classifier(*settings[number]).fit(data)])
        return predict(model, held_out, [*KEY, TARGET], places=None).select(
            F.lit(number).alias("number"), F.lit(f).alias("fold"), TARGET, "score_1", "label").checkpoint(eager=True)

    with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
        list(pool.map(lambda f: prepared_fold(folds, f, roles, rows, balance), sorted(sizes)))
        parts = list(pool.map(run, [(n, f) for n in range(len(settings)) for f in sorted(sizes)]))
    predictions = functools.reduce(DataFrame.unionByName, parts).coalesce(
        max(FITS_AT_ONCE, len(settings) * rows // FOLD_PARTITION_ROWS))
    return fold_metrics(predictions, ["number", "fold"]).checkpoint(eager=True)


def mean_metrics(folds: DataFrame, roles: Roles, settings: Sequence[tuple[str, dict | None]],
                 balance: Callable[[DataFrame], DataFrame] | None = None) -> list:
    """Each classifier's metrics averaged over the folds, in the order of ``settings``."""
    per = evaluate_settings(folds, roles, settings, balance)
    return per.groupBy("number").agg(*[F.avg(c).alias(c) for c in METRICS]).orderBy("number").collect()


def cross_validate(folds: DataFrame, roles: Roles, name: str, settings: dict | None = None,
                   balance: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Per-fold held-out metrics, then 'mean' and 'std' (population) rows."""
    per = evaluate_settings(folds, roles, [(name, settings)], balance)
    summary = per.agg(*[F.avg(c).alias(c) for c in METRICS]).withColumn("fold", F.lit("mean"))
    spread = per.agg(*[F.stddev_pop(c).alias(c) for c in METRICS]).withColumn("fold", F.lit("std"))
    return (per.withColumn("fold", F.col("fold").cast("string"))
            .select("fold", *METRICS).unionByName(summary.select("fold", *METRICS))
            .unionByName(spread.select("fold", *METRICS)))


def compare_models(folds: DataFrame, roles: Roles, names: Sequence[str] | None = None,
                   balance: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Leaderboard of mean fold metrics, ranked by accuracy (ties by name)."""
    names = list(names or CANDIDATES)
    means = mean_metrics(folds, roles, [(name, None) for name in names], balance)
    rows = [(names[m["number"]], *[m[c] for c in METRICS]) for m in means]
    board = folds.sparkSession.createDataFrame(rows, "model string, " + ", ".join(f"{c} double" for c in METRICS))
    w = Window.orderBy(F.desc_nulls_last("accuracy"), F.asc("model"))
    return board.withColumn("rank", F.row_number().over(w).cast("int"))


def best_with_probability(board: DataFrame) -> str:
    """The highest-ranked model that gives probabilities, and so can score students."""
    return board.filter(F.col("auc").isNotNull()).orderBy("rank").first()["model"]


def draw_settings(name: str, draws: int, seed: int) -> list[dict]:
    """``draws`` settings sampled from the model's grid, distinct unless the grid is smaller."""
    grid = CANDIDATES[name].grid
    keys = sorted(grid)
    combos = [dict(zip(keys, vals)) for vals in itertools.product(*[grid[k] for k in keys])] or [{}]
    if len(combos) <= draws:
        return [combos[i % len(combos)] for i in range(draws)]
    return random.Random(seed).sample(combos, draws)


def tune_model(folds: DataFrame, roles: Roles, name: str, draws: int = 10, seed: int = 1,
               balance: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Random search: one row per draw with its mean fold accuracy and AUC; best marked chosen."""
    drawn = draw_settings(name, draws, seed)
    means = mean_metrics(folds, roles, [(name, settings) for settings in drawn], balance)
    rows = [(m["number"], json.dumps(drawn[m["number"]], sort_keys=True), m["accuracy"], m["auc"]) for m in means]
    table = folds.sparkSession.createDataFrame(rows, "draw int, settings string, accuracy double, auc double")
    w = Window.orderBy(F.desc_nulls_last("accuracy"), F.asc("draw"))
    return (table.withColumn("chosen", (F.row_number().over(w) == 1).cast("int"))
            .orderBy("draw"))


def log_loss_curve(model: PipelineModel, train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Mean log loss after each boosting iteration on both parts (Spark's loss halved)."""
    gbt = model.stages[-1]
    prep = PipelineModel(stages=model.stages[:-1])

    def curve(df):
        data = prep.transform(df).select("features", F.col(TARGET).cast("double").alias(TARGET))
        return [v / 2.0 for v in gbt.evaluateEachIteration(data)]

    tr, ho = curve(train), curve(holdout)
    rows = [(i + 1, tr[i], ho[i]) for i in range(len(tr))]
    return train.sparkSession.createDataFrame(
        rows, "iteration int, train_log_loss double, holdout_log_loss double")


def importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Importance per original predictor: split gains, |coefficients| or class-mean gaps."""
    prep = PipelineModel(stages=model.stages[:-1])
    clf = model.stages[-1]
    names = feature_names(prep)
    if hasattr(clf, "featureImportances"):
        values = clf.featureImportances.toArray().tolist()
    elif hasattr(clf, "coefficients"):
        values = [abs(v) for v in clf.coefficients.toArray().tolist()]
    elif hasattr(clf, "theta"):
        theta = clf.theta.toArray()
        sigma = clf.sigma.toArray()
        values = [abs(theta[1][j] - theta[0][j]) / max(((sigma[0][j] + sigma[1][j]) / 2) ** 0.5, 1e-12)
                  for j in range(theta.shape[1])]
    else:
        values = [0.0] * len(names)
    total: dict[str, float] = {}
    for (pred, _), v in zip(names, values):
        total[pred] = total.get(pred, 0.0) + float(v)
    return sorted(total.items(), key=lambda kv: (-kv[1], kv[0]))
