"""Training jobs: prepared splits, model families, cross-validation, tuning,
train-and-register and batch scoring.

Feature state (category codes) is fitted on the train split only. Fitted models
and their feature state are saved in a registry folder of the shared workspace
(one per input folder), with an appended run log, so scoring jobs load the
selected model instead of retraining.
"""

from __future__ import annotations

import datetime as dt
import logging
import json
import os
import random
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition import spec
from attrition.functions import columns as C
from attrition.operators import clean, drift as D, evaluate as E, scoring as SC, split as SP
from attrition.operators import features as FE
from attrition.operators import models as MD
from attrition.session import checkpoint_root, dataset_tag, run_folder, workspace
from attrition.sources import files, tables

KEY = [spec.ID, spec.SNAPSHOT]
NUMERIC = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
CHARGES = ["clv", "avg_monthly_charges", "charge_per_tenure", "charges_ratio", "tenure_monthly_charges_ratio"]
MODEL_FEATURES = [f"{c}_code" for c in spec.CATEGORICAL_FEATURES] + NUMERIC + CHARGES
TUNED_FAMILIES = ["random_forest", "logistic_regression", "gbt"]


# ------------------------------------------------------------------ preparation

def latest_rows(extracts: DataFrame) -> DataFrame:
    """One row per (customer, extract): the latest load."""
    return clean.latest_load(extracts)


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = latest_rows(tables.extracts(spark, root))
    return rows.withColumn("label", C.yes_no_label("Churn")).where(F.col("label").isNotNull())


def reliable_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows, computed once for the several passes of a split."""
    checkpoint_root(spark)
    return labelled_rows(spark, root).checkpoint()


def model_frame(rows: DataFrame, vocab: dict) -> DataFrame:
    """Coerce, fill numeric NULLs with 0, derive charge features, apply category codes."""
    coerced = clean.coerce_types(rows)
    filled = coerced.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC})
    derived = FE.charge_features(filled, "tenure", "MonthlyCharges", "TotalCharges")
    derived = derived.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in CHARGES})
    return FE.apply_label_codes(derived, vocab)


def split_rows(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Labelled rows with an exact, stratified, seeded ``split`` column."""
    return SP.assign_splits(reliable_rows(spark, root), KEY, "label", seed)


class Prepared:
    """Splits with encoded features and the vocabulary fitted on the train split."""

    def __init__(self, spark: SparkSession, root: str, seed: int = 42):
        splits = split_rows(spark, root, seed)
        self.splits = splits
        self.vocab = FE.vocabulary(FE.fit_label_codes(splits.where(F.col("split") == "train")))
        self.frame = model_frame(splits, self.vocab).select(*KEY, "label", "split", *MODEL_FEATURES).cache()

    def part(self, name: str) -> DataFrame:
        return self.frame.where(F.col("split") == name)

    @staticmethod
    def read(spark: SparkSession, out: str, name: str) -> DataFrame:
        """A split written by ``prepare_training_splits`` under ``out``."""
        return files.read_split(spark, os.path.join(out, "features"), name)


def prepare_training_splits(spark: SparkSession, root: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """Stratified seeded train / validation / test split of the labelled extracts.

    Writes the encoded features partitioned by split and the per-split size and
    positive rate.
    """
    out = out or run_folder(spark, "prepare_training_splits")
    prep = Prepared(spark, root, seed)
    files.write_table(prep.frame, os.path.join(out, "features"), partition_by=["split"])
    files.write_table(SP.split_stats(prep.splits).coalesce(1), os.path.join(out, "split_stats"))
    return prep.splits.select(*KEY, "label", "split")


def scan_split(spark: SparkSession, root: str, name: str = "test", out: str | None = None) -> DataFrame:
    """One split by its name, read from the files that ``prepare_training_splits`` writes."""
    if name not in ("train", "validation", "test"):
        raise ValueError("name must be train, validation or test")
    out = out or run_folder(spark, "scan_split")
    prepare_training_splits(spark, root, out=out)
    return Prepared.read(spark, out, name).select(*KEY, "label")


def split_stats(spark: SparkSession, root: str) -> DataFrame:
    return SP.split_stats(split_rows(spark, root))


def split_train_test(spark: SparkSession, root: str, seed: int = 42, stratify: bool = True) -> DataFrame:
    rows = reliable_rows(spark, root)
    return SP.assign_splits(rows, KEY, "label", seed, validation_size=None, stratify=stratify) \
        .select(*KEY, "label", "split")


def stratified_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 7) -> DataFrame:
    train = split_rows(spark, root).where(F.col("split") == "train")
    return SP.stratified_folds(train, KEY, "label", k, seed).select(*KEY, "label", "fold")


# ------------------------------------------------------------------ single families

def _train_and_score(spark: SparkSession, root: str, family: str, out: str | None = None) -> DataFrame:
    prep = Prepared(spark, root)
    model = MD.fit(family, prep.part("train"), MODEL_FEATURES)
    path = out or run_folder(spark, f"train_{family}")
    save_model(spark, path, model, prep.vocab)
    return model.score(prep.part("test"), [*KEY, "label"])


def save_model(spark: SparkSession, path: str, model: MD.FittedModel, vocab) -> str:
    """Save a fitted model with its category codes (a JSON map, or a table when large)."""
    model.save(os.path.join(path, "model"))
    if isinstance(vocab, DataFrame):
        vocab.write.mode("overwrite").parquet(os.path.join(path, "feature_codes"))
        state = {"table": True}
    else:
        state = vocab
    spark.createDataFrame([(json.dumps(state),)], "vocab string").coalesce(1).write.mode("overwrite") \
        .json(os.path.join(path, "feature_state"))
    return path


def load_model(spark: SparkSession, path: str) -> tuple[MD.FittedModel, object]:
    vocab = json.loads(spark.read.json(os.path.join(path, "feature_state")).first()["vocab"])
    if vocab == {"table": True}:
        vocab = spark.read.parquet(os.path.join(path, "feature_codes"))
    return MD.FittedModel.load(spark, os.path.join(path, "model")), vocab


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    return _train_and_score(spark, root, "logistic_regression")


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    return _train_and_score(spark, root, "random_forest")


def train_gbt(spark: SparkSession, root: str) -> DataFrame:
    return _train_and_score(spark, root, "gbt")


def train_svm(spark: SparkSession, root: str) -> DataFrame:
    return _train_and_score(spark, root, "svm")


def model_importance(spark: SparkSession, root: str, family: str = "random_forest") -> DataFrame:
    """Feature importances of a fitted tree model, highest first, top ten flagged."""
    prep = Prepared(spark, root)
    model = MD.fit(family, prep.part("train"), MODEL_FEATURES)
    rows = sorted(model.importances(), key=lambda kv: (-kv[1], kv[0]))
    data = [(f, v, i + 1, i < 10) for i, (f, v) in enumerate(rows)]
    return spark.createDataFrame(data, "feature string, importance double, rank int, top10 boolean")


# ------------------------------------------------------------------ cross-validation and tuning

def _weighted_f1(scored: DataFrame) -> float:
    """Support-weighted F1 of 0/1 predictions, from one pass that shuffles only four counts."""
    cell = lambda label, prediction: F.count_if((F.col("label") == label) & (F.col("prediction") == prediction))
    tn, fp, fn, tp = scored.agg(cell(0, 0), cell(0, 1), cell(1, 0), cell(1, 1)).first()
    f1 = lambda hit: 2 * hit / (2 * hit + fp + fn) if hit else 0.0
    return ((tn + fp) * f1(tn) + (fn + tp) * f1(tp)) / max(tn + fp + fn + tp, 1)


LOG = logging.getLogger(__name__)


def _folds(prep: Prepared, k: int = 5, seed: int = 7) -> DataFrame:
    """Rows with their fold, cached; a small training set lies in few partitions, since each costs every boosting round."""
    folded = SP.stratified_folds(prep.part("train"), KEY, "label", k, seed)
    return folded.coalesce(max(1, prep.part("train").count() // MD.ROWS_PER_PARTITION)).cache()


def cv_score(family: str, folded: DataFrame, params: dict | None, k: int = 5,
             parallelism: int = 5) -> list[tuple[int, int, float]]:
    """(fold, rows, weighted F1) of a setting fitted on the other folds; folds are fitted
    concurrently from driver threads, each fit being a distributed Spark job. Logistic
    regressions of all folds are fitted in the same passes."""
    ready = None
    if family == "logistic_regression":
        setting = params or MD.default_params(family)
        ready = MD.fit_logistic(folded, MODEL_FEATURES, [(setting, f) for f in range(k)])

    def one(f: int) -> tuple[int, int, float]:
        test = folded.where(F.col("fold") == f)
        model = ready[f] if ready else MD.fit(family, folded.where(F.col("fold") != f), MODEL_FEATURES, params)
        scored = model.score(test, ["label"])
        return f, test.count(), _weighted_f1(scored)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, k))) as pool:
        return sorted(pool.map(one, range(k)))


def cross_validate(spark: SparkSession, root: str, families: list[str] | None = None) -> DataFrame:
    """Mean support-weighted F1 of each family's default setting over five stratified folds."""
    families = families or ["logistic_regression", "random_forest", "gbt"]
    prep = Prepared(spark, root)
    folded = _folds(prep)
    rows = []
    for family in families:
        scores = cv_score(family, folded, None)
        rows += [(family, f, n, s) for f, n, s in scores]
        rows.append((family, -1, sum(n for _, n, _ in scores), sum(s for _, _, s in scores) / len(scores)))
    return spark.createDataFrame(rows, "family string, fold int, n_rows long, weighted_f1 double")


#: Steps of the search: how many settings take part, and their share of the training rows and of trees, rounds or iterations.
SEARCH_STEPS = ((20, 0.25, 0.1), (5, 0.5, 0.3), (2, 1.0, 1.0))
#: Boosting stops once a round lowers the loss on this share of the rows by less than 1 %.
STOPPING_SHARE = 0.1


def try_settings(family: str, folded: DataFrame, settings: list[dict], rows_share: float, budget: float,
                 k: int = 5, parallelism: int = 8) -> list[tuple[float, int | None] | None]:
    """For each setting the mean weighted F1 over all folds, and the boosting rounds run before its loss
    settled; None when a fit failed. Whole folds are scored, whatever share of the rows is fitted."""
    draw = F.pmod(F.xxhash64(F.lit("share"), *KEY), F.lit(10_000)) < int(10_000 * rows_share)
    train = folded.where(draw) if rows_share < 1 else folded

    stopping = {"validation_share": STOPPING_SHARE} if family == "gbt" else {}
    tasks = [(MD.with_budget(params, budget) | stopping, fold) for params in settings for fold in range(k)]
    ready = [None] * len(tasks)
    if family == "logistic_regression":
        try:
            ready = MD.fit_logistic(train, MODEL_FEATURES, tasks)
        except Exception:
            LOG.exception("%s failed", family)
            return [None] * len(settings)

    def one(task: tuple[dict, int], model: MD.FittedModel | None) -> tuple[float, int | None] | None:
        params, fold = task
        try:
            model = model or MD.fit(family, train.where(F.col("fold") != fold), MODEL_FEATURES, params)
            return _weighted_f1(model.score(folded.where(F.col("fold") == fold), ["label"])), model.rounds()
        except Exception:
            LOG.exception("%s failed with %s", family, params)
            return None

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(one, tasks, ready))
    out = []
    for n in range(len(settings)):
        scores = results[n * k:(n + 1) * k]
        whole = None not in scores
        rounds = [r for _, r in scores if r is not None] if whole else []
        out.append((sum(s for s, _ in scores) / k, round(sum(rounds) / len(rounds)) if rounds else None) if whole else None)
    return out


def search(family: str, folded: DataFrame, rng: random.Random, steps=SEARCH_STEPS) -> tuple[list[tuple], dict | None]:
    """Successive halving: many random settings get a small budget, and the best of them a larger one.

    Returns the trials as (number, setting, value, state) and the best setting for a refit on all
    rows. A value is that of the trial's last step; only trials of the last step are COMPLETE,
    those left behind are PRUNED. Of equal values the first trial is better.
    """
    settings = [MD.sample_params(family, rng) for _ in range(steps[0][0])]
    trials = {t: (None, "FAIL") for t in range(len(settings))}
    alive, rounds = list(trials), {}
    for n, rows_share, budget in steps:
        alive = alive[:n]
        for t, found in zip(alive, try_settings(family, folded, [settings[t] for t in alive], rows_share, budget)):
            trials[t] = (None, "FAIL") if found is None else (found[0], "PRUNED")
            rounds[t] = found and found[1]
        alive = sorted((t for t in alive if trials[t][0] is not None), key=lambda t: (-trials[t][0], t))
    for t in alive:
        trials[t] = (trials[t][0], "COMPLETE")
    best = None
    if alive:
        best = dict(settings[alive[0]], **({"n_estimators": rounds[alive[0]]} if rounds[alive[0]] else {}))
    return [(t, settings[t], *trials[t], t == alive[0] if alive else False) for t in trials], best


def tune_models(spark: SparkSession, root: str, seed: int = 42, out: str | None = None,
                families: list[str] | None = None, steps=SEARCH_STEPS) -> DataFrame:
    """Search the settings of each family by five-fold stratified weighted F1 and record every trial.

    The best setting is refitted on the whole train split and registered; boosting then runs for
    the rounds after which its loss settled in the folds. A seed gives the same trials
    on any machine. Trials are appended to the trial log of the input.
    """
    out = out or workspace(spark, "tuning", dataset_tag(root))
    registry = registry_path(spark, root)
    prep = Prepared(spark, root)
    folded = _folds(prep)
    rng = random.Random(seed)
    rows = []
    for family in families or TUNED_FAMILIES:
        trials, setting = search(family, folded, rng, steps)
        rows += [(family, t, MD.params_text(params), value, state, best) for t, params, value, state, best in trials]
        if setting is None:
            continue
        model = MD.fit(family, prep.part("train"), MODEL_FEATURES, setting)
        stamp = dt.datetime.now(dt.timezone.utc)
        model_id = f"{family}_{stamp:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}"
        path = os.path.join(registry, "models", model_id)
        save_model(spark, path, model, prep.vocab)
        value = next(value for _, _, value, _, best in trials if best)
        append_run_log(spark, registry, [(
            model_id, f"retention_{family}_tuned", family, "staging", stamp.replace(tzinfo=None),
            {"f1_score": float(value)}, MD.params_text(setting), MODEL_FEATURES, "tune_models", path, False)])
    schema = "family string, trial_number int, params map<string,string>, value double, state string, best boolean"
    result = spark.createDataFrame(rows, schema)
    files.append_table(result, os.path.join(out, "trials"))
    return result


def tune_holdout(spark: SparkSession, root: str, family: str = "logistic_regression", metric: str = "f1",
                 n_trials: int = 4, seed: int = 42, out: str | None = None) -> DataFrame:
    """Fit on the train split, score on the validation split; includes a fixed iteration sweep.

    Trials are appended to the holdout trial log of the input."""
    out = out or workspace(spark, "tuning_holdout", dataset_tag(root))
    prep = Prepared(spark, root)
    train, valid = prep.part("train"), prep.part("validation")
    rng = random.Random(seed)
    settings = []
    if family == "logistic_regression":
        settings += [dict(MD.default_params(family), max_iter=m) for m in (100, 200, 500, 1000)]
    settings += [MD.sample_params(family, rng) for _ in range(n_trials)]
    if family == "logistic_regression":
        models = MD.fit_logistic(train, MODEL_FEATURES, [(params, None) for params in settings])
    else:
        models = (MD.fit(family, train, MODEL_FEATURES, params) for params in settings)
    rows = []
    for t, (params, model) in enumerate(zip(settings, models)):
        scored = model.score(valid, ["label"])
        m = E.weighted_metrics(E.per_class(scored.withColumn("_all", F.lit(1)), ["_all"]), ["_all"]).first()
        value = float(m["accuracy"] if metric == "accuracy" else m["f1_score"])
        rows.append([family, t, MD.params_text(params), value])
    top = max(range(len(rows)), key=lambda i: (rows[i][3], -i))
    data = [tuple(r) + (i == top,) for i, r in enumerate(rows)]
    result = spark.createDataFrame(data, "family string, trial_number int, params map<string,string>, "
                                         "value double, best boolean")
    files.append_table(result, os.path.join(out, "trials"))
    return result


# ------------------------------------------------------------------ train and register

def registry_path(spark: SparkSession, root: str) -> str:
    return workspace(spark, "registry", dataset_tag(root))


RUN_LOG_SCHEMA = ("model_id string, model_name string, model_type string, stage string, registered_at timestamp, "
                  "performance_metrics map<string,double>, hyperparameters map<string,string>, "
                  "feature_columns array<string>, created_by string, path string, selected boolean")


def append_run_log(spark: SparkSession, registry: str, rows: list[tuple]) -> None:
    """Append run-log rows (one per registered model) to the registry."""
    files.append_table(spark.createDataFrame(rows, RUN_LOG_SCHEMA), os.path.join(registry, "run_log"))


def train_and_register(spark: SparkSession, root: str, families: list[str] | None = None,
                       registry: str | None = None) -> DataFrame:
    """Fit every family on the train split, evaluate on the test split, gate, select and register.

    All families are fitted at the same time, so that the short jobs of one fill the gaps of the others."""
    families = families or spec.MODEL_FAMILIES
    registry = registry or registry_path(spark, root)
    prep = Prepared(spark, root)
    train, test = prep.part("train"), prep.part("test")
    n_train, n_test = train.count(), test.count()
    stamp = dt.datetime.now(dt.timezone.utc)

    def one(family: str) -> tuple:
        model_id = f"{family}_{stamp:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}"
        try:
            model = MD.fit(family, train, MODEL_FEATURES)
            scored = model.score(test, ["label"]).withColumn("score", F.col("probability_class_1"))
            m = E.classification_metrics(scored.withColumn("_all", F.lit(1)), ["_all"]).first()
            metrics = {k: (float(m[k]) if m[k] is not None else None) for k in spec.METRICS}
            path = os.path.join(registry, "models", model_id)
            save_model(spark, path, model, prep.vocab)
        except Exception:
            LOG.exception("training %s failed", family)
            metrics, path = {k: None for k in spec.METRICS}, None
        gate = all(metrics[k] is not None and metrics[k] >= v for k, v in spec.GATE_MINIMUMS.items())
        return family, model_id, metrics, gate, path

    with ThreadPoolExecutor(max_workers=len(families)) as pool:
        results = list(pool.map(one, families))
    ranked = [r for r in results if r[2]["f1_score"] is not None]
    best = max(ranked, key=lambda r: (r[2]["f1_score"], -families.index(r[0]))) if ranked else None
    log_rows = [(mid, f"retention_{fam}", fam, "staging", stamp.replace(tzinfo=None), met,
                 MD.params_text(MD.default_params(fam)), MODEL_FEATURES, "train_and_register", path,
                 best is not None and mid == best[1])
                for fam, mid, met, gate, path in results]
    append_run_log(spark, registry, log_rows)
    data = [(fam, n_train, n_test, met["accuracy"], met["precision"], met["recall"], met["f1_score"],
             met["roc_auc"], gate, best is not None and mid == best[1]) for fam, mid, met, gate, path in results]
    return spark.createDataFrame(data, "model_type string, n_train long, n_test long, accuracy double, "
                                       "precision double, recall double, f1_score double, roc_auc double, "
                                       "passed_gate boolean, selected boolean")


def selected_model(spark: SparkSession, root: str) -> tuple[str, MD.FittedModel, dict]:
    """The most recently selected registered model for this input, training one if none exists."""
    log_path = os.path.join(registry_path(spark, root), "run_log")

    def newest():
        if files.exists(spark, log_path):
            return spark.read.parquet(log_path).where("selected AND path IS NOT NULL") \
                .orderBy(F.col("registered_at").desc(), F.col("model_id").desc()).first()

    chosen = newest()
    if chosen is None:
        train_and_register(spark, root)
        chosen = newest()
    if chosen is None:
        raise RuntimeError("no model passed training; nothing to score with")
    model, vocab = load_model(spark, chosen["path"])
    return chosen["model_id"], model, vocab


def score_rows(model: MD.FittedModel, vocab: dict, rows: DataFrame, model_id: str, keep: list[str]) -> DataFrame:
    """Scores of extract rows with frozen feature state; unseen categories get code -1."""
    scored = model.score(model_frame(rows, vocab), keep)
    return scored.select(*keep, F.lit(model_id).alias("model_id"), "prediction",
                         (1 - F.col("probability_class_1")).alias("probability_class_0"), "probability_class_1")


def batch_score(spark: SparkSession, root: str, snapshot=None, fmt: str = "parquet",
                out: str | None = None) -> DataFrame:
    """Score every customer of one extract (default the newest) with the selected model.

    Also checks the extract for mean shift against the training rows, writes the
    predictions and their summary, and writes rate, confidence and drift alerts.
    """
    out = out or run_folder(spark, "batch_score")
    model_id, model, vocab = selected_model(spark, root)
    ex = tables.extracts(spark, root)
    snapshot = snapshot if snapshot is not None else ex.agg(F.max(spec.SNAPSHOT)).first()[0]
    rows = latest_rows(ex.where(F.col(spec.SNAPSHOT) == F.lit(snapshot)))
    scores = score_rows(model, vocab, rows, model_id, KEY)
    files.write_predictions(scores, os.path.join(out, "predictions"), fmt)
    written = files.read_predictions(spark, os.path.join(out, "predictions"), scores.schema, fmt)

    training = clean.ingest_clean(split_rows(spark, root).where(F.col("split") == "train").select(*ex.columns))
    current = clean.ingest_clean(rows.select(*ex.columns))
    kinds = {c: "numeric" for c in ["tenure", "MonthlyCharges", "TotalCharges"]}
    shift = D.mean_shift(D.DriftFrame(training, current, kinds=kinds))
    as_log = written.withColumns({"scored_at": F.lit(snapshot).cast("timestamp"),
                                  "prediction_id": F.monotonically_increasing_id()})
    summary = SC.prediction_summary(as_log)
    files.write_table(summary.coalesce(1), os.path.join(out, "prediction_summary"))
    rate = SC.rate_anomaly(summary).where("alert").select(
        F.lit("prediction_rate").alias("kind"), "model_id", "severity",
        F.format_string("predicted churn rate %.3f", "positive_rate").alias("message"))
    low = SC.low_confidence(as_log).where("alert").select(
        F.lit("low_confidence").alias("kind"), "model_id", F.lit("warning").alias("severity"),
        F.format_string("low-confidence share %.3f", "low_share").alias("message"))
    drifted = shift.where("drifted").select(
        F.lit("data_drift").alias("kind"), F.lit(model_id).alias("model_id"), "severity",
        F.format_string("%s mean moved %.2f deviations", "column", "score").alias("message"))
    files.write_table(rate.unionByName(low).unionByName(drifted).coalesce(1), os.path.join(out, "alerts"))
    return written
