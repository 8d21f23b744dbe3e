"""Batch jobs of the modelling stage: splits, neighbours, SMOTE, forest fits and evaluation."""

from __future__ import annotations

import json
import logging
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import GROSS_MARGIN, KEY, risk_tier, round_half_even
from churnscope.operators import model as forest_model
from churnscope.operators import neighbours as near
from churnscope.operators import sampling
from churnscope.operators.model import FOREST_DEFAULTS
from churnscope.operators.value import VALUE_COLUMNS, value_rows
from churnscope.plans.changefeed import current_state
from churnscope.plans.inputs import load_customers, load_features
from churnscope.sources import exports
from churnscope.sources.releases import Releases
from churnscope.sources.tables import SUBSCRIBERS, job_dir, table_path

log = logging.getLogger(__name__)


def _rows(spark: SparkSession, data_dir: str):
    features, levels = load_features(spark, data_dir)
    rows, names = forest_model.feature_rows(features)
    return features, levels, rows.persist(), names


def stratified_split_job(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    _, _, rows, _ = _rows(spark, data_dir)
    return sampling.stratified_split(rows.select(KEY, "label"), "label", KEY, test_share, seed) \
        .select(KEY, "label", "is_test")


def stratified_folds_job(spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = 42) -> DataFrame:
    _, _, rows, _ = _rows(spark, data_dir)
    return sampling.stratified_folds(rows.select(KEY, "label"), "label", KEY, n_folds, seed) \
        .select(KEY, "label", "fold")


def _minority(rows: DataFrame, names: list[str]) -> DataFrame:
    return rows.where(F.col("label") == 1).select(KEY, *names)


def minority_neighbours_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    _, _, rows, names = _rows(spark, data_dir)
    return near.nearest_neighbours(_minority(rows, names), names, KEY, k)


def minority_neighbours_approx_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    _, _, rows, names = _rows(spark, data_dir)
    return near.approx_neighbours(_minority(rows, names), names, KEY, k)


def smote_rows_job(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    _, _, rows, names = _rows(spark, data_dir)
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    minority = _minority(rows, names)
    nbrs = near.nearest_neighbours(minority, names, KEY, k)
    return sampling.smote(minority, nbrs, names, counts.get(0, 0) - counts.get(1, 0), KEY, k, seed)


def fold_training_sets_job(spark: SparkSession, data_dir: str, n_folds: int = 5, k: int = 5,
                           seed: int = 42) -> DataFrame:
    """Each fold's training rows: originals of the other folds plus SMOTE rows built from them only.

    One row per (fold, training row): fold, row_id (customerID or synthetic
    id), is_synthetic, label and features.
    """
    _, _, rows, names = _rows(spark, data_dir)
    folded = sampling.stratified_folds(rows, "label", KEY, n_folds, seed).persist()
    shared = forest_model.shared_neighbours(rows, names, k)
    out = None
    for f in range(n_folds):
        train = folded.where(F.col("fold") != f).drop("fold")
        counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
        originals = train.select(F.lit(f).alias("fold"), F.col(KEY).alias("row_id"),
                                 F.lit(False).alias("is_synthetic"), "label",
                                 F.array(*[F.col(c) for c in names]).alias("features"))
        minority = _minority(train, names)
        nbrs = near.neighbours_within(shared, minority, names, KEY, k)
        synth = sampling.smote(minority, nbrs, names, counts.get(0, 0) - counts.get(1, 0), KEY, k, seed)
        synth = synth.select(F.lit(f).alias("fold"),
                             F.concat(F.lit(f"~synthetic-{f}-"), F.col("synthetic_id").cast("string")).alias("row_id"),
                             F.lit(True).alias("is_synthetic"), F.lit(1).alias("label"), "features")
        part = originals.unionByName(synth)
        out = part if out is None else out.unionByName(part)
    return out


def _fit_holdout(spark: SparkSession, data_dir: str, params: dict | None = None):
    features, levels, rows, names = _rows(spark, data_dir)
    params = {**FOREST_DEFAULTS, **(params or {})}
    model, split, test_scored = forest_model.holdout(rows, names, 0.2, **params)
    return features, levels, rows, names, model, split, test_scored


def model_scores_job(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Fit on the stratified 80% (oversampled) and score every feature row."""
    _, _, rows, names, model, _, _ = _fit_holdout(spark, data_dir, params)
    return forest_model.score(model, rows, names).select(KEY, "churn_probability", "prediction")


def cross_validation_job(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    _, _, rows, names = _rows(spark, data_dir)
    return forest_model.cross_validate(rows, names, 5, **{**FOREST_DEFAULTS, **(params or {})})


def holdout_metrics_job(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    *_, test_scored = _fit_holdout(spark, data_dir, params)
    return forest_model.holdout_metrics(test_scored)


def feature_importance_job(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    _, _, _, names, model, _, _ = _fit_holdout(spark, data_dir, params)
    # One number per feature column: bounded by the feature count.
    return spark.createDataFrame(forest_model.importances(model, names), "feature string, importance double")


def top_features(importance: DataFrame, n: int = 10) -> DataFrame:
    from pyspark.sql import Window

    order = [F.col("importance").desc(), F.col("feature").asc()]
    top = importance.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "feature",
                      round_half_even("importance", 4).alias("importance"))


def top_features_job(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    return top_features(feature_importance_job(spark, data_dir, params))


def save_model(spark: SparkSession, pipeline: PipelineModel, path: str) -> None:
    pipeline.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_round_trip_job(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Save the fitted forest with its levels, reload it and score every customer with both."""
    _, levels, rows, names, model, _, _ = _fit_holdout(spark, data_dir, params)
    pipeline = forest_model.scoring_pipeline(levels, names, model)
    path = f"{job_dir(spark, 'model_round_trip', data_dir)}/model"
    save_model(spark, pipeline, path)
    reloaded = load_model(path)
    base = load_customers(spark, data_dir)
    keep = F.col("tenure").isNotNull() & F.col("MonthlyCharges").isNotNull()
    before = forest_model.score_raw(pipeline, base.where(keep)).select(KEY, F.col("churn_probability").alias("score_before"))
    after = forest_model.score_raw(reloaded, base.where(keep)).select(KEY, F.col("churn_probability").alias("score_after"))
    return before.join(after, KEY)


def _metrics_document(cv: dict, holdout_row: dict, top: list[tuple[str, float]]) -> dict:
    return {
        "cross_validation": cv,
        "held_out_test_set": {
            "test_set_roc_auc": holdout_row["test_set_roc_auc"],
            "confusion_matrix": {"labels": ["No Churn", "Churn"],
                                 "matrix": [[holdout_row["tn"], holdout_row["fp"]],
                                            [holdout_row["fn"], holdout_row["tp"]]]},
            "precision_recall_f1": {
                name: {"precision": holdout_row[f"precision_{name}"], "recall": holdout_row[f"recall_{name}"],
                       "f1-score": holdout_row[f"f1_{name}"]}
                for name in ("no_churn", "churn")
            },
            "top_10_features": dict(top),
        },
    }


def evaluate_and_save(features: DataFrame, levels, folder: str, params: dict | None = None, n_folds: int = 5, test_share: float = 0.2) -> DataFrame:
    """Cross-validate, fit on the training part, write the metrics document and the model to ``folder``; one row of metrics."""
    spark = features.sparkSession
    params = {**FOREST_DEFAULTS, **(params or {})}
    rows, names = forest_model.feature_rows(features)
    rows = rows.persist()
    excluded = forest_model.excluded_count(features).first()["excluded_rows"]
    profile = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("label").cast("double")).alias("s")).first()
    shared = forest_model.shared_neighbours(forest_model.model_input(rows, names), names, params["k_neighbours"])
    validate = forest_model.in_session(spark, lambda: forest_model.cross_validate(rows, names, n_folds, neighbours=shared, **params).first().asDict())
    with ThreadPool(1) as pool:
        validation = pool.apply_async(validate)
        model, _, test_scored = forest_model.holdout(rows, names, test_share, neighbours=shared, **params)
        cv = validation.get()
    hold = forest_model.holdout_metrics(test_scored).first().asDict()
    imp = spark.createDataFrame(forest_model.importances(model, names), "feature string, importance double")
    top = [(r["feature"], r["importance"]) for r in top_features(imp).collect()]
    doc = _metrics_document(cv, hold, top)
    spark.createDataFrame([(json.dumps(doc, indent=2),)], "value string").coalesce(1).write.text(f"{folder}/model_metrics")
    save_model(spark, forest_model.scoring_pipeline(levels, names, model), f"{folder}/model")
    rows.unpersist()
    log.info("metrics %s", doc)
    row = (int(profile["n"]), int(excluded), len(names), float(profile["s"]), cv["n_folds"], cv["fold_scores"],
           cv["mean_roc_auc"], cv["std_roc_auc"], hold["test_set_roc_auc"], hold["tn"], hold["fp"], hold["fn"],
           hold["tp"])
    schema = ("n_rows bigint, excluded_rows bigint, n_features int, churn_share double, n_folds int, "
              "fold_scores array<double>, mean_roc_auc double, std_roc_auc double, test_set_roc_auc double, "
              "tn bigint, fp bigint, fn bigint, tp bigint")
    return spark.createDataFrame([row], schema)


def trained_models(spark: SparkSession, data_dir: str) -> Releases:
    """The models trained for a data folder, each with its metrics; a failed training leaves the last one in use."""
    return Releases(spark, job_dir(spark, "train_and_evaluate", data_dir))


def train_and_evaluate_job(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Cross-validate, fit on the 80% split, and release the metrics document together with the model."""
    models = trained_models(spark, data_dir)
    folder = models.new_folder()
    metrics = evaluate_and_save(*load_features(spark, data_dir), folder, params)
    models.publish(folder)
    return metrics


def metrics_document_job(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """The nested metrics document as one row of structs, also written as JSON."""
    train_and_evaluate_job(spark, data_dir, params)
    path = f"{trained_models(spark, data_dir).current()['folder']}/model_metrics"
    text = spark.read.text(path, wholetext=True)
    schema = ("struct<cross_validation: struct<n_folds: int, fold_scores: array<double>, mean_roc_auc: double, "
              "std_roc_auc: double>, held_out_test_set: struct<test_set_roc_auc: double, "
              "confusion_matrix: struct<labels: array<string>, matrix: array<array<bigint>>>, "
              "precision_recall_f1: map<string, map<string, double>>, top_10_features: map<string, double>>>")
    return text.select(F.from_json("value", schema).alias("doc")).select("doc.*")


def saved_model(spark: SparkSession, data_dir: str, params: dict | None = None) -> PipelineModel:
    """The forest that training saved for this data folder; without one, it is fitted and saved now."""
    models = trained_models(spark, data_dir)
    release = models.current()
    if release is None:
        _, levels, _, names, model, _, _ = _fit_holdout(spark, data_dir, params)
        folder = models.new_folder()
        save_model(spark, forest_model.scoring_pipeline(levels, names, model), f"{folder}/model")
        release = models.publish(folder)
    return load_model(f"{release['folder']}/model")


def value_export_path(spark: SparkSession, data_dir: str) -> str:
    """Where the dashboard finds the value table of the saved model."""
    return f"{job_dir(spark, 'score_and_export', data_dir)}/cltv_by_customer"


def score_and_export_job(spark: SparkSession, data_dir: str, params: dict | None = None, margin: float = GROSS_MARGIN) -> DataFrame:
    """Score every customer with the saved forest, build the value table and export it."""
    pipeline = saved_model(spark, data_dir, params)
    base = load_customers(spark, data_dir).persist()
    probs = forest_model.score_raw(pipeline, base).select(KEY, "churn_probability")
    values = value_rows(base, probs, margin).persist()
    exports.write_csv(values, value_export_path(spark, data_dir))
    from churnscope.plans.valuation import report_tiers

    report_tiers(values)
    return values


def full_retention_run_job(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Reports, features, training and scoring in order; returns one row per stage with its output size."""
    from churnscope.plans.reporting import build_feature_table_job, descriptive_reports_job

    stages = []
    stages.append(("descriptive_reports", descriptive_reports_job(spark, data_dir).count()))
    stages.append(("build_feature_table", build_feature_table_job(spark, data_dir).count()))
    stages.append(("train_and_evaluate", train_and_evaluate_job(spark, data_dir, params).count()))
    stages.append(("score_and_export", score_and_export_job(spark, data_dir, params).count()))
    return spark.createDataFrame([(i + 1, n, c) for i, (n, c) in enumerate(stages)],
                                 "step int, stage string, output_rows bigint")


def rescore_current_customers_job(spark: SparkSession, data_dir: str, params: dict | None = None, margin: float = GROSS_MARGIN) -> DataFrame:
    """Score all current customers with the saved forest and refresh the exported value table.

    ``previous_risk_tier`` is the tier that the same forest gives the customer's
    record in the export, before any change; null if there is no trusted one.
    """
    pipeline = saved_model(spark, data_dir, params)
    current = current_state(spark, data_dir).persist()
    before = forest_model.score_raw(pipeline, load_customers(spark, data_dir)).select(KEY, risk_tier("churn_probability").alias("previous_risk_tier"))
    values = value_rows(current, forest_model.score_raw(pipeline, current), margin).join(before, KEY, "left").persist()
    exports.write_csv(values.select(VALUE_COLUMNS), value_export_path(spark, data_dir))
    return values


def dashboard_from_csv(spark: SparkSession, csv_path: str, margin: float = GROSS_MARGIN, params: dict | None = None, multi_line: bool = True) -> DataFrame:
    """Take a company's own CSV export through reports, features, training and scoring; returns the value table.

    Columns are found by their header names; an empty field is a missing value.
    Everything the single jobs write is written for this export too. Set
    ``multi_line`` to false if no value holds a line break; large files are then read in parallel.
    """
    from churnscope.plans.reporting import build_feature_table_job, descriptive_reports_job

    data_dir = job_dir(spark, "csv_exports", csv_path)
    exports.write_parquet(exports.read_export_csv(spark, csv_path, null_tokens=[""], multi_line=multi_line), table_path(data_dir, SUBSCRIBERS))
    descriptive_reports_job(spark, data_dir)
    build_feature_table_job(spark, data_dir)
    train_and_evaluate_job(spark, data_dir, params)
    return score_and_export_job(spark, data_dir, params, margin)


def compare_churn_models(spark: SparkSession, feature_path: str, num_trees: int = 300, boosting_rounds: int = 20, seed: int = 42) -> DataFrame:
    """Cross-validated ROC-AUC of two forests and boosted trees on a stored feature table, best first in ``rank``."""
    features, _ = exports.read_feature_table(spark, feature_path)
    rows, names = forest_model.feature_rows(features)
    rows = rows.persist()
    leaf = FOREST_DEFAULTS["min_rows_per_leaf"]
    learners = {
        "forest": forest_model.forest(num_trees, 10, leaf, seed),
        "forest_shallow": forest_model.forest(num_trees, 5, leaf, seed),
        "boosted_trees": GBTClassifier(labelCol="label", maxIter=boosting_rounds, maxDepth=4, stepSize=0.2, minInstancesPerNode=leaf, seed=seed),
    }
    scores = forest_model.fold_aucs(rows, names, learners, seed=seed)
    mean = lambda name: sum(x or 0.0 for x in scores[name]) / len(scores[name])
    ranked = sorted(learners, key=lambda name: (-mean(name), name))
    count = rows.count()
    rows.unpersist()
    return spark.createDataFrame(
        [(name, count, len(names), *forest_model.summary(scores[name]), rank) for rank, name in enumerate(ranked, 1)],
        "candidate string, n_rows bigint, n_features int, fold_scores array<double>, mean_roc_auc double, std_roc_auc double, rank int")
