"""The class-balanced random forest: SMOTE inside each fit, cross-validation, hold-out metrics.

Oversampling happens only inside :func:`fit_forest`, on the rows it is given
to train on, so synthetic customers never reach validation, test or scoring
data. The saved model is a ``PipelineModel`` of the feature encoder (with its
learned levels), the vector assembler and the forest, so it scores raw
exports directly.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np

from pyspark import inheritable_thread_target, keyword_only
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import KEY, LABEL, round_half_even
from churnscope.operators import features as feat
from churnscope.operators.forest import Forest
from churnscope.operators.metrics import confusion_counts, roc_auc, with_prediction
from churnscope.operators.neighbours import nearest_neighbours, neighbours_within
from churnscope.operators.sampling import smote, stratified_folds, stratified_split
from churnscope.sources.tables import ensure_checkpoint_dir

FOREST_DEFAULTS = dict(num_trees=300, max_depth=10, min_rows_per_leaf=5, seed=42, k_neighbours=5)
# Training rows per partition. Learners such as boosted trees send statistics of all open nodes from every partition,
# however few its rows are, so large tables get larger partitions instead of more.
ROWS_PER_PARTITION = 4_000
SMALL_PARTITIONS = 24
ROWS_PER_LARGE_PARTITION = 100_000
PARALLEL_FITS = 5
# Neighbours kept beyond those that a fit needs, as some lie outside its training part. Where a fifth
# of the rows is left out, about one row in 100,000 lacks neighbours and is searched again.
SPARE_NEIGHBOURS = 10


def feature_rows(features: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows fit for training and their feature names.

    Features become doubles and the label ``label``; rows missing tenure or
    monthly charges are left out (see :func:`excluded_count`).
    """
    names = feat.feature_names(features)
    keep = F.col("tenure").isNotNull() & F.col("MonthlyCharges").isNotNull()
    rows = features.where(keep).select(
        KEY, F.col(LABEL).cast("int").alias("label"), *[F.col(c).cast("double").alias(c) for c in names])
    return rows, names


def excluded_count(features: DataFrame) -> DataFrame:
    return features.agg(F.count_if(F.col("tenure").isNull() | F.col("MonthlyCharges").isNull())
                        .cast("long").alias("excluded_rows"))


class FeatureEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Raw export rows to the feature table, with levels fixed at fit time.

    A level never seen in training encodes as zeros in every dummy of its column.
    """

    levels_json = Param(Params._dummy(), "levels_json", "learned category levels as JSON",
                        typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, levels_json: str = "{}"):
        super().__init__()
        self._setDefault(levels_json="{}")
        self._set(**self._input_kwargs)

    def levels(self) -> feat.Levels:
        return feat.Levels.from_json(json.loads(self.getOrDefault(self.levels_json)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return model_input(feat.feature_table(dataset, self.levels()))


def model_input(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Missing feature values read as 0 by the forest, in fitting and scoring alike.

    The forest accepts no missing values; rows missing tenure or monthly
    charges are left out before this, so in practice only flags such as
    ``SeniorCitizen`` can still be missing.
    """
    names = names if names is not None else feat.feature_names(df)
    return df.fillna(0, subset=names)


def forest(num_trees: int, max_depth: int, min_rows_per_leaf: int, seed: int, features_col: str = "features") -> Forest:
    """Gini forest with bootstrap and floor(sqrt(features)) candidates per split."""
    return Forest(featuresCol=features_col, labelCol="label", numTrees=num_trees, maxDepth=max_depth,
                  minInstancesPerNode=min_rows_per_leaf, seed=seed)


def shared_neighbours(rows: DataFrame, names: list[str], k: int) -> DataFrame:
    """One neighbour search over all minority rows, for any number of fits on parts of ``rows``.

    Fewer than k + 1 minority rows give an error, as they do in a single fit.
    """
    minority = rows.where(F.col("label") == 1).select(KEY, *names)
    found = nearest_neighbours(minority, names, KEY, max(k, min(k + SPARE_NEIGHBOURS, minority.count() - 1)))
    ensure_checkpoint_dir(rows.sparkSession)
    return found.checkpoint()


def training_partitions(n_rows: int) -> int:
    """How many partitions the training rows get."""
    return max(min(1 + n_rows // ROWS_PER_PARTITION, SMALL_PARTITIONS), 1 + n_rows // ROWS_PER_LARGE_PARTITION)


def oversampled(train: DataFrame, names: list[str], k: int, seed: int, neighbours: DataFrame | None = None) -> DataFrame:
    """Training rows plus SMOTE rows that balance the classes, as (label, features vector).

    ``neighbours`` from :func:`shared_neighbours` over a wider table saves the search; the rows are the same.
    """
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_pos, n_neg = counts.get(1, 0), counts.get(0, 0)
    originals = train.select("label", F.array(*[F.col(c) for c in names]).alias("_x"), F.col(KEY).alias("_id"))
    if n_neg <= n_pos:
        rows = originals
    else:
        minority = train.where(F.col("label") == 1).select(KEY, *names)
        near = nearest_neighbours(minority, names, KEY, k) if neighbours is None else neighbours_within(neighbours, minority, names, KEY, k)
        synth = smote(minority, near, names, n_neg - n_pos, KEY, k, seed)
        rows = originals.unionByName(synth.select(
            F.lit(1).alias("label"), F.col("features").alias("_x"),
            F.concat(F.lit("~synthetic-"), F.col("synthetic_id").cast("string")).alias("_id")))
    # The layout follows the row count alone, so the fitted forest does not depend on the cluster.
    parts = training_partitions(max(2 * n_neg, n_pos + n_neg))
    return rows.repartition(parts, "_id").sortWithinPartitions("_id") \
        .select("label", array_to_vector("_x").alias("features"))


def fit_forest(train: DataFrame, names: list[str], num_trees: int = 300, max_depth: int = 10,
               min_rows_per_leaf: int = 5, seed: int = 42, k_neighbours: int = 5, neighbours: DataFrame | None = None):
    """Oversample the given training rows, then fit the forest on them only."""
    # The forest reads its input several times (ends, sample, packing): materialise it once.
    data = oversampled(model_input(train, names), names, k_neighbours, seed, neighbours).persist()
    try:
        data.count()
        return forest(num_trees, max_depth, min_rows_per_leaf, seed).fit(data)
    finally:
        data.unpersist()


class SmoteForestClassifier(Estimator, HasFeaturesCol, HasLabelCol, HasSeed):
    """MLlib estimator: SMOTE on the rows passed to ``fit``, then a random forest.

    ``transform`` of the fitted model never oversamples, so it can sit in a
    ``Pipeline`` or ``CrossValidator`` without synthetic rows reaching
    validation or scoring data. ``featuresCol`` is a vector column; the key
    column only orders the synthetic draws.
    """

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", typeConverter=TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "maximum depth", typeConverter=TypeConverters.toInt)
    minInstancesPerNode = Param(Params._dummy(), "minInstancesPerNode", "minimum rows per leaf",
                                typeConverter=TypeConverters.toInt)
    kNeighbours = Param(Params._dummy(), "kNeighbours", "SMOTE neighbours", typeConverter=TypeConverters.toInt)
    keyCol = Param(Params._dummy(), "keyCol", "row key column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, featuresCol: str = "features", labelCol: str = "label", keyCol: str = KEY,
                 numTrees: int = 300, maxDepth: int = 10, minInstancesPerNode: int = 5, kNeighbours: int = 5,
                 seed: int = 42):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", keyCol=KEY, numTrees=300, maxDepth=10,
                         minInstancesPerNode=5, kNeighbours=5, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        get = self.getOrDefault
        feats = vector_to_array(F.col(get(self.featuresCol)))
        size = len(dataset.select(get(self.featuresCol)).first()[0])
        names = [f"_f{i}" for i in range(size)]
        rows = dataset.select(F.col(get(self.keyCol)).alias(KEY), F.col(get(self.labelCol)).cast("int").alias("label"),
                              *[feats[i].alias(n) for i, n in enumerate(names)])
        return fit_forest(rows, names, get(self.numTrees), get(self.maxDepth), get(self.minInstancesPerNode),
                          get(self.seed), get(self.kNeighbours))


def score(model, rows: DataFrame, names: list[str]) -> DataFrame:
    """Adds ``churn_probability`` (probability of label 1) and ``prediction`` (p > 0.5)."""
    assembled = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep") \
        .transform(model_input(rows, names))
    out = model.transform(assembled)
    p = vector_to_array("probability")[1]
    return out.withColumn("churn_probability", p).drop("features", "rawPrediction", "probability", "prediction") \
        .withColumn("prediction", (F.col("churn_probability") > 0.5).cast("int"))


def scoring_pipeline(levels: feat.Levels, names: list[str], model) -> PipelineModel:
    """Encoder, assembler and forest as one model that scores raw exports."""
    encoder = FeatureEncoder(levels_json=json.dumps(levels.to_json()))
    assembler = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep")
    return PipelineModel(stages=[encoder, assembler, model])


def score_raw(pipeline: PipelineModel, raw: DataFrame) -> DataFrame:
    """Score raw customer rows: customerID, churn_probability, prediction."""
    out = pipeline.transform(raw)
    p = vector_to_array("probability")[1]
    return out.select(KEY, p.alias("churn_probability"), (p > 0.5).cast("int").alias("prediction"))


def in_session(spark, work: Callable) -> Callable:
    """``work`` with this session, and so its settings, active in whatever thread runs it."""

    def run(*args):
        spark.createDataFrame([(0,)], "x int")
        return work(*args)

    return inheritable_thread_target(spark)(run)


def fold_aucs(rows: DataFrame, names: list[str], learners: dict[str, Estimator], n_folds: int = 5, seed: int = 42,
              k_neighbours: int = 5, neighbours: DataFrame | None = None) -> dict[str, list[float | None]]:
    """Exact ROC-AUC of every learner on every fold (null if the fold lacks a class).

    Each learner is fitted on the other folds, which are oversampled by
    themselves, once for all learners, and scores the fold's original rows.
    All folds share one neighbour search, given or made here.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    folded = stratified_folds(rows, "label", KEY, n_folds, seed).persist()
    folded.count()
    if neighbours is None:
        neighbours = shared_neighbours(model_input(folded, names), names, k_neighbours)

    def fit_fold(fold: int) -> DataFrame:
        train = model_input(folded.where(F.col("fold") != fold).drop("fold"), names)
        data = oversampled(train, names, k_neighbours, seed, neighbours).persist()
        held_out = folded.where(F.col("fold") == fold)
        try:
            data.count()
            scored = [score(learner.copy().fit(data), held_out, names).select(F.lit(name).alias("learner"), "fold", "label", F.col("churn_probability").alias("p"))
                      for name, learner in learners.items()]
            # A written table: otherwise the fitted trees would travel with every task that reads the scores.
            return reduce(DataFrame.unionByName, [s.checkpoint() for s in scored])
        finally:
            data.unpersist()

    # The fits are independent, and one alone leaves most of the cluster idle between its many short jobs.
    with ThreadPool(min(n_folds, PARALLEL_FITS)) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(in_session(spark, fit_fold), range(n_folds)))
    found = {(r["learner"], r["fold"]): r["roc_auc"] for r in roc_auc(scored, "label", "p", ["learner", "fold"]).collect()}
    folded.unpersist()
    return {name: [found.get((name, fold)) for fold in range(n_folds)] for name in learners}


def summary(scores: list[float | None]) -> tuple[list[float | None], float | None, float | None]:
    """Fold scores, their mean and their population standard deviation, each rounded half to even to 4 places."""
    values = np.array([np.nan if x is None else x for x in scores], dtype=float)
    rounded = lambda x: None if np.isnan(x) else float(np.rint(x * 1e4) / 1e4)
    return [rounded(x) for x in values], rounded(values.mean()), rounded(values.std())


def cross_validate(rows: DataFrame, names: list[str], n_folds: int = 5, neighbours: DataFrame | None = None, **params) -> DataFrame:
    """Fold AUCs of forests fit on the other folds (oversampled there only).

    One row: n_folds, fold_scores, mean_roc_auc, std_roc_auc (population),
    all rounded half to even to 4 places after computing.
    """
    chosen = {**FOREST_DEFAULTS, **params}
    k_neighbours = chosen.pop("k_neighbours")
    scores = fold_aucs(rows, names, {"forest": forest(**chosen)}, n_folds, chosen["seed"], k_neighbours, neighbours)
    return rows.sparkSession.createDataFrame(
        [(n_folds, *summary(scores["forest"]))],
        "n_folds int, fold_scores array<double>, mean_roc_auc double, std_roc_auc double")


def holdout(rows: DataFrame, names: list[str], test_share: float = 0.2, **params):
    """Fit on the stratified training part; return (model, split rows, scored hold-out rows)."""
    seed = params.get("seed", 42)
    split = stratified_split(rows, "label", KEY, test_share, seed).persist()
    model = fit_forest(split.where(~F.col("is_test")).drop("is_test"), names, **params)
    # Several metrics read these rows; the fitted trees would travel with each of their tasks.
    ensure_checkpoint_dir(rows.sparkSession)
    test_scored = score(model, split.where(F.col("is_test")), names).select(KEY, "label", "churn_probability", "prediction").checkpoint()
    return model, split, test_scored


def holdout_metrics(test_scored: DataFrame) -> DataFrame:
    """test_set_roc_auc, the four counts and per-class precision, recall and F1."""
    from churnscope.operators.metrics import class_report_columns

    scored = test_scored.select("label", F.col("churn_probability").alias("p"))
    auc = roc_auc(scored).select(round_half_even("roc_auc", 4).alias("test_set_roc_auc"))
    counts = confusion_counts(with_prediction(scored))
    wide = counts.select("tn", "fp", "fn", "tp", *class_report_columns())
    return auc.withColumn("_one", F.lit(1)).join(wide.withColumn("_one", F.lit(1)), "_one").drop("_one")


def importances(model, names: list[str]) -> list[tuple[str, float]]:
    """Impurity importance per feature name (sums to 1)."""
    values = model.featureImportances.toArray().tolist()
    return list(zip(names, [float(v) for v in values]))


__all__ = [
    "FOREST_DEFAULTS", "FeatureEncoder", "SmoteForestClassifier", "cross_validate", "excluded_count", "feature_rows",
    "fit_forest", "holdout", "holdout_metrics", "importances", "score", "score_raw", "scoring_pipeline",
]
