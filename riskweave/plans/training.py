"""The training run: split, oversample, standardize, fit four classifiers, compare.

Order matters and follows the run it reproduces: prepare the borrower table,
split it 75/25 by label, oversample the training part only (the test rows
never reach a fit), standardize on the resampled rows for the linear and
neighbour models, and leave the tree models on unscaled features.

The resampled table is written once below the shared folder and every fit of
a run reads that copy, so all models see the same rows and lineage is cut.
"""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.operators import metrics, models
from riskweave.operators import neighbors as nn
from riskweave.operators import trees as tree_ops
from riskweave.operators.boosting import Boosting, fit_boosted_models, fit_boosted_trees
from riskweave.operators.borrowers import income_median, prepare_batch, refit_caps
from riskweave.operators.forest import fit_random_forest
from riskweave.operators.sampling import draw, rank_within, smote, stratified_split
from riskweave.operators.scaling import fit_standardization, standardize, stats_frame
from riskweave.plans.borrowers import (
    PREPARATION_VERSION, Preparation, batch_inputs, caps_frame, load_batch, load_training, prepare,
)
from riskweave.plans.ensemble import load_ensemble, load_trees, predict, score, write_scores
from riskweave.schema import CAPPED_COLUMNS, MODEL_FEATURES
from riskweave.session import cut_lineage, job_dir, source_dir
from riskweave.sources import snapshots
from riskweave.sources.reuse import built_once
from riskweave.sources.tables import table_path

log = logging.getLogger("riskweave")
FEATURES = list(MODEL_FEATURES)
SEED = 42


@dataclass
class Split:
    prep: Preparation
    table: DataFrame  # id, label, 14 features, split
    train_counts: dict
    test_counts: dict


def split(spark: SparkSession, data_dir: str, prep: Preparation | None = None) -> Split:
    prep = prep or prepare(spark, data_dir)
    labelled = stratified_split(prep.table, prep.prepared_labels, 0.25, SEED)
    out = job_dir(spark, "holdout_split", fresh=True)
    labelled.write.parquet(out)
    table = spark.read.parquet(out)
    counts = table.groupBy("split", "label").count().collect()
    train = {r["label"]: r["count"] for r in counts if r["split"] == "train"}
    test = {r["label"]: r["count"] for r in counts if r["split"] == "test"}
    log.info("split: train %s, test %s", train, test)
    return Split(prep, table, train, test)


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 75/25 split of the prepared borrowers that keeps label proportions."""
    return split(spark, data_dir).table.select("id", "label", "split")


@dataclass
class Resampled:
    split: Split
    table: DataFrame  # id, label, is_synthetic, 14 double features
    counts: dict


def resample(spark: SparkSession, data_dir: str, sp: Split | None = None) -> Resampled:
    sp = sp or split(spark, data_dir)
    train = sp.table.where(F.col("split") == "train")
    balanced = smote(train, FEATURES, sp.train_counts, k=5, seed=SEED)
    out = job_dir(spark, "resampled_training", fresh=True)
    balanced.write.parquet(out)
    table = spark.read.parquet(out)
    counts = {r["label"]: r["count"] for r in table.groupBy("label").count().collect()}
    log.info("after oversampling: %s", counts)
    return Resampled(sp, table, counts)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training split balanced with synthetic minority rows."""
    return resample(spark, data_dir).table


def class_counts_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label frequencies raw, prepared, in each split and after oversampling."""
    res = resample(spark, data_dir)
    sp = res.split
    stages = [
        ("raw", sp.prep.raw_labels), ("prepared", sp.prep.prepared_labels),
        ("test", sp.test_counts), ("train", sp.train_counts), ("resampled", res.counts),
    ]
    rows = [(s, int(c), int(n)) for s, counts in stages for c, n in sorted(counts.items()) if c is not None]
    return spark.createDataFrame(rows, "stage string, label int, n bigint")


def feature_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of each feature over the prepared borrowers."""
    stats = fit_standardization(prepare(spark, data_dir).table, FEATURES)
    return stats_frame(spark, stats)


def _coefficients(spark, model) -> DataFrame:
    coef = model.coefficients.toArray().tolist()
    rows = [(f, i, float(c)) for i, (f, c) in enumerate(zip(FEATURES, coef))]
    rows.append(("(intercept)", -1, float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, position int, coefficient double")


def logistic_regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unique optimum of the L2-regularised logistic regression on standardized borrowers."""
    prep = prepare(spark, data_dir)
    stats = fit_standardization(prep.table, FEATURES)
    scaled = standardize(prep.table, stats)
    model = models.fit_logistic_regression(scaled, FEATURES, n_rows=prep.prepared_rows, max_iter=10_000,
                                           tol=1e-12)
    return _coefficients(spark, model)


def _scaled_sides(res: Resampled):
    stats = fit_standardization(res.table, FEATURES)
    train = standardize(res.table, stats)
    test = standardize(res.split.table.where(F.col("split") == "test"), stats)
    return train, test


def _lr_scores(res: Resampled) -> DataFrame:
    train, test = _scaled_sides(res)
    model = models.fit_logistic_regression(train, FEATURES, n_rows=sum(res.counts.values()))
    return models.positive_probability(model, test, FEATURES)


def _rf_scores(res: Resampled) -> DataFrame:
    forest = tree_ops.TreeEnsemble.from_node_table(fit_random_forest(res.table, FEATURES), FEATURES)
    test = tree_ops.spread(res.split.table.where(F.col("split") == "test"))
    return test.select("id", "label", (forest.margin() / len(forest.trees)).alias("probability"))


def _boosted_scores(spark: SparkSession, data_dir: str, res: Resampled, settings: Boosting) -> DataFrame:
    _, ensemble, _ = load_trained(spark, trained_model(spark, data_dir, settings, res))
    test = res.split.table.where(F.col("split") == "test")
    return predict(test, ensemble).select("id", "label", "probability")


def _knn_scores(res: Resampled, k: int = 15) -> DataFrame:
    train, test = _scaled_sides(res)
    refs = train.select("id", "label", F.array(*FEATURES).alias("x"))
    queries = test.select("id", F.array(*FEATURES).alias("x"))
    neighbours = nn.nearest_neighbours(queries, refs, k, query_id="id", reference_id="id", carry=("label",))
    votes = nn.inverse_distance_vote(neighbours)
    return test.select("id", "label").join(votes.withColumnRenamed("qid", "id"), "id")


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularised logistic regression fitted on resampled rows, scored on the test rows."""
    return _lr_scores(resample(spark, data_dir))


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest fitted on resampled rows, scored on the test rows."""
    return _rf_scores(resample(spark, data_dir))


def boosted_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees fitted on resampled rows, scored on the test rows."""
    return _boosted_scores(spark, data_dir, resample(spark, data_dir), Boosting())


def knn_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-nearest-neighbour vote of resampled rows for every test row."""
    return _knn_scores(resample(spark, data_dir))


def train_and_compare_models(spark: SparkSession, data_dir: str, *, settings: Boosting = Boosting()) -> DataFrame:
    """Held-out ROC AUC of the four classifiers; the boosted model is saved."""
    res = resample(spark, data_dir)
    scored = {
        "Logistic Regression": _lr_scores(res),
        "Random Forest": _rf_scores(res),
        "Boosted Trees": _boosted_scores(spark, data_dir, res, settings),
        "KNN": _knn_scores(res),
    }
    every = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("model"), "label", "probability") for name, df in scored.items()],
    )
    return metrics.roc_auc(every, by=["model"]).select(
        "model", "auc", metrics.auc_verdict(F.col("auc")).alias("verdict"),
        F.lit(sum(res.split.test_counts.values())).cast("long").alias("test_rows"),
    )


def tune_boosted_model(
    spark: SparkSession, data_dir: str, *, depths: tuple[int, ...] = (2, 4, 6), folds: int = 3,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Cross-validated ROC AUC of the boosted model at several depth limits.

    Only training rows of the split take part. Each fold is scored by models
    that were fitted on the other folds, oversampled without it. A model that
    is far better on the rows it was fitted on (``fitted_auc``) overfits.
    """
    sp = split(spark, data_dir)
    train = sp.table.where(F.col("split") == "train")
    ranked = rank_within(train, "label", draw(SEED, "fold", F.col("id")), "id", sum(sp.train_counts.values()))
    dealt = cut_lineage(ranked.select("id", "label", *FEATURES, (F.col("rank") % folds).cast("int").alias("fold")))
    counts = {(r.fold, r.label): r["count"] for r in dealt.groupBy("fold", "label").count().collect()}
    balanced = []
    for fold in range(folds):
        others: dict = {}
        for (own, label), n in counts.items():
            if own != fold:
                others[label] = others.get(label, 0) + n
        rows = smote(dealt.where(F.col("fold") != fold), FEATURES, others, k=5, seed=SEED)
        balanced.append(rows.withColumn("fold", F.lit(fold)))
    models = [(fold, replace(settings, depth=depth)) for depth in depths for fold in range(folds)]
    fitted = fit_boosted_models(cut_lineage(reduce(DataFrame.unionByName, balanced)), FEATURES, models, group="fold")
    margins = F.array(*[
        F.struct(
            F.lit(own.depth).alias("depth"), F.lit(fold).alias("model"),
            tree_ops.TreeEnsemble.from_node_table(nodes, FEATURES).margin().alias("margin"),
        )
        for (fold, own), nodes in zip(models, fitted)
    ])
    scored = tree_ops.spread(dealt).select("label", "fold", F.inline(margins)).withColumn("held", F.col("fold") == F.col("model"))
    auc = metrics.roc_auc(scored, score="margin", by=["depth", "model", "held"])
    held = F.when(F.col("held"), F.col("auc"))
    by_depth = auc.groupBy("depth").agg(
        F.avg(held).alias("mean_auc"), F.min(held).alias("min_auc"), F.avg(F.when(~F.col("held"), F.col("auc"))).alias("fitted_auc")
    )
    best_first = Window.partitionBy().orderBy(F.desc("mean_auc"), "depth")  # one row per depth
    return by_depth.withColumn("chosen", F.row_number().over(best_first) == 1)


def trained_model(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting(), res: Resampled | None = None
) -> str:
    """Folder of the boosted model of this borrower history; it is trained and saved if no finished one exists.

    It holds the node table, the scoring caps and, written last, the feature
    order. Models of other settings have folders of their own.
    """

    def train(folder: str) -> None:
        fit_boosted_trees((res or resample(spark, data_dir)).table, FEATURES, settings).write.parquet(f"{folder}/nodes")
        caps_frame(spark, refit_caps(load_training(spark, data_dir))).write.parquet(f"{folder}/caps")
        order = spark.createDataFrame(list(enumerate(FEATURES)), "position int, feature string")
        order.write.parquet(f"{folder}/features")

    name = "-".join(f"{value:g}" for value in (PREPARATION_VERSION, *astuple(settings)))
    return built_once(spark, f"boosted_trees/{name}", [table_path(data_dir, "borrower_train")], "features", train)


def load_trained(spark: SparkSession, folder: str) -> tuple[DataFrame, tree_ops.TreeEnsemble, dict]:
    """(node table, ensemble, scoring caps) of a saved boosted model."""
    order = [r["feature"] for r in spark.read.parquet(f"{folder}/features").orderBy("position").collect()]
    caps = {r["column_name"]: r["cap"] for r in spark.read.parquet(f"{folder}/caps").collect()}
    nodes = spark.read.parquet(f"{folder}/nodes")
    return nodes, tree_ops.TreeEnsemble.from_node_table(nodes, order), caps


def train_and_save_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved boosted model, or train and save it; returns it as a node table."""
    return load_trained(spark, trained_model(spark, data_dir))[0]


def score_batch_with_trained_model(
    spark: SparkSession, data_dir: str, *, settings: Boosting = Boosting()
) -> DataFrame:
    """Every unlabelled borrower scored by the saved boosted model; writes Id,Probability CSV."""
    _, ensemble, caps = load_trained(spark, trained_model(spark, data_dir, settings))
    batch = load_batch(spark, data_dir)
    rows = prepare_batch(batch, caps, income_median(batch, caps))
    return write_scores(spark, score(rows, ensemble), source_dir(spark, "trained_model_scores", data_dir))


def evaluate_trained_model(spark: SparkSession, data_dir: str, *, settings: Boosting = Boosting()) -> DataFrame:
    """AUC, confusion matrix, class report and feature importances of the saved boosted model on the test rows."""
    nodes, ensemble, _ = load_trained(spark, trained_model(spark, data_dir, settings))
    test = split(spark, data_dir).table.where(F.col("split") == "test")
    scored = cut_lineage(predict(test, ensemble))

    def section(df: DataFrame, name: str, item, values: dict) -> DataFrame:
        each = F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), v.cast("double").alias("value")) for m, v in values.items()
        ]))
        return df.select(F.lit(name).alias("section"), item.cast("string").alias("item"), each)

    cells = metrics.confusion_matrix(scored)
    per_actual = cells.groupBy("actual").agg(
        *[F.sum(F.when(F.col("predicted") == p, F.col("n"))).alias(f"predicted_{p}") for p in (0, 1)]
    )
    report = metrics.classification_report(cells)
    parts = [
        section(metrics.roc_auc(scored), "auc", F.lit("test"), {"auc": F.col("auc")}),
        section(per_actual, "confusion", F.col("actual"),
                {m: F.col(m) for m in ("predicted_0", "predicted_1")}),
        section(report, "report", F.col("name"),
                {m: F.col(m) for m in ("precision", "recall", "f1", "support")}).where("value IS NOT NULL"),
        section(tree_ops.feature_importance(nodes), "importance", F.col("feature"), {"gain": F.col("importance")}),
    ]
    return reduce(DataFrame.unionByName, parts)


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test rows of the split scored by the stored ensemble.

    Their ROC points, AUC and confusion counts are published as tables of
    the same names below the job's output folder, beside the scores.
    """
    test = split(spark, data_dir).table.where(F.col("split") == "test")
    out = source_dir(spark, "holdout_evaluation", data_dir)
    result = spark.read.parquet(
        snapshots.write_next(spark, predict(test, load_ensemble(spark, data_dir)), f"{out}/scores")
    )
    for name, measure in {
        "roc_points": metrics.roc_curve, "auc": metrics.roc_auc, "confusion": metrics.confusion_matrix
    }.items():
        snapshots.write_next(spark, measure(result), f"{out}/{name}")
    return result


def knn_score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch borrower scored by its 15 nearest prepared borrowers (exact)."""
    prep = prepare(spark, data_dir)
    stats = fit_standardization(prep.table, FEATURES)
    inputs = batch_inputs(spark, data_dir)
    batch = prepare_batch(inputs.batch, inputs.caps, inputs.income_fill, derive_last=True)
    refs = standardize(prep.table, stats).select("id", "label", F.array(*FEATURES).alias("x"))
    queries = standardize(batch, stats).select("id", F.array(*FEATURES).alias("x"))
    neighbours = nn.nearest_neighbours(queries, refs, 15, query_id="id", reference_id="id", carry=("label",))
    votes = nn.inverse_distance_vote(neighbours)
    return votes.select(F.col("qid").alias("Id"), F.col("probability").alias("Probability"))


def knn_score_batch_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch borrowers scored by 15 approximate nearest neighbours (clustered search)."""
    prep = prepare(spark, data_dir)
    stats = fit_standardization(prep.table, FEATURES)
    inputs = batch_inputs(spark, data_dir)
    batch = prepare_batch(inputs.batch, inputs.caps, inputs.income_fill, derive_last=True)
    refs = standardize(prep.table, stats).select("id", "label", F.array(*FEATURES).alias("x"))
    queries = standardize(batch, stats).select("id", F.array(*FEATURES).alias("x"))
    neighbours = nn.approximate(queries, refs, 15, query_id="id", reference_id="id", carry=("label",))
    votes = nn.inverse_distance_vote(neighbours)
    return votes.select(F.col("qid").alias("Id"), F.col("probability").alias("Probability"))


STORE_MARKER = "features/_SUCCESS"


def save_model_store(spark: SparkSession, nodes: DataFrame, caps: dict, path: str) -> str:
    """Save an ensemble's nodes, feature order and scoring caps as the next version at ``path``.

    Loading takes the latest finished version, so a second save replaces the first.
    """
    numbers = snapshots.committed_snapshots(spark, path, STORE_MARKER)
    version = snapshots.snapshot_path(path, numbers[-1] + 1 if numbers else 0)
    nodes.write.mode("overwrite").parquet(f"{version}/nodes")  # only ever a partial, uncommitted write
    spark.createDataFrame(
        [(c, float(caps[c])) for c in CAPPED_COLUMNS], "column_name string, cap double"
    ).write.mode("overwrite").parquet(f"{version}/caps")
    # Written last: its _SUCCESS marker makes the version visible to loaders.
    spark.createDataFrame(list(enumerate(FEATURES)), "position int, feature string").write.parquet(
        f"{version}/features"
    )
    return version


def load_model_store(spark: SparkSession, path: str):
    """(ensemble, caps) read back from the latest version of a model store."""
    path = snapshots.latest_path(spark, path, STORE_MARKER)
    if path is None:
        raise FileNotFoundError("the model store holds no saved model")
    order = [r["feature"] for r in spark.read.parquet(f"{path}/features").orderBy("position").collect()]
    caps = {r["column_name"]: r["cap"] for r in spark.read.parquet(f"{path}/caps").collect()}
    ensemble = tree_ops.TreeEnsemble.from_node_table(spark.read.parquet(f"{path}/nodes"), order)
    return ensemble, caps


def persist_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored ensemble with feature order and caps, reload it, score the batch from the copy."""
    inputs = batch_inputs(spark, data_dir)
    path = source_dir(spark, "model_store", data_dir)
    save_model_store(spark, load_trees(spark, data_dir), inputs.caps, path)
    ensemble, caps = load_model_store(spark, path)
    fill = income_median(inputs.batch, caps)
    rows = prepare_batch(inputs.batch, caps, fill)
    return write_scores(spark, score(rows, ensemble), source_dir(spark, "reloaded_model_scores", data_dir))
