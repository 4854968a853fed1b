"""Jobs that apply the stored boosted ensemble: scores, metrics and explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.operators import metrics
from riskweave.operators import trees as tree_ops
from riskweave.operators.borrowers import prepare_batch
from riskweave.operators.ordering import values_at
from riskweave.plans.borrowers import batch_inputs, prepare
from riskweave.session import job_dir, source_dir
from riskweave.sources import snapshots
from riskweave.sources.tables import read_model_trees, table_path


def load_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_model_trees(spark, table_path(data_dir, "model_trees"))


def load_ensemble(spark: SparkSession, data_dir: str) -> tree_ops.TreeEnsemble:
    return tree_ops.TreeEnsemble.from_node_table(load_trees(spark, data_dir))


def predict(rows: DataFrame, ensemble: tree_ops.TreeEnsemble, keep=("id", "label")) -> DataFrame:
    """Margin, probability of default and predicted class (probability > 0.5)."""
    margin = ensemble.margin()
    return (
        tree_ops.spread(rows).select(*keep, margin.alias("margin"))
        .withColumn("probability", tree_ops.probability(F.col("margin")))
        .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    )


def ensemble_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and class of every prepared borrower under the stored ensemble."""
    return predict(prepare(spark, data_dir).table, load_ensemble(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "ensemble_predictions", fresh=True)
    ensemble_predictions(spark, data_dir).write.parquet(out)
    return spark.read.parquet(out)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the stored ensemble over the prepared borrowers."""
    return metrics.roc_curve(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the stored ensemble over the prepared borrowers."""
    return metrics.roc_auc(_scored(spark, data_dir))


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC from 1,000 score bins: no sort, for very large scored tables."""
    return metrics.binned_roc_auc(_scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted delinquency for the stored ensemble."""
    return metrics.confusion_matrix(_scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1, accuracy and averages for the stored ensemble."""
    return metrics.classification_report(metrics.confusion_matrix(_scored(spark, data_dir)))


def auc_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ensemble's AUC graded Excellent, Good, Fair or Poor."""
    auc = metrics.roc_auc(_scored(spark, data_dir))
    return auc.select("auc", metrics.auc_verdict(F.col("auc")).alias("verdict"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain importance of each model feature, smallest first."""
    return tree_ops.feature_importance(load_trees(spark, data_dir))


def shap_base_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected margin every Shapley explanation starts from."""
    return tree_ops.base_value(load_trees(spark, data_dir))


def score(batch_rows: DataFrame, ensemble: tree_ops.TreeEnsemble) -> DataFrame:
    """(Id, Probability) of prepared batch rows."""
    return tree_ops.spread(batch_rows).select(
        F.col("id").alias("Id"), tree_ops.probability(ensemble.margin()).alias("Probability")
    )


def write_scores(spark: SparkSession, scores: DataFrame, path: str) -> DataFrame:
    """Write Id,Probability as CSV with a header line and read it back.

    Each run writes the next snapshot below ``path``; readers take the latest,
    so a rerun replaces the previous output rather than adding to it.
    """
    target = snapshots.write_next(spark, scores, path, fmt="csv", header=True)
    return spark.read.schema("Id bigint, Probability double").option("header", True).csv(target)


def _score_batch(spark: SparkSession, data_dir: str, derive_last: bool, name: str) -> DataFrame:
    inputs = batch_inputs(spark, data_dir)
    rows = prepare_batch(inputs.batch, inputs.caps, inputs.income_fill, derive_last=derive_last)
    scores = score(rows, load_ensemble(spark, data_dir))
    return write_scores(spark, scores, source_dir(spark, name, data_dir))


def score_borrower_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every unlabelled borrower with the stored ensemble; write Id,Probability CSV."""
    return _score_batch(spark, data_dir, False, "borrower_scores")


def score_borrower_batch_derive_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """As score_borrower_batch, deriving the four features after clipping and filling."""
    return _score_batch(spark, data_dir, True, "borrower_scores_derive_last")


def score_gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of all delinquency each tenth of the borrowers holds, highest margins first, ties by smaller id.

    Only the first row of each tenth is looked up; every row then finds its
    tenth by comparing itself with those nine.
    """
    scored = _scored(spark, data_dir)
    n = scored.count()
    firsts = [p for p in (-(-k * n // 10) for k in range(1, 10)) if p < n]
    margins = values_at(scored, "margin", sorted(set(firsts)), descending=True) if firsts else {}
    tenth = F.lit(1)
    for position in firsts:
        margin, before = margins[position]
        reached = F.col("margin") < margin
        if position == before:
            reached = reached | (F.col("margin") == margin)
        else:
            tied = scored.where(F.col("margin") == margin)
            first_id, _ = values_at(tied, "id", [position - before])[position - before]
            reached = reached | ((F.col("margin") == margin) & (F.col("id") >= first_id))
        tenth = tenth + reached.cast("int")
    tenths = scored.groupBy(tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label") == 1).alias("n_delinquent"),
        F.count_if(F.col("label") == 0).alias("n_sound"), F.min("probability").alias("min_probability"),
    )
    everything = Window.partitionBy()  # ten rows
    upto = everything.orderBy("tenth").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def share(column: str):
        return F.try_divide(F.sum(column).over(upto), F.sum(column).over(everything))

    return tenths.select(
        "tenth", "n_rows", "n_delinquent", (F.col("n_delinquent") / F.col("n_rows")).alias("delinquency_rate"),
        "min_probability", share("n_delinquent").alias("captured"),
        F.try_divide(share("n_delinquent"), share("n_rows")).alias("lift"),
        (share("n_delinquent") - share("n_sound")).alias("separation"),
    )
