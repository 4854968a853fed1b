"""Jobs that check, calibrate and release the models that score borrowers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import metrics
from riskweave.operators import trees as tree_ops
from riskweave.operators.boosting import Boosting
from riskweave.operators.borrowers import prepare_batch, refit_caps
from riskweave.operators.calibration import apply_curve, fit_curve
from riskweave.operators.points import fit_points
from riskweave.plans.borrowers import PREPARATION_VERSION, batch_inputs, load_training, prepare
from riskweave.plans.ensemble import ensemble_predictions, load_ensemble, load_trees, predict
from riskweave.plans.training import load_trained, save_model_store, split, trained_model
from riskweave.schema import RAW_BORROWER_FEATURES
from riskweave.session import source_dir
from riskweave.sources import snapshots
from riskweave.sources.reuse import built_once
from riskweave.sources.tables import table_path

AGE_GROUPS = ("under 25", "25 to 55", "over 55")  # those of the individual scorecard
CONFIDENT = 1.96  # standard errors


def age_group(age: Column) -> Column:
    under, between, over = AGE_GROUPS
    return F.when(age < 25, under).when(age > 55, over).otherwise(between)


def age_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the stored ensemble flags borrowers of each age group, given who became delinquent.

    There is always one row per group. ``acceptance_ratio`` compares the share
    of unflagged borrowers with the highest such share of any group.
    """
    scored = predict(prepare(spark, data_dir).table, load_ensemble(spark, data_dir), keep=("id", "label", "age"))
    flagged, bad = F.col("prediction") == 1, F.col("label") == 1

    def counts(name: str) -> Column:
        own = age_group(F.col("age")) == name
        return F.struct(
            F.lit(name).alias("age_group"), F.count_if(own).alias("n"), F.count_if(own & bad).alias("bad"),
            F.count_if(own & flagged).alias("flagged"), F.count_if(own & flagged & bad).alias("caught"),
        )

    def share(part: str, whole: str) -> Column:
        return F.try_divide(F.expr(part), F.expr(whole))

    rates = scored.agg(F.array(*map(counts, AGE_GROUPS)).alias("groups")).select(
        F.expr("array_max(transform(groups, g -> try_divide(g.n - g.flagged, g.n)))").alias("best"), F.inline("groups")
    )
    return rates.select(
        "age_group", F.col("n").alias("n_rows"), share("bad", "n").alias("delinquency_rate"),
        share("flagged", "n").alias("flagged_rate"), share("flagged - caught", "n - bad").alias("false_positive_rate"),
        share("caught", "bad").alias("true_positive_rate"),
        F.try_divide(share("n - flagged", "n"), F.col("best")).alias("acceptance_ratio"),
    )


def income_stress_test(spark: SparkSession, data_dir: str, falls: tuple[int, ...] = (10, 20, 30)) -> DataFrame:
    """The batch's risk under the stored ensemble if every income fell by each of ``falls`` percent.

    Debts stay, so the ratio of debt to income rises. Caps and fill values are
    those of the unchanged tables. All cases are scored in one pass.
    """
    inputs = batch_inputs(spark, data_dir)
    ensemble = load_ensemble(spark, data_dir)
    rows = tree_ops.spread(inputs.batch).select(F.struct("*").alias("borrower"))
    cases = (0, *falls)
    done = ["borrower"]
    for fall in cases:
        changed = rows.select(*done, "borrower.*")
        if fall:
            has_income = F.col("monthly_income") > 0
            changed = changed.withColumns({
                "monthly_income": F.when(has_income, F.col("monthly_income") * (100 - fall) / 100).otherwise(F.col("monthly_income")),
                "debt_ratio": F.when(has_income, F.col("debt_ratio") * 100 / (100 - fall)).otherwise(F.col("debt_ratio")),
            })
        ready = prepare_batch(changed, inputs.caps, inputs.income_fill, keep=done)
        rows = ready.select(*done, tree_ops.probability(ensemble.margin()).alias(f"after_{fall}"))
        done.append(f"after_{fall}")
    measured = F.array(*[
        F.struct(
            F.lit(fall).alias("income_fall"), F.count(F.lit(1)).alias("n_rows"), F.avg(f"after_{fall}").alias("mean_probability"),
            F.count_if(F.col(f"after_{fall}") >= 0.5).alias("n_high_risk"),
            F.count_if((F.col(f"after_{fall}") >= 0.5) & (F.col("after_0") < 0.5)).alias("n_newly_high_risk"),
        )
        for fall in cases
    ])
    return rows.agg(measured.alias("cases")).select(F.inline("cases"))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """(score, rate): delinquency rates of the history by the stored ensemble's margin; fitted once and saved."""

    def fit(folder: str) -> None:
        fit_curve(ensemble_predictions(spark, data_dir), "margin").write.parquet(f"{folder}/curve")

    inputs = [table_path(data_dir, name) for name in ("borrower_train", "model_trees")]
    return spark.read.parquet(
        f"{built_once(spark, f'calibration/{PREPARATION_VERSION}', inputs, 'curve', fit)}/curve"
    )


def calibrate_batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unlabelled borrower's probability, and the delinquency rate that borrowers with such a score really had.

    The curve is saved, so later batches need no new fit. A rerun replaces the
    written scores.
    """
    curve = calibration_curve(spark, data_dir)
    inputs = batch_inputs(spark, data_dir)
    rows = tree_ops.spread(prepare_batch(inputs.batch, inputs.caps, inputs.income_fill))
    scored = rows.select(F.col("id").alias("Id"), load_ensemble(spark, data_dir).margin().alias("margin"))
    calibrated = apply_curve(scored, curve, "margin", "calibrated").select(
        "Id", tree_ops.probability(F.col("margin")).alias("Probability"), "calibrated"
    )
    return spark.read.parquet(snapshots.write_next(spark, calibrated, source_dir(spark, "calibrated_scores", data_dir)))


def fit_points_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """A scorecard with fitted points for every answer, missing ones too; saved as a table.

    ``operators.points.points_total`` scores borrowers with it.
    """
    card = fit_points(load_training(spark, data_dir), RAW_BORROWER_FEATURES)
    return spark.read.parquet(snapshots.write_next(spark, card, source_dir(spark, "points_scorecard", data_dir)))


def promote_trained_model(spark: SparkSession, data_dir: str, *, settings: Boosting = Boosting()) -> DataFrame:
    """Publishes the freshly trained model if it clearly ranks held-out borrowers better, else the stored ensemble.

    Clearly means by more than 1.96 standard errors of the difference. The
    published model is the latest finished version in the store at
    ``published_model_dir``, so an interrupted run leaves the previous one in
    use; ``training.load_model_store`` reads it.
    """
    nodes, trained, trained_caps = load_trained(spark, trained_model(spark, data_dir, settings))
    stored = load_ensemble(spark, data_dir)
    test = tree_ops.spread(split(spark, data_dir).table.where(F.col("split") == "test"))
    scored = test.select("label", *[
        tree_ops.probability(model.margin()).alias(name) for name, model in (("stored", stored), ("trained", trained))
    ])
    (result,) = metrics.auc_difference(scored, "stored", "trained").collect()
    measured = None not in (result["difference"], result["standard_error"])
    better = measured and result["difference"] > CONFIDENT * result["standard_error"]
    if better:
        save_model_store(spark, nodes, trained_caps, published_model_dir(spark, data_dir))
    else:
        caps = refit_caps(load_training(spark, data_dir))
        save_model_store(spark, load_trees(spark, data_dir), caps, published_model_dir(spark, data_dir))
    both = (result["difference"], result["standard_error"])
    return spark.createDataFrame(
        [("stored", result["auc_first"], *both, not better), ("trained", result["auc_second"], *both, better)],
        "model string, auc double, difference double, standard_error double, published boolean",
    )


def published_model_dir(spark: SparkSession, data_dir: str) -> str:
    return source_dir(spark, "published_model", data_dir)
