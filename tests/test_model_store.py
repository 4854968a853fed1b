"""A model store round-trips."""

from riskweave.plans import training as TR
from riskweave.plans.ensemble import load_trees


def test_model_store_round_trip(spark, small_dir):
    path = TR.job_dir(spark, "test_model_store", fresh=True)
    caps = {"utilization": 1.0, "debt_ratio": 2.0, "monthly_income": 3.0}
    TR.save_model_store(spark, load_trees(spark, small_dir), caps, path)
    TR.save_model_store(spark, load_trees(spark, small_dir), {**caps, "debt_ratio": 5.0}, path)
    ensemble, loaded_caps = TR.load_model_store(spark, path)
    assert loaded_caps["debt_ratio"] == 5.0  # the second save replaces the first
    assert len(ensemble.trees) == 300
