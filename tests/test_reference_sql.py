"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from riskweave.plans import applications as A
from riskweave.plans import applications_sql as ASQL
from riskweave.plans import borrowers as B
from riskweave.plans import borrowers_sql as BSQL
from riskweave.plans import ensemble as E
from riskweave.plans import model_review as MR
from riskweave.plans import recovery as R
from riskweave.plans import training as TR

CASES = {
    "normalize_pan": (A.normalize_pan, ASQL.NORMALIZED_PANS_SQL, ["application_id"]),
    "application_domain_failures": (A.application_domain_failures, ASQL.DOMAIN_FAILURES_SQL, ["application_id"]),
    "ingest_applications": (A.ingest_applications, ASQL.INGESTED_APPLICATIONS_SQL, ["application_id"]),
    "evaluate_applicants": (A.evaluate_applicants, ASQL.EVALUATED_APPLICATIONS_SQL, ["application_id"]),
    "individual_risk_probability": (A.individual_risk_probability, ASQL.INDIVIDUAL_PROBABILITIES_SQL, ["application_id"]),
    "msme_risk_probability": (A.msme_risk_probability, ASQL.MSME_PROBABILITIES_SQL, ["application_id"]),
    "application_reject_reasons": (A.application_reject_reasons, ASQL.REJECT_REASON_COUNTS_SQL, ["reject_reason"]),
    "applications_per_pan": (A.applications_per_pan, ASQL.APPLICATIONS_PER_PAN_SQL, ["pan_clean"]),
    "daily_decision_counts": (A.daily_decision_counts, ASQL.DAILY_DECISION_COUNTS_SQL, ["day"]),
    "decision_counts_by_band": (A.decision_counts_by_band, ASQL.DECISION_COUNTS_BY_BAND_SQL, ["applicant_type", "band", "decision"]),
    "applicant_model_features": (A.applicant_model_features, ASQL.APPLICANT_FEATURES_SQL, ["application_id"]),
    "channel_reject_rates": (A.channel_reject_rates, ASQL.CHANNEL_REJECT_RATES_SQL, ["channel", "month", "reject_reason"]),
    "scorecard_threshold_sweep": (A.scorecard_threshold_sweep, ASQL.THRESHOLD_SWEEP_SQL, ["cutoff_percent", "decision"]),
    "repeat_applicant_drift": (A.repeat_applicant_drift, ASQL.REPEAT_APPLICANT_DRIFT_SQL, ["pan_clean"]),
    "late_arrival_profile": (A.late_arrival_profile, ASQL.LATE_ARRIVALS_SQL, ["channel"]),
    "loan_stacking_exposure": (A.loan_stacking_exposure, ASQL.LOAN_STACKING_SQL, ["application_id"]),
    "counter_offers": (R.counter_offers, ASQL.COUNTER_OFFERS_SQL, ["application_id"]),
    "suggest_pan_corrections": (R.suggest_pan_corrections, ASQL.PAN_CORRECTIONS_SQL, ["application_id"]),
    "age_fairness_audit": (MR.age_fairness_audit, BSQL.AGE_FAIRNESS_SQL, ["age_group"]),
    "score_gains_table": (E.score_gains_table, BSQL.SCORE_GAINS_SQL, ["tenth"]),
    "batch_drift_report": (B.batch_drift_report, BSQL.BATCH_DRIFT_SQL, ["feature"]),
    "training_caps": (B.training_caps, BSQL.TRAINING_CAPS_SQL, ["column_name"]),
    "prepare_training_table": (B.prepare_training_table, BSQL.PREPARED_BORROWERS_SQL, ["id"]),
    "scoring_caps": (B.scoring_caps, BSQL.SCORING_CAPS_SQL, ["column_name"]),
    "cleaning_audit": (B.cleaning_audit, BSQL.CLEANING_AUDIT_SQL, ["step"]),
    "borrower_table_shape": (B.borrower_table_shape, BSQL.BORROWER_TABLE_SHAPE_SQL, ["stage"]),
    "batch_imputation_values": (B.batch_imputation_values, BSQL.BATCH_IMPUTATION_VALUES_SQL, []),
    "feature_standardization": (TR.feature_standardization, BSQL.FEATURE_STANDARDIZATION_SQL, ["feature"]),
    "feature_importance": (E.feature_importance, BSQL.FEATURE_IMPORTANCE_SQL, ["feature"]),
    "shap_base_value": (E.shap_base_value, BSQL.SHAP_BASE_VALUE_SQL, []),
    "ensemble_predictions": (E.ensemble_predictions, BSQL.ENSEMBLE_PREDICTIONS_SQL, ["id"]),
    "roc_auc": (E.roc_auc, BSQL.ROC_AUC_SQL, []),
    "confusion_matrix": (E.confusion_matrix, BSQL.CONFUSION_MATRIX_SQL, ["actual", "predicted"]),
    "auc_verdict": (E.auc_verdict, BSQL.AUC_VERDICT_SQL, []),
}
TABLES = ("loan_applications", "borrower_train", "borrower_batch", "model_trees")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (list, np.ndarray)):
        return v.item()
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, list):
        return [_norm(x) for x in v]
    return v


def _same(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-12) or (math.isinf(a) and a == b)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def compare(got: pd.DataFrame, want: pd.DataFrame, keys):
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    if keys:
        got = got.sort_values(keys, na_position="first").reset_index(drop=True)
        want = want.sort_values(keys, na_position="first").reset_index(drop=True)
    bad = []
    for col in got.columns:
        for i, (a, b) in enumerate(zip(got[col], want[col])):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                if not (a is None and b is None):
                    bad.append((col, i, a, b))
            elif not _same(a, b):
                bad.append((col, i, a, b))
    assert not bad, bad[:5]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, which, name):
    data_dir = os.path.join(data_root, which)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), which)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {which} tables")
    job, sql, keys = CASES[name]
    got = job(spark, data_dir).toPandas()
    compare(got, duck(data_dir, sql), keys)
