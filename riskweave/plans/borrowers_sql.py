"""Reference SQL (DuckDB dialect) for the borrower and stored-ensemble jobs, used to test them.

The constants read ``borrower_train``, ``borrower_batch`` and ``model_trees``.
DuckDB's ``quantile_cont`` is the same linear interpolation at q*(n-1).
"""

from riskweave.schema import RAW_BORROWER_FEATURES

_FEATURES = (
    "utilization, age, late_30_59, debt_ratio, monthly_income, open_lines, late_90, "
    "real_estate_loans, late_60_89, dependents, total_late, delinquency_score, debt_to_income, "
    "income_per_dependent"
)

_RAW = """
SELECT id, label, utilization, age, late_30_59, debt_ratio,
       CASE WHEN isnan(monthly_income) THEN NULL ELSE monthly_income END AS monthly_income,
       open_lines, late_90, real_estate_loans, late_60_89, dependents
FROM {table}
"""

TRAINING_CAPS_SQL = f"""
WITH c AS (SELECT * FROM ({_RAW.format(table='borrower_train')}) WHERE monthly_income IS NOT NULL AND dependents IS NOT NULL)
SELECT 'utilization' AS column_name, quantile_cont(utilization, 0.99) AS cap FROM c
UNION ALL SELECT 'debt_ratio', quantile_cont(debt_ratio, 0.99) FROM c
UNION ALL SELECT 'monthly_income', quantile_cont(monthly_income, 0.99) FROM c
"""

PREPARED_BORROWERS_SQL = f"""
WITH c AS (SELECT * FROM ({_RAW.format(table='borrower_train')}) WHERE monthly_income IS NOT NULL AND dependents IS NOT NULL),
caps AS (SELECT quantile_cont(utilization, 0.99) AS cu, quantile_cont(debt_ratio, 0.99) AS cd,
                quantile_cont(monthly_income, 0.99) AS ci FROM c),
k AS (
  SELECT id, label, CASE WHEN utilization > cu THEN cu ELSE utilization END AS utilization, age, late_30_59,
         CASE WHEN debt_ratio > cd THEN cd ELSE debt_ratio END AS debt_ratio,
         CASE WHEN monthly_income > ci THEN ci ELSE monthly_income END AS monthly_income,
         open_lines, late_90, real_estate_loans, late_60_89, dependents
  FROM c, caps WHERE age >= 18
)
SELECT id, label, utilization, age, late_30_59, debt_ratio, monthly_income, open_lines, late_90,
       real_estate_loans, late_60_89, dependents,
       late_30_59 + late_60_89 + late_90 AS total_late,
       late_30_59 + 2 * late_60_89 + 3 * late_90 AS delinquency_score,
       debt_ratio / (monthly_income + 1e0) AS debt_to_income,
       monthly_income / (dependents + 1e0) AS income_per_dependent
FROM k
"""

SCORING_CAPS_SQL = f"""
WITH p AS ({PREPARED_BORROWERS_SQL})
SELECT 'utilization' AS column_name, quantile_cont(utilization, 0.99) AS cap FROM p
UNION ALL SELECT 'debt_ratio', quantile_cont(debt_ratio, 0.99) FROM p
UNION ALL SELECT 'monthly_income', quantile_cont(monthly_income, 0.99) FROM p
"""

CLEANING_AUDIT_SQL = f"""
WITH r AS ({_RAW.format(table='borrower_train')}),
c AS (SELECT * FROM r WHERE monthly_income IS NOT NULL AND dependents IS NOT NULL),
caps AS (SELECT quantile_cont(utilization, 0.99) AS cu, quantile_cont(debt_ratio, 0.99) AS cd,
                quantile_cont(monthly_income, 0.99) AS ci FROM c)
SELECT 'missing_income' AS step, (SELECT count(*) FROM r WHERE monthly_income IS NULL)::BIGINT AS n_rows, true AS dropped
UNION ALL SELECT 'missing_dependents', (SELECT count(*) FROM r WHERE monthly_income IS NOT NULL AND dependents IS NULL)::BIGINT, true
UNION ALL SELECT 'cap_utilization', (SELECT count(*) FROM c, caps WHERE utilization > cu)::BIGINT, false
UNION ALL SELECT 'cap_debt_ratio', (SELECT count(*) FROM c, caps WHERE debt_ratio > cd)::BIGINT, false
UNION ALL SELECT 'cap_monthly_income', (SELECT count(*) FROM c, caps WHERE monthly_income > ci)::BIGINT, false
UNION ALL SELECT 'minor', (SELECT count(*) FROM c WHERE age < 18)::BIGINT, true
"""

BORROWER_TABLE_SHAPE_SQL = f"""
SELECT 'raw' AS stage, (SELECT count(*) FROM borrower_train)::BIGINT AS n_rows, 11 AS n_cols
UNION ALL SELECT 'prepared', (SELECT count(*) FROM ({PREPARED_BORROWERS_SQL}))::BIGINT, 15
"""

BATCH_IMPUTATION_VALUES_SQL = f"""
WITH p AS ({PREPARED_BORROWERS_SQL}),
caps AS (SELECT quantile_cont(monthly_income, 0.99) AS ci FROM p),
b AS ({_RAW.format(table='borrower_batch')})
SELECT (SELECT quantile_cont(CASE WHEN monthly_income > ci THEN ci ELSE monthly_income END, 0.5) FROM b, caps) AS median_income,
       0 AS dependents_fill,
       (SELECT count(*) FROM b WHERE monthly_income IS NULL)::BIGINT AS n_income_filled,
       (SELECT count(*) FROM b WHERE dependents IS NULL)::BIGINT AS n_dependents_filled
"""

FEATURE_STANDARDIZATION_SQL = "WITH p AS (" + PREPARED_BORROWERS_SQL + ")\n" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS feature, {i} AS position, avg({f}) AS mean, "
    f"CASE WHEN stddev_pop({f}) = 0 THEN 1e0 ELSE stddev_pop({f}) END AS scale FROM p"
    for i, f in enumerate(_FEATURES.split(", "))
)

FEATURE_IMPORTANCE_SQL = """
WITH t AS (SELECT DISTINCT * FROM model_trees),
f(feature, position) AS (VALUES ('utilization', 0), ('age', 1), ('late_30_59', 2), ('debt_ratio', 3),
  ('monthly_income', 4), ('open_lines', 5), ('late_90', 6), ('real_estate_loans', 7), ('late_60_89', 8),
  ('dependents', 9), ('total_late', 10), ('delinquency_score', 11), ('debt_to_income', 12),
  ('income_per_dependent', 13)),
g AS (SELECT f.feature, f.position, coalesce(avg(t.gain), 0e0) AS g
      FROM f LEFT JOIN t ON t.feature = f.feature GROUP BY 1, 2)
SELECT feature, g / sum(g) OVER () AS importance,
       CAST(row_number() OVER (ORDER BY g, position) AS INTEGER) AS rank
FROM g
"""

SHAP_BASE_VALUE_SQL = """
WITH t AS (SELECT DISTINCT * FROM model_trees)
SELECT sum(l.leaf_value * l.cover / r.cover) AS base_value
FROM t l JOIN t r ON r.tree = l.tree AND r.node = 0
WHERE l.feature IS NULL
"""

ENSEMBLE_PREDICTIONS_SQL = f"""
WITH RECURSIVE t AS (SELECT DISTINCT * FROM model_trees),
p AS ({PREPARED_BORROWERS_SQL}),
v AS (
  UNPIVOT (SELECT id, {", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in _FEATURES.split(", "))} FROM p)
  ON {_FEATURES} INTO NAME feature VALUE value
),
walk(id, tree, node, depth) AS (
  SELECT p.id, r.tree, 0, 0 FROM p, (SELECT DISTINCT tree FROM t) r
  UNION ALL
  SELECT w.id, w.tree, CASE WHEN v.value <= n.threshold THEN n.left_child ELSE n.right_child END, w.depth + 1
  FROM walk w
  JOIN t n ON n.tree = w.tree AND n.node = w.node
          AND (n.left_child IS NOT NULL OR n.right_child IS NOT NULL)
  LEFT JOIN v ON v.id = w.id AND v.feature = n.feature
  WHERE w.depth < 64
),
m AS (
  SELECT w.id, coalesce(sum(n.leaf_value), 0e0) AS margin FROM walk w
  JOIN t n ON n.tree = w.tree AND n.node = w.node AND n.left_child IS NULL AND n.right_child IS NULL
  GROUP BY w.id
)
SELECT p.id, p.label, coalesce(m.margin, 0e0) AS margin,
       1e0 / (1e0 + exp(-coalesce(m.margin, 0e0))) AS probability,
       CASE WHEN 1e0 / (1e0 + exp(-coalesce(m.margin, 0e0))) > 0.5 THEN 1 ELSE 0 END AS prediction
FROM p LEFT JOIN m USING (id)
"""

ROC_AUC_SQL = f"""
WITH s AS ({ENSEMBLE_PREDICTIONS_SQL}),
g AS (SELECT probability, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY probability),
c AS (SELECT *, sum(pos) OVER (ORDER BY probability DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos FROM g)
SELECT sum(neg * (cum_pos - pos / 2e0)) / (sum(pos) * sum(neg)) AS auc,
       sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg
FROM c
"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS ({ENSEMBLE_PREDICTIONS_SQL}),
cells(actual, predicted) AS (VALUES (0, 0), (0, 1), (1, 0), (1, 1))
SELECT c.actual, c.predicted, count(s.id)::BIGINT AS n
FROM cells c LEFT JOIN s ON s.label = c.actual AND s.prediction = c.predicted
GROUP BY 1, 2
"""

AUC_VERDICT_SQL = f"""
SELECT auc, CASE WHEN auc >= 0.90 THEN 'Excellent' WHEN auc >= 0.80 THEN 'Good'
                 WHEN auc >= 0.70 THEN 'Fair' ELSE 'Poor' END AS verdict
FROM ({ROC_AUC_SQL})
"""

SCORE_GAINS_SQL = f"""
WITH placed AS (
  SELECT *, CAST(10 * (row_number() OVER (ORDER BY margin DESC, id) - 1) // count(*) OVER () + 1 AS INT) AS tenth
  FROM ({ENSEMBLE_PREDICTIONS_SQL})
),
tenths AS (
  SELECT tenth, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_delinquent,
    count(*) FILTER (label = 0) AS n_sound, min(probability) AS min_probability
  FROM placed GROUP BY tenth
),
shares AS (
  SELECT *, sum(n_delinquent) OVER w / sum(n_delinquent) OVER () AS captured,
    sum(n_rows) OVER w / sum(n_rows) OVER () AS reached, sum(n_sound) OVER w / sum(n_sound) OVER () AS sound
  FROM tenths WINDOW w AS (ORDER BY tenth)
)
SELECT tenth, n_rows, n_delinquent, n_delinquent / n_rows AS delinquency_rate, min_probability, captured,
  captured / reached AS lift, captured - sound AS separation
FROM shares
"""

_DRIFT_OF_FEATURE_SQL = """
SELECT '{f}' AS feature, sum((b - a) * ln(b / a)) AS psi, coalesce(max(a0) FILTER (bin = -1), 0) AS missing_train,
  coalesce(max(b0) FILTER (bin = -1), 0) AS missing_batch
FROM (
  SELECT bin, sum(t) / sum(sum(t)) OVER () AS a0, sum(1 - t) / sum(sum(1 - t)) OVER () AS b0,
    CASE WHEN a0 > 0 THEN a0 ELSE 1e-4 END AS a, CASE WHEN b0 > 0 THEN b0 ELSE 1e-4 END AS b
  FROM (
    SELECT t, CASE WHEN v IS NULL THEN -1 ELSE (
      SELECT count(*) FROM (
        SELECT DISTINCT min(e) AS edge FROM (
          SELECT e, count(*) OVER (ORDER BY e) AS upto, count(*) OVER () AS n
          FROM (SELECT {f} AS e FROM borrower_train WHERE {f} IS NOT NULL AND NOT isnan(CAST({f} AS DOUBLE)))
        ), range(1, 10) AS tenth(k) WHERE 10 * upto >= k * n GROUP BY k
      ) WHERE edge < v) END AS bin
    FROM (
      SELECT 1 AS t, CASE WHEN NOT isnan(CAST({f} AS DOUBLE)) THEN {f} END AS v FROM borrower_train
      UNION ALL SELECT 0, CASE WHEN NOT isnan(CAST({f} AS DOUBLE)) THEN {f} END FROM borrower_batch
    )
  ) GROUP BY bin
)
"""

BATCH_DRIFT_SQL = "\nUNION ALL ".join(_DRIFT_OF_FEATURE_SQL.format(f=f) for f in RAW_BORROWER_FEATURES)

AGE_FAIRNESS_SQL = f"""
WITH scored AS (SELECT s.*, age FROM ({ENSEMBLE_PREDICTIONS_SQL}) s JOIN ({PREPARED_BORROWERS_SQL}) USING (id)),
grouped AS (
  SELECT age_group, count(id) AS n_rows, avg(label) AS delinquency_rate, avg(prediction) AS flagged_rate,
    avg(prediction) FILTER (label = 0) AS false_positive_rate, avg(prediction) FILTER (label = 1) AS true_positive_rate
  FROM (VALUES ('under 25', 0, 24), ('25 to 55', 25, 55), ('over 55', 56, 1000)) AS g(age_group, youngest, oldest)
  LEFT JOIN scored ON age BETWEEN youngest AND oldest GROUP BY age_group
)
SELECT *, (1 - flagged_rate) / nullif(max(1 - flagged_rate) OVER (), 0) AS acceptance_ratio FROM grouped
"""
