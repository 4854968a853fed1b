"""Reference SQL (DuckDB dialect) for the application jobs, used to test them.

Each constant reads the table ``loan_applications`` and states in SQL what the
matching job in ``applications`` returns. Literals are written with exponents
(``15e-2``) so they are doubles, not decimals: scorecard sums must be binary
double sums in the stated order.
"""

# Python's str.strip() white space: Unicode White_Space plus U+001C..U+001F.
_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"

DISTINCT_APPLICATIONS_SQL = """
SELECT * FROM loan_applications
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at) = 1
"""

VALIDATED_APPLICATIONS_SQL = f"""
WITH feed AS ({DISTINCT_APPLICATIONS_SQL}),
cleaned AS (
  SELECT *, upper(regexp_replace(pan, '^{_WS}+|{_WS}+$', '', 'g')) AS pan_up FROM feed
),
checked AS (
  SELECT *,
    coalesce(regexp_full_match(pan_up, '[A-Z]{{5}}[0-9]{{4}}[A-Z]'), false) AS pan_ok,
    (name IS NULL OR regexp_full_match(name, '{_WS}*')) AS name_blank,
    (applicant_type IS NULL OR applicant_type NOT IN ('Individual', 'MSME')) AS f_applicant_type,
    (age IS NULL OR NOT (age BETWEEN 18 AND 100)) AS f_age,
    (monthly_income IS NULL OR NOT (monthly_income BETWEEN 0e0 AND 1e7)) AS f_monthly_income,
    (required_loan IS NULL OR NOT (required_loan BETWEEN 0e0 AND 1e8)) AS f_required_loan,
    (missed_payment IS NULL OR missed_payment NOT IN ('No', 'Yes, once or twice', 'Yes, multiple times')) AS f_missed_payment,
    (existing_loan IS NULL OR existing_loan NOT IN ('No', 'Yes, manageable', 'Yes, heavy burden')) AS f_existing_loan,
    (years_employment IS NULL OR NOT (years_employment BETWEEN 0 AND 50)) AS f_years_employment,
    (has_insurance IS NULL) AS f_has_insurance,
    (coalesce(applicant_type = 'MSME', false) AND (business_age IS NULL OR NOT (business_age BETWEEN 0 AND 100))) AS f_business_age,
    (coalesce(applicant_type = 'MSME', false) AND gst_registered IS NULL) AS f_gst_registered,
    (coalesce(applicant_type = 'MSME', false) AND (monthly_revenue IS NULL OR NOT (monthly_revenue BETWEEN 0e0 AND 1e8))) AS f_monthly_revenue,
    (coalesce(applicant_type = 'MSME', false) AND (profit_margin_pct IS NULL OR NOT (profit_margin_pct BETWEEN 0 AND 100))) AS f_profit_margin_pct
  FROM cleaned
)
SELECT *,
  CASE WHEN NOT pan_ok THEN 'invalid_pan'
       WHEN name_blank THEN 'blank_name'
       WHEN f_applicant_type THEN 'invalid_applicant_type'
       WHEN f_age THEN 'invalid_age'
       WHEN f_monthly_income THEN 'invalid_monthly_income'
       WHEN f_required_loan THEN 'invalid_required_loan'
       WHEN f_missed_payment THEN 'invalid_missed_payment'
       WHEN f_existing_loan THEN 'invalid_existing_loan'
       WHEN f_years_employment THEN 'invalid_years_employment'
       WHEN f_has_insurance THEN 'invalid_has_insurance'
       WHEN f_business_age THEN 'invalid_business_age'
       WHEN f_gst_registered THEN 'invalid_gst_registered'
       WHEN f_monthly_revenue THEN 'invalid_monthly_revenue'
       WHEN f_profit_margin_pct THEN 'invalid_profit_margin_pct'
  END AS reject_reason,
  CASE WHEN pan_ok THEN pan_up END AS pan_clean
FROM checked
"""

SCORED_APPLICATIONS_SQL = f"""
WITH v AS ({VALIDATED_APPLICATIONS_SQL}),
p AS (
  SELECT *, CASE WHEN reject_reason IS NULL THEN CASE applicant_type
    WHEN 'Individual' THEN least(greatest(
      15e-2
      + CASE WHEN age < 25 THEN 10e-2 WHEN age > 55 THEN 5e-2 ELSE 0e0 END
      + CASE WHEN required_loan / (monthly_income + 1e0) > 10 THEN 20e-2
             WHEN required_loan / (monthly_income + 1e0) > 5 THEN 10e-2
             WHEN required_loan / (monthly_income + 1e0) < 2 THEN -5e-2 ELSE 0e0 END
      + CASE missed_payment WHEN 'Yes, multiple times' THEN 25e-2 WHEN 'Yes, once or twice' THEN 12e-2 ELSE 0e0 END
      + CASE existing_loan WHEN 'Yes, heavy burden' THEN 15e-2 WHEN 'Yes, manageable' THEN 5e-2 ELSE 0e0 END
      + CASE WHEN years_employment < 1 THEN 15e-2 WHEN years_employment < 3 THEN 5e-2
             WHEN years_employment >= 5 THEN -5e-2 ELSE 0e0 END
      + CASE WHEN has_insurance THEN -5e-2 ELSE 0e0 END, 2e-2), 97e-2)
    WHEN 'MSME' THEN least(greatest(
      20e-2
      + CASE WHEN business_age < 1 THEN 20e-2 WHEN business_age < 3 THEN 10e-2
             WHEN business_age >= 5 THEN -8e-2 ELSE 0e0 END
      + CASE WHEN NOT gst_registered THEN 12e-2 ELSE 0e0 END
      + CASE WHEN required_loan / (monthly_revenue + 1e0) > 12 THEN 20e-2
             WHEN required_loan / (monthly_revenue + 1e0) > 6 THEN 10e-2
             WHEN required_loan / (monthly_revenue + 1e0) < 2 THEN -5e-2 ELSE 0e0 END
      + CASE WHEN profit_margin_pct < 5 THEN 15e-2 WHEN profit_margin_pct < 15 THEN 5e-2
             WHEN profit_margin_pct >= 25 THEN -8e-2 ELSE 0e0 END
      + CASE missed_payment WHEN 'Yes, multiple times' THEN 20e-2 WHEN 'Yes, once or twice' THEN 10e-2 ELSE 0e0 END
      + CASE existing_loan WHEN 'Yes, heavy burden' THEN 12e-2 WHEN 'Yes, manageable' THEN 4e-2 ELSE 0e0 END
      + CASE WHEN years_employment < 1 THEN 8e-2 WHEN years_employment >= 5 THEN -4e-2 ELSE 0e0 END
      + CASE WHEN has_insurance THEN -5e-2 ELSE 0e0 END, 2e-2), 97e-2)
  END END AS probability
  FROM v
),
s AS (
  SELECT *, CASE WHEN probability IS NOT NULL
                 THEN CAST(least(greatest(floor(850e0 - probability * 550e0), 300), 850) AS INTEGER) END AS credit_score
  FROM p
)
SELECT *,
  CASE WHEN credit_score >= 750 THEN 'Excellent' WHEN credit_score >= 700 THEN 'Good'
       WHEN credit_score >= 650 THEN 'Fair' WHEN credit_score >= 600 THEN 'Poor'
       WHEN credit_score IS NOT NULL THEN 'Very Poor' END AS band,
  CASE WHEN credit_score >= 750 THEN '🟢' WHEN credit_score >= 700 THEN '🟡'
       WHEN credit_score >= 650 THEN '🟠' WHEN credit_score IS NOT NULL THEN '🔴' END AS marker,
  CASE WHEN credit_score >= 750 THEN 'Excellent' WHEN credit_score >= 700 THEN 'Very Good'
       WHEN credit_score >= 650 THEN 'Good' WHEN credit_score >= 580 THEN 'Fair'
       WHEN credit_score >= 500 THEN 'Poor' WHEN credit_score IS NOT NULL THEN 'Very Poor' END AS gauge_band,
  CASE WHEN probability < 0.5 THEN 'Low Risk' WHEN probability IS NOT NULL THEN 'High Risk' END AS decision,
  CASE WHEN probability IS NOT NULL THEN printf('%.1f %%', round(probability * 100e0, 1)) END AS probability_text
FROM s
"""

NORMALIZED_PANS_SQL = f"""
WITH feed AS ({DISTINCT_APPLICATIONS_SQL})
SELECT application_id, pan,
  upper(regexp_replace(pan, '^{_WS}+|{_WS}+$', '', 'g')) AS pan_clean,
  coalesce(regexp_full_match(upper(regexp_replace(pan, '^{_WS}+|{_WS}+$', '', 'g')), '[A-Z]{{5}}[0-9]{{4}}[A-Z]'), false) AS pan_valid
FROM feed
"""

DOMAIN_FAILURES_SQL = f"""
WITH v AS ({VALIDATED_APPLICATIONS_SQL})
SELECT application_id, list_filter([
  CASE WHEN f_applicant_type THEN 'applicant_type' END, CASE WHEN f_age THEN 'age' END,
  CASE WHEN f_monthly_income THEN 'monthly_income' END, CASE WHEN f_required_loan THEN 'required_loan' END,
  CASE WHEN f_missed_payment THEN 'missed_payment' END, CASE WHEN f_existing_loan THEN 'existing_loan' END,
  CASE WHEN f_years_employment THEN 'years_employment' END, CASE WHEN f_has_insurance THEN 'has_insurance' END,
  CASE WHEN f_business_age THEN 'business_age' END, CASE WHEN f_gst_registered THEN 'gst_registered' END,
  CASE WHEN f_monthly_revenue THEN 'monthly_revenue' END, CASE WHEN f_profit_margin_pct THEN 'profit_margin_pct' END
], lambda x: x IS NOT NULL) AS failed_fields
FROM v
"""

EVALUATED_APPLICATIONS_SQL = f"""
SELECT application_id, applicant_type, reject_reason, probability, credit_score, band, marker,
       gauge_band, decision, probability_text
FROM ({SCORED_APPLICATIONS_SQL})
"""

INGESTED_APPLICATIONS_SQL = f"""
SELECT application_id, submitted_at, applicant_type, pan_clean, reject_reason IS NULL AS accepted, reject_reason
FROM ({VALIDATED_APPLICATIONS_SQL})
"""

INDIVIDUAL_PROBABILITIES_SQL = f"""
SELECT application_id, probability FROM ({SCORED_APPLICATIONS_SQL})
WHERE reject_reason IS NULL AND applicant_type = 'Individual'
"""

MSME_PROBABILITIES_SQL = f"""
SELECT application_id, probability FROM ({SCORED_APPLICATIONS_SQL})
WHERE reject_reason IS NULL AND applicant_type = 'MSME'
"""

REJECT_REASON_COUNTS_SQL = f"""
SELECT reject_reason, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({VALIDATED_APPLICATIONS_SQL}) GROUP BY reject_reason
"""

APPLICATIONS_PER_PAN_SQL = f"""
SELECT pan_clean, count(*)::BIGINT AS n_applications,
  count(*) FILTER (WHERE reject_reason IS NULL)::BIGINT AS n_accepted,
  min(submitted_at) AS first_submitted_at, max(submitted_at) AS last_submitted_at,
  arg_max(application_id, {{'t': submitted_at, 'i': application_id}}) AS last_application_id
FROM ({VALIDATED_APPLICATIONS_SQL}) WHERE pan_clean IS NOT NULL GROUP BY pan_clean
"""

DAILY_DECISION_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, count(*)::BIGINT AS n_applications,
  count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS n_rejected,
  count(*) FILTER (WHERE decision = 'Low Risk')::BIGINT AS n_low_risk,
  count(*) FILTER (WHERE decision = 'High Risk')::BIGINT AS n_high_risk
FROM ({SCORED_APPLICATIONS_SQL}) GROUP BY 1
"""

DECISION_COUNTS_BY_BAND_SQL = f"""
SELECT applicant_type, band, decision, count(*)::BIGINT AS n, avg(probability) AS mean_probability
FROM ({SCORED_APPLICATIONS_SQL}) WHERE reject_reason IS NULL GROUP BY 1, 2, 3
"""

APPLICANT_FEATURES_SQL = f"""
WITH a AS (SELECT * FROM ({VALIDATED_APPLICATIONS_SQL}) WHERE reject_reason IS NULL),
b AS (
  SELECT application_id, CAST(age AS DOUBLE) AS age, monthly_income AS i, required_loan AS l,
    CASE WHEN missed_payment = 'No' THEN 0e0 ELSE 1e0 END AS late,
    CASE WHEN missed_payment = 'Yes, multiple times' THEN 1e0 ELSE 0e0 END AS severe,
    CASE WHEN existing_loan = 'No' THEN 0e0 ELSE 1e0 END AS open_lines
  FROM a
)
SELECT application_id, least(i / (i + 1e0) * 3e-1, 1e0) AS utilization, age, late AS late_30_59,
  l / (i * 12e0 + 1e0) AS debt_ratio, i AS monthly_income, open_lines, severe AS late_90,
  0e0 AS real_estate_loans, 0e0 AS late_60_89, 0e0 AS dependents, late AS total_late,
  late + severe AS delinquency_score, l / (i * 12e0 + 1e0) / (i + 1e0) AS debt_to_income,
  i AS income_per_dependent
FROM b
"""

CHANNEL_REJECT_RATES_SQL = f"""
WITH outcomes AS (
  SELECT f.channel, date_trunc('month', f.submitted_at AT TIME ZONE 'UTC')::DATE AS month, i.reject_reason,
         count(*) AS n
  FROM ({INGESTED_APPLICATIONS_SQL}) i JOIN ({DISTINCT_APPLICATIONS_SQL}) f USING (application_id)
  GROUP BY ALL
)
SELECT *, (sum(n) OVER (PARTITION BY channel, month))::BIGINT AS n_applications,
       n / sum(n) OVER (PARTITION BY channel, month) AS rate
FROM outcomes
"""

THRESHOLD_SWEEP_SQL = f"""
WITH accepted AS (SELECT probability FROM ({EVALUATED_APPLICATIONS_SQL}) WHERE reject_reason IS NULL),
cuts AS (SELECT (5 * i)::INT AS cutoff_percent FROM range(1, 20) t(i)),
counts AS (
  SELECT cutoff_percent, count(*) FILTER (probability < cutoff_percent / 100e0) AS low, count(probability) AS total
  FROM cuts LEFT JOIN accepted ON true GROUP BY cutoff_percent
)
SELECT cutoff_percent, 'Low Risk' AS decision, low AS n, low / nullif(total, 0) AS share FROM counts
UNION ALL
SELECT cutoff_percent, 'High Risk', total - low, (total - low) / nullif(total, 0) FROM counts
"""

REPEAT_APPLICANT_DRIFT_SQL = f"""
WITH accepted AS (
  SELECT e.application_id, e.probability, i.pan_clean, i.submitted_at
  FROM ({EVALUATED_APPLICATIONS_SQL}) e JOIN ({INGESTED_APPLICATIONS_SQL}) i USING (application_id)
  WHERE e.reject_reason IS NULL
),
placed AS (
  SELECT *, count(*) OVER (PARTITION BY pan_clean) AS n_accepted,
         row_number() OVER (PARTITION BY pan_clean ORDER BY submitted_at, application_id) AS place
  FROM accepted
)
SELECT a.pan_clean, a.n_accepted, a.application_id AS first_application_id, b.application_id AS last_application_id,
       a.probability AS first_probability, b.probability AS last_probability,
       b.probability - a.probability AS change
FROM placed a JOIN placed b ON a.pan_clean = b.pan_clean AND a.place = 1 AND b.place = b.n_accepted AND b.n_accepted > 1
"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT channel, (epoch_us(received_at) - epoch_us(submitted_at)) / 1e6 AS delay FROM ({DISTINCT_APPLICATIONS_SQL}))
SELECT channel, count(*) AS n_applications, count(*) FILTER (delay < 0) AS n_negative,
  quantile_cont(delay, 0.5) AS p50, quantile_cont(delay, 0.9) AS p90, quantile_cont(delay, 0.99) AS p99,
  quantile_cont(delay, 0.999) AS p999, max(delay) AS max_delay
FROM d GROUP BY channel
"""

LOAN_STACKING_SQL = f"""
SELECT application_id, pan_clean, count(*) OVER recent AS n_recent, sum(required_loan) OVER recent AS requested_recent
FROM (SELECT *, epoch_us(submitted_at) AS us FROM ({VALIDATED_APPLICATIONS_SQL}) WHERE reject_reason IS NULL)
WINDOW recent AS (PARTITION BY pan_clean ORDER BY us RANGE BETWEEN 2592000000000 PRECEDING AND CURRENT ROW)
"""

_NAME_KEY = f"""nullif(lower(regexp_replace(regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g')), '')"""

PAN_CORRECTIONS_SQL = f"""
WITH feed AS (
  SELECT n.*, {_NAME_KEY} AS name_key FROM ({NORMALIZED_PANS_SQL}) n JOIN ({DISTINCT_APPLICATIONS_SQL}) USING (application_id)
),
typed AS (SELECT DISTINCT name_key, pan_clean AS t FROM feed WHERE NOT pan_valid),
known AS (SELECT DISTINCT name_key, pan_clean AS p FROM feed WHERE pan_valid),
found AS (
  SELECT name_key, t, count(*) AS n, min(p) AS p FROM typed JOIN known USING (name_key)
  WHERE CASE length(t)
    WHEN 10 THEN len(list_filter(range(1, 11), lambda i: substr(t, i, 1) <> substr(p, i, 1))) = 1
    WHEN 9 THEN list_contains(list_transform(range(10), lambda i: substr(p, 1, i) || substr(p, i + 2)), t)
    WHEN 11 THEN list_contains(list_transform(range(11), lambda i: substr(t, 1, i) || substr(t, i + 2)), p)
    ELSE false END
  GROUP BY ALL
)
SELECT application_id, pan_clean AS typed_pan, coalesce(n, 0) AS n_candidates, CASE WHEN n = 1 THEN p END AS suggested_pan
FROM feed LEFT JOIN found ON feed.name_key = found.name_key AND feed.pan_clean = found.t WHERE NOT pan_valid
"""

# The answer can only lie beside a loan at which the scorecard's ratio passes a limit.
COUNTER_OFFERS_SQL = f"""
WITH refused AS (SELECT * FROM ({SCORED_APPLICATIONS_SQL}) WHERE decision = 'High Risk'),
tries AS (
  SELECT f.* REPLACE (application_id * 100 + 10 * step + shift AS application_id,
    greatest(floor(ratio * (CASE applicant_type WHEN 'MSME' THEN monthly_revenue ELSE monthly_income END + 1)) + shift - 3, 0) AS required_loan)
  FROM (SELECT DISTINCT ON (application_id) * FROM loan_applications SEMI JOIN refused USING (application_id)) f,
    (VALUES (0, 0), (1, 2), (2, 5), (3, 6), (4, 10), (5, 12)) AS limits(step, ratio), range(7) AS shifts(shift)
),
best AS (
  SELECT application_id // 100 AS application_id, CAST(max(required_loan) AS BIGINT) AS largest_loan,
    max_by(probability, required_loan) AS offer_probability
  FROM ({SCORED_APPLICATIONS_SQL.replace("FROM loan_applications", "FROM tries")}) WHERE probability < 0.5 GROUP BY 1
)
SELECT application_id, required_loan, largest_loan, offer_probability FROM refused LEFT JOIN best USING (application_id)
"""
