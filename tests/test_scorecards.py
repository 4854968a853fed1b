"""Worked scorecard, band, validation and report-format cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskweave.operators.applications import evaluate, format_generated_on, report_details
from riskweave.operators.validation import failed_fields, with_validation
from riskweave.schema import APPLICATION_SCHEMA

BASE = dict(
    application_id=1, submitted_at=dt.datetime(2025, 1, 1), received_at=dt.datetime(2025, 1, 1),
    channel="web", applicant_type="Individual", name="Test Person", pan="ABCDE1234F", age=30,
    monthly_income=40000.0, required_loan=200000.0, missed_payment="No", existing_loan="No",
    years_employment=3, has_insurance=False, business_age=None, gst_registered=None,
    monthly_revenue=None, profit_margin_pct=None,
)

# (overrides, probability, score, band, decision); the applicants are made up for the test.
CASES = [
    ({}, 0.15, 767, "Excellent", "Low Risk"),
    (dict(required_loan=0.0, years_employment=5, has_insurance=True), 0.02, 839, "Excellent", "Low Risk"),
    (dict(age=22, monthly_income=0.0, missed_payment="Yes, multiple times", existing_loan="Yes, heavy burden",
          years_employment=0), 0.97, 316, "Very Poor", "High Risk"),
    (dict(required_loan=50000.0, missed_payment="Yes, multiple times", existing_loan="Yes, manageable",
          years_employment=0, has_insurance=True), 0.49999999999999994, 575, "Very Poor", "Low Risk"),
    (dict(age=22, missed_payment="Yes, multiple times"), 0.5, 575, "Very Poor", "High Risk"),
    (dict(missed_payment="Yes, multiple times", existing_loan="Yes, heavy burden", years_employment=0),
     0.7000000000000001, 464, "Very Poor", "High Risk"),
    (dict(applicant_type="MSME", age=35, monthly_income=50000.0, required_loan=500000.0, business_age=3,
          gst_registered=True, monthly_revenue=200000.0, profit_margin_pct=15), 0.2, 740, "Good", "Low Risk"),
    (dict(applicant_type="MSME", age=35, monthly_income=50000.0, required_loan=700000.0,
          missed_payment="Yes, once or twice", years_employment=0, has_insurance=True, business_age=5,
          gst_registered=True, monthly_revenue=100000.0, profit_margin_pct=4),
     0.49999999999999994, 575, "Very Poor", "Low Risk"),
    (dict(applicant_type="MSME", age=35, monthly_income=50000.0, required_loan=500000.0,
          missed_payment="Yes, multiple times", existing_loan="Yes, heavy burden", years_employment=0,
          business_age=0, gst_registered=False, monthly_revenue=0.0, profit_margin_pct=0),
     0.97, 316, "Very Poor", "High Risk"),
]


def _rows(spark, overrides_list):
    rows = []
    for i, o in enumerate(overrides_list):
        r = dict(BASE, **o)
        r["application_id"] = i + 1
        rows.append(tuple(r[f.name] for f in APPLICATION_SCHEMA.fields))
    return spark.createDataFrame(rows, APPLICATION_SCHEMA)


def test_worked_scorecard_cases(spark):
    out = {r["application_id"]: r for r in evaluate(_rows(spark, [c[0] for c in CASES])).collect()}
    for i, (_, p, score, band, decision) in enumerate(CASES):
        r = out[i + 1]
        assert r["reject_reason"] is None
        assert r["probability"] == p, (i, r["probability"])
        assert r["credit_score"] == score
        assert r["band"] == band
        assert r["decision"] == decision
    assert out[4]["probability_text"] == "50.0 %"
    assert out[1]["probability_text"] == "15.0 %"
    assert out[1]["marker"] == "🟢"


@pytest.mark.parametrize(
    "score,band,gauge",
    [(750, "Excellent", "Excellent"), (749, "Good", "Very Good"), (700, "Good", "Very Good"),
     (699, "Fair", "Good"), (650, "Fair", "Good"), (649, "Poor", "Fair"), (600, "Poor", "Fair"),
     (599, "Very Poor", "Fair"), (580, "Very Poor", "Fair"), (579, "Very Poor", "Poor"),
     (500, "Very Poor", "Poor"), (499, "Very Poor", "Very Poor")],
)
def test_band_edges(spark, score, band, gauge):
    from riskweave.functions.scorecard import gauge_band, score_band

    row = spark.range(1).select(score_band(F.lit(score)).alias("b"), gauge_band(F.lit(score)).alias("g")).first()
    assert (row["b"], row["g"]) == (band, gauge)


def test_pan_and_name_checks(spark):
    pans = ["ABCDE1234F", "abcde1234f", " \tABCDE1234F\t ", " abcde1234f ", "ABCD1234F",
            "ABCDE12345", "ABCDE 1234F", "", None, "ＡBCDE1234F"]
    df = _rows(spark, [dict(pan=p) for p in pans])
    got = {r["application_id"]: r for r in with_validation(df).collect()}
    valid = [True, True, True, True, False, False, False, False, False, False]
    for i, v in enumerate(valid):
        assert got[i + 1]["accepted"] == v, pans[i]
        assert (got[i + 1]["reject_reason"] == "invalid_pan") == (not v)
    assert got[3]["pan_clean"] == "ABCDE1234F"
    names = [" ", "\t ", None, "  Ravi"]
    got = {r["application_id"]: r["reject_reason"] for r in with_validation(_rows(spark, [dict(name=n) for n in names])).collect()}
    assert got == {1: "blank_name", 2: "blank_name", 3: "blank_name", 4: None}


def test_domain_failures_order_and_business_fields(spark):
    df = _rows(
        spark,
        [
            dict(age=17, missed_payment="no", has_insurance=None),
            dict(applicant_type="MSME", business_age=None, gst_registered=True, monthly_revenue=1e9,
                 profit_margin_pct=130),
            dict(business_age=120),  # an individual's leftover business fields are not checked
            dict(applicant_type="msme"),
        ],
    )
    got = {r["application_id"]: r for r in with_validation(df).withColumn("f", failed_fields()).collect()}
    assert got[1]["f"] == ["age", "missed_payment", "has_insurance"]
    assert got[1]["reject_reason"] == "invalid_age"
    assert got[2]["f"] == ["business_age", "monthly_revenue", "profit_margin_pct"]
    assert got[3]["f"] == [] and got[3]["accepted"]
    assert got[4]["reject_reason"] == "invalid_applicant_type"


def test_rejected_rows_are_not_scored(spark):
    out = evaluate(_rows(spark, [dict(pan="bad", applicant_type="MSME")])).first()
    assert out["reject_reason"] == "invalid_pan"
    assert out["applicant_type"] == "MSME"
    assert all(out[c] is None for c in ("probability", "credit_score", "band", "decision", "probability_text"))


def test_report_details_format(spark):
    df = _rows(
        spark,
        [
            dict(pan=" abcde1234f"),
            dict(applicant_type="MSME", monthly_income=1234.5, required_loan=12345678.25, business_age=3,
                 gst_registered=False, monthly_revenue=200000.0, profit_margin_pct=15),
        ],
    )
    rows = df.select("application_id", F.inline(report_details())).collect()
    ind = [(r["field"], r["value"]) for r in rows if r["application_id"] == 1]
    assert ind == [
        ("Name", "Test Person"), ("PAN", " ABCDE1234F"), ("Age", "30"), ("Monthly Income", "₹ 40,000"),
        ("Required Loan", "₹ 200,000"), ("Missed Payment", "No"), ("Existing Loan", "No"),
        ("Years of Employment", "3"), ("Insurance", "No"),
    ]
    biz = {r["field"]: r["value"] for r in rows if r["application_id"] == 2}
    assert biz["Owner Monthly Income"] == "₹ 1,234.5"
    assert biz["Required Loan"] == "₹ 12,345,678.25"
    assert biz["Business Age"] == "3 years"
    assert biz["Profit Margin"] == "15 %"
    assert biz["GST Registered"] == "No"
    assert [r["pos"] for r in rows if r["application_id"] == 2] == list(range(1, 14))


def test_generated_on_format():
    stamp = dt.datetime(2027, 1, 9, 15, 5, tzinfo=dt.timezone.utc)
    assert format_generated_on(stamp) == "09 January 2027, 03:05 PM"
    assert format_generated_on(dt.datetime(2027, 1, 9, 0, 7)) == "09 January 2027, 12:07 AM"


def test_report_summary_block(spark):
    from riskweave.operators.applications import report_summary

    evaluated = evaluate(_rows(spark, [{}, dict(pan="bad")]))
    stamp = dt.datetime(2027, 1, 9, 15, 5, tzinfo=dt.timezone.utc)
    rows = {r["application_id"]: r for r in report_summary(evaluated, stamp).collect()}
    assert set(rows) == {1}  # rejected applications get no report
    r = rows[1]
    assert r["subtitle"] == "Type: Individual  |  Generated on 09 January 2027, 03:05 PM"
    assert (r["credit_score"], r["band"], r["default_probability"], r["result"]) == (
        "767", "Excellent", "15.0 %", "LOW RISK ✓"
    )


def test_money_prints_its_shortest_digits(spark):
    from riskweave.functions.text import rupees

    amounts = {0.0: "0", 0.0005: "0.0005", 0.00012345: "0.00012345", 0.001: "0.001", 1234.5: "1,234.5", 1e7: "10,000,000",
               12345678.25: "12,345,678.25", 3e-10: "0.0000000003", 99999999.99: "99,999,999.99"}
    df = spark.createDataFrame([(a,) for a in amounts], "a double")
    assert {r.a: r.t for r in df.select("a", rupees(F.col("a")).alias("t")).collect()} == {a: "₹ " + t for a, t in amounts.items()}
