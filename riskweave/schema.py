"""Column names, declared schemas and model constants shared by all jobs."""

from pyspark.sql import types as T

# The 14 model features, in the order the stored ensemble and the training run use.
MODEL_FEATURES = (
    "utilization",
    "age",
    "late_30_59",
    "debt_ratio",
    "monthly_income",
    "open_lines",
    "late_90",
    "real_estate_loans",
    "late_60_89",
    "dependents",
    "total_late",
    "delinquency_score",
    "debt_to_income",
    "income_per_dependent",
)

# Raw borrower columns (before the four derived features).
RAW_BORROWER_FEATURES = MODEL_FEATURES[:10]
DERIVED_FEATURES = MODEL_FEATURES[10:]

# Columns clipped at their 99th percentile before training and scoring.
CAPPED_COLUMNS = ("utilization", "debt_ratio", "monthly_income")

BORROWER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("utilization", T.DoubleType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("late_30_59", T.IntegerType()),
        T.StructField("debt_ratio", T.DoubleType()),
        T.StructField("monthly_income", T.DoubleType()),
        T.StructField("open_lines", T.IntegerType()),
        T.StructField("late_90", T.IntegerType()),
        T.StructField("real_estate_loans", T.IntegerType()),
        T.StructField("late_60_89", T.IntegerType()),
        T.StructField("dependents", T.IntegerType()),
    ]
)

APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("applicant_type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("pan", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("monthly_income", T.DoubleType()),
        T.StructField("required_loan", T.DoubleType()),
        T.StructField("missed_payment", T.StringType()),
        T.StructField("existing_loan", T.StringType()),
        T.StructField("years_employment", T.IntegerType()),
        T.StructField("has_insurance", T.BooleanType()),
        T.StructField("business_age", T.IntegerType()),
        T.StructField("gst_registered", T.BooleanType()),
        T.StructField("monthly_revenue", T.DoubleType()),
        T.StructField("profit_margin_pct", T.IntegerType()),
    ]
)

MODEL_TREES_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("leaf_value", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
        T.StructField("gain", T.DoubleType()),
    ]
)

# Form answers the application forms offer, in the order shown.
MISSED_PAYMENT_CHOICES = ("No", "Yes, once or twice", "Yes, multiple times")
EXISTING_LOAN_CHOICES = ("No", "Yes, manageable", "Yes, heavy burden")
APPLICANT_TYPES = ("Individual", "MSME")

DETAILS_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("pos", T.IntegerType()),
            T.StructField("field", T.StringType()),
            T.StructField("value", T.StringType()),
        ]
    )
)
