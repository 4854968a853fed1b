"""Validation of loan applications against the form's rules.

The forms bound every number and offer fixed choices for every answer. A feed
of submissions can carry anything, so each submission is checked the way the
form would have checked it: PAN first, then the name, then every answer in
form order. Business-only answers are checked only for MSME applicants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.text import clean_pan, is_blank, pan_is_valid
from riskweave.schema import APPLICANT_TYPES, EXISTING_LOAN_CHOICES, MISSED_PAYMENT_CHOICES


def _in_range(col: Column, lo: float, hi: float) -> Column:
    return col.isNotNull() & (col >= lo) & (col <= hi)


def _in_choices(col: Column, choices) -> Column:
    return col.isNotNull() & col.isin(*choices)


def is_msme(applicant_type: Column) -> Column:
    return F.coalesce(applicant_type == "MSME", F.lit(False))


# Each answer with the check that passes it, in the order the form asks them.
# The last four are business answers.
FIELD_CHECKS = (
    ("applicant_type", lambda c: _in_choices(c, APPLICANT_TYPES)),
    ("age", lambda c: _in_range(c, 18, 100)),
    ("monthly_income", lambda c: _in_range(c, 0.0, 1e7)),
    ("required_loan", lambda c: _in_range(c, 0.0, 1e8)),
    ("missed_payment", lambda c: _in_choices(c, MISSED_PAYMENT_CHOICES)),
    ("existing_loan", lambda c: _in_choices(c, EXISTING_LOAN_CHOICES)),
    ("years_employment", lambda c: _in_range(c, 0, 50)),
    ("has_insurance", lambda c: c.isNotNull()),
    ("business_age", lambda c: _in_range(c, 0, 100)),
    ("gst_registered", lambda c: c.isNotNull()),
    ("monthly_revenue", lambda c: _in_range(c, 0.0, 1e8)),
    ("profit_margin_pct", lambda c: _in_range(c, 0, 100)),
)
BUSINESS_FIELDS = ("business_age", "gst_registered", "monthly_revenue", "profit_margin_pct")


def field_failures() -> list[tuple[str, Column]]:
    """(field, failed?) for every checked answer, in form order."""
    msme = is_msme(F.col("applicant_type"))
    out = []
    for name, check in FIELD_CHECKS:
        failed = ~check(F.col(name))
        if name in BUSINESS_FIELDS:
            failed = msme & failed
        out.append((name, failed))
    return out


def failed_fields() -> Column:
    """Names of every answer that is missing or outside its domain, in form order."""
    names = [F.when(failed, F.lit(name)) for name, failed in field_failures()]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def reject_reason() -> Column:
    """The first failing check: invalid_pan, blank_name, then invalid_<field>; null if none."""
    expr = F.when(~pan_is_valid(F.col("pan")), F.lit("invalid_pan")).when(
        is_blank(F.col("name")), F.lit("blank_name")
    )
    for name, failed in field_failures():
        expr = expr.when(failed, F.lit(f"invalid_{name}"))
    return expr


def with_validation(applications: DataFrame) -> DataFrame:
    """Adds pan_clean (valid PANs only), accepted and reject_reason."""
    return (
        applications.withColumn("reject_reason", reject_reason())
        .withColumn("accepted", F.col("reject_reason").isNull())
        .withColumn(
            "pan_clean", F.when(pan_is_valid(F.col("pan")), clean_pan(F.col("pan")))
        )
    )


def normalize_pan(applications: DataFrame) -> DataFrame:
    """(application_id, pan, pan_clean, pan_valid) for every application."""
    return applications.select(
        "application_id",
        "pan",
        clean_pan(F.col("pan")).alias("pan_clean"),
        pan_is_valid(F.col("pan")).alias("pan_valid"),
    )
