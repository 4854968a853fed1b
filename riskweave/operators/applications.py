"""Scoring and reporting of validated loan applications.

Everything here is a per-row projection: no shuffle, no Python, so it runs
the same on a batch table and on a stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions import scorecard as sc
from riskweave.functions.features import applicant_proxy_features
from riskweave.functions.text import rupees, yes_no
from riskweave.operators.validation import with_validation
from riskweave.schema import MODEL_FEATURES


def deduplicate(applications: DataFrame) -> DataFrame:
    """One row per application_id; repeated deliveries are identical copies."""
    return applications.dropDuplicates(["application_id"])


# The answers each scorecard looks at, in the order its function takes them.
INDIVIDUAL_ANSWERS = (
    "age", "monthly_income", "required_loan", "missed_payment", "existing_loan", "years_employment", "has_insurance",
)
MSME_ANSWERS = (
    "business_age", "gst_registered", "monthly_revenue", "profit_margin_pct", "required_loan", "missed_payment",
    "existing_loan", "years_employment", "has_insurance",
)


def _by_type(individual: Column, business: Column) -> Column:
    kind = F.col("applicant_type")
    return F.when(kind == "Individual", individual).when(kind == "MSME", business)


def scorecard_probability(required_loan: Column | None = None) -> Column:
    """The scorecard that matches the applicant type; null for any other type.

    ``required_loan`` takes the place of the loan that was asked for.
    """

    def answers(names: tuple[str, ...]) -> list[Column]:
        return [F.col(n) if n != "required_loan" or required_loan is None else required_loan for n in names]

    return _by_type(sc.individual_risk(*answers(INDIVIDUAL_ANSWERS)), sc.msme_risk(*answers(MSME_ANSWERS)))


def largest_low_risk_loan(limit: int = 100_000_000) -> Column:
    """The largest whole loan up to ``limit`` that the scorecard judges low risk; null if not even 0 is.

    A larger loan never lowers the probability, so the amount is found bit by
    bit: each bit is kept if the loan with it is still low risk.
    """

    def low_risk(loan: Column) -> Column:
        return (loan <= limit) & (scorecard_probability(loan.cast("double")) < 0.5)

    bits = F.array(*[F.lit(1 << b).cast("long") for b in reversed(range(limit.bit_length()))])
    largest = F.aggregate(
        bits, F.lit(0).cast("long"), lambda loan, bit: F.when(low_risk(loan + bit), loan + bit).otherwise(loan)
    )
    return F.when(low_risk(F.lit(0)), largest)


def scorecard_reasons() -> Column:
    """Array of (factor, adjustment): what raised the applicant's scorecard probability, strongest first."""
    return _by_type(
        sc.raising_factors(sc.individual_factors(*map(F.col, INDIVIDUAL_ANSWERS))),
        sc.raising_factors(sc.msme_factors(*map(F.col, MSME_ANSWERS))),
    )


EVALUATION_COLUMNS = (
    "application_id", "applicant_type", "reject_reason", "probability", "credit_score",
    "band", "marker", "gauge_band", "decision", "probability_text",
)


def evaluate(applications: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate, then score accepted applications; rejected rows are never scored.

    A rejected row keeps its applicant_type as typed and has nulls in every
    result column.
    """
    validated = with_validation(applications)
    accepted = F.col("reject_reason").isNull()
    p = F.when(accepted, scorecard_probability())
    scored = validated.withColumn("probability", p).withColumn(
        "credit_score", sc.credit_score(F.col("probability"))
    )
    score = F.col("credit_score")
    prob = F.col("probability")
    results = {
        "band": F.when(accepted, sc.score_band(score)),
        "marker": F.when(accepted, sc.band_marker(score)),
        "gauge_band": F.when(accepted, sc.gauge_band(score)),
        "decision": F.when(accepted, sc.risk_decision(prob)),
        "probability_text": F.when(accepted, sc.probability_text(prob)),
    }
    out = scored.withColumns(results)
    extra = [k for k in keep if k not in EVALUATION_COLUMNS]
    return out.select(*EVALUATION_COLUMNS, *extra)


def proxy_features(accepted: DataFrame, keep: tuple[str, ...] = ("application_id",)) -> DataFrame:
    """(keep..., 14 model features as doubles) for accepted applications."""
    feats = applicant_proxy_features(
        F.col("age"), F.col("monthly_income"), F.col("required_loan"),
        F.col("missed_payment"), F.col("existing_loan"),
    )
    return accepted.select(*keep, *[feats[f].alias(f) for f in MODEL_FEATURES])


# Report detail fields, in print order, for each applicant type.
INDIVIDUAL_DETAIL_FIELDS = (
    "Name", "PAN", "Age", "Monthly Income", "Required Loan", "Missed Payment",
    "Existing Loan", "Years of Employment", "Insurance",
)
MSME_DETAIL_FIELDS = (
    "Owner Name", "PAN", "Owner Age", "Owner Monthly Income", "Business Age",
    "GST Registered", "Monthly Revenue", "Profit Margin", "Required Loan",
    "Missed Payment", "Existing Loan", "Years Running Business", "Insurance",
)


def _detail_values(kind: str) -> list[Column]:
    c = F.col
    pan = F.upper(c("pan"))
    if kind == "Individual":
        return [
            c("name"), pan, c("age").cast("string"), rupees(c("monthly_income")),
            rupees(c("required_loan")), c("missed_payment"), c("existing_loan"),
            c("years_employment").cast("string"), yes_no(c("has_insurance")),
        ]
    return [
        c("name"), pan, c("age").cast("string"), rupees(c("monthly_income")),
        F.concat(c("business_age").cast("string"), F.lit(" years")),
        yes_no(c("gst_registered")), rupees(c("monthly_revenue")),
        F.concat(c("profit_margin_pct").cast("string"), F.lit(" %")),
        rupees(c("required_loan")), c("missed_payment"), c("existing_loan"),
        c("years_employment").cast("string"), yes_no(c("has_insurance")),
    ]


def _details_array(kind: str, fields) -> Column:
    return F.array(
        *[
            F.struct(F.lit(i + 1).alias("pos"), F.lit(f).alias("field"), v.alias("value"))
            for i, (f, v) in enumerate(zip(fields, _detail_values(kind)))
        ]
    )


def report_details() -> Column:
    """The applicant detail block of the report as array<struct<pos, field, value>>.

    Names and answers print as typed, the PAN upper-cased with its white space
    kept, money as '₹ 200,000', business age as '3 years', margin as '15 %'.
    """
    return F.when(
        F.col("applicant_type") == "MSME", _details_array("MSME", MSME_DETAIL_FIELDS)
    ).otherwise(_details_array("Individual", INDIVIDUAL_DETAIL_FIELDS))


def format_generated_on(as_of: dt.datetime) -> str:
    """The report's generation time in UTC, e.g. '09 January 2027, 03:05 PM'."""
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc)
    months = (
        "January", "February", "March", "April", "May", "June", "July",
        "August", "September", "October", "November", "December",
    )
    hour12 = as_of.hour % 12 or 12
    half = "AM" if as_of.hour < 12 else "PM"
    return f"{as_of.day:02d} {months[as_of.month - 1]} {as_of.year:04d}, {hour12:02d}:{as_of.minute:02d} {half}"


def report_summary(evaluated: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The summary block of each accepted applicant's report."""
    stamp = format_generated_on(as_of)
    return evaluated.where(F.col("reject_reason").isNull()).select(
        "application_id",
        F.concat(
            F.lit("Type: "), F.col("applicant_type"), F.lit(f"  |  Generated on {stamp}")
        ).alias("subtitle"),
        F.col("credit_score").cast("string").alias("credit_score"),
        "band",
        F.col("probability_text").alias("default_probability"),
        sc.verdict_text(F.col("decision")).alias("result"),
    )


def report_name() -> Column:
    """Name of the stored report: 'credit_report_' and the PAN as typed, upper-cased."""
    return F.concat(F.lit("credit_report_"), F.upper(F.col("pan")))
