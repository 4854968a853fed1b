"""The two hand-written scorecards and what the report derives from a probability.

A scorecard starts from a base probability and adds one adjustment per factor,
in a fixed order, in binary double arithmetic; within a factor the first
matching rule wins and no match adds nothing. The total is clamped to
[0.02, 0.97]. Decimal arithmetic or another order changes some results in the
last bit, and a few of those flip the 0.5 decision, so the order below is part
of the meaning.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PROBABILITY_FLOOR = 0.02
PROBABILITY_CEILING = 0.97

Rule = tuple[Column, float]


def _first_match(rules: Sequence[Rule]) -> Column:
    """The adjustment of the first rule whose condition holds, else 0.0."""
    expr = None
    for condition, adjustment in rules:
        expr = F.when(condition, F.lit(float(adjustment))) if expr is None else expr.when(
            condition, F.lit(float(adjustment))
        )
    return expr.otherwise(F.lit(0.0))


def _scorecard(base: float, factors: Iterable[Sequence[Rule]]) -> Column:
    total = F.lit(float(base))
    for rules in factors:
        total = total + _first_match(rules)
    # Only accepted applications are scored and their answers are never null,
    # so the clamp (which skips nulls) always sees a number here.
    return F.least(F.greatest(total, F.lit(PROBABILITY_FLOOR)), F.lit(PROBABILITY_CEILING))


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator, denominator + F.lit(1.0))


def individual_factors(
    age: Column,
    monthly_income: Column,
    required_loan: Column,
    missed_payment: Column,
    existing_loan: Column,
    years_employment: Column,
    has_insurance: Column,
) -> dict[str, list[Rule]]:
    """The rules of an individual applicant's scorecard by factor, in the order they are added."""
    loan_to_income = _ratio(required_loan, monthly_income)
    return {
        "age": [(age < 25, 0.10), (age > 55, 0.05)],
        "loan_to_income": [(loan_to_income > 10, 0.20), (loan_to_income > 5, 0.10), (loan_to_income < 2, -0.05)],
        "missed_payment": [(missed_payment == "Yes, multiple times", 0.25), (missed_payment == "Yes, once or twice", 0.12)],
        "existing_loan": [(existing_loan == "Yes, heavy burden", 0.15), (existing_loan == "Yes, manageable", 0.05)],
        "years_employment": [(years_employment < 1, 0.15), (years_employment < 3, 0.05), (years_employment >= 5, -0.05)],
        "has_insurance": [(has_insurance, -0.05)],
    }


def individual_risk(*answers: Column) -> Column:
    """Default probability of an individual applicant; takes the answers of ``individual_factors``."""
    return _scorecard(0.15, individual_factors(*answers).values())


def msme_factors(
    business_age: Column,
    gst_registered: Column,
    monthly_revenue: Column,
    profit_margin_pct: Column,
    required_loan: Column,
    missed_payment: Column,
    existing_loan: Column,
    years_employment: Column,
    has_insurance: Column,
) -> dict[str, list[Rule]]:
    """The rules of a small business (MSME) applicant's scorecard by factor, in the order they are added."""
    loan_to_revenue = _ratio(required_loan, monthly_revenue)
    return {
        "business_age": [(business_age < 1, 0.20), (business_age < 3, 0.10), (business_age >= 5, -0.08)],
        "gst_registered": [(~gst_registered, 0.12)],
        "loan_to_revenue": [(loan_to_revenue > 12, 0.20), (loan_to_revenue > 6, 0.10), (loan_to_revenue < 2, -0.05)],
        "profit_margin_pct": [(profit_margin_pct < 5, 0.15), (profit_margin_pct < 15, 0.05), (profit_margin_pct >= 25, -0.08)],
        "missed_payment": [(missed_payment == "Yes, multiple times", 0.20), (missed_payment == "Yes, once or twice", 0.10)],
        "existing_loan": [(existing_loan == "Yes, heavy burden", 0.12), (existing_loan == "Yes, manageable", 0.04)],
        "years_employment": [(years_employment < 1, 0.08), (years_employment >= 5, -0.04)],
        "has_insurance": [(has_insurance, -0.05)],
    }


def msme_risk(*answers: Column) -> Column:
    """Default probability of a small business (MSME) applicant; takes the answers of ``msme_factors``.

    The owner's age and income do not enter this scorecard.
    """
    return _scorecard(0.20, msme_factors(*answers).values())


def raising_factors(factors: Mapping[str, Sequence[Rule]]) -> Column:
    """Array of (factor, adjustment) that raise the probability, strongest first, ties in scorecard order."""
    each = F.array(*[
        F.struct((-_first_match(rules)).alias("lowers"), F.lit(place).alias("place"), F.lit(factor).alias("factor"))
        for place, (factor, rules) in enumerate(factors.items())
    ])
    raising = F.array_sort(F.filter(each, lambda f: f["lowers"] < 0))
    return F.transform(raising, lambda f: F.struct(f["factor"].alias("factor"), (-f["lowers"]).alias("adjustment")))


def credit_score(probability: Column) -> Column:
    """850 - 550 * p, truncated to an integer and clamped to 300..850; null for a null p.

    (least/greatest skip nulls, so the clamp alone would turn a missing
    probability into 300.)
    """
    raw = F.floor(F.lit(850.0) - probability * F.lit(550.0))
    return F.when(probability.isNotNull(), F.least(F.greatest(raw, F.lit(300)), F.lit(850)).cast("int"))


# Reported bands with their colour markers, from the highest score down.
SCORE_BANDS = (
    (750, "Excellent", "🟢"),
    (700, "Good", "🟡"),
    (650, "Fair", "🟠"),
    (600, "Poor", "🔴"),
)
LOWEST_BAND = ("Very Poor", "🔴")

# Segments of the six-band score gauge, from the highest score down.
GAUGE_BANDS = (
    (750, "Excellent"),
    (700, "Very Good"),
    (650, "Good"),
    (580, "Fair"),
    (500, "Poor"),
)
LOWEST_GAUGE_BAND = "Very Poor"


def _cascade(score: Column, cuts: Sequence[tuple[int, str]], default: str) -> Column:
    """The label of the first cut-off (highest first) the score reaches."""
    (first_cut, first_label), *rest = cuts
    expr = F.when(score >= first_cut, first_label)
    for cut, label in rest:
        expr = expr.when(score >= cut, label)
    return expr.otherwise(default)


def score_band(score: Column) -> Column:
    """The reported band of a credit score."""
    return _cascade(score, [(cut, band) for cut, band, _ in SCORE_BANDS], LOWEST_BAND[0])


def band_marker(score: Column) -> Column:
    """The colour marker shown beside the reported band."""
    return _cascade(score, [(cut, marker) for cut, _, marker in SCORE_BANDS], LOWEST_BAND[1])


def gauge_band(score: Column) -> Column:
    """The gauge segment that holds the score; a shared edge belongs to the higher segment."""
    return _cascade(score, list(GAUGE_BANDS), LOWEST_GAUGE_BAND)


def risk_decision(probability: Column) -> Column:
    """'Low Risk' below 0.5 (unrounded), else 'High Risk'."""
    return F.when(probability < 0.5, "Low Risk").otherwise("High Risk")


def probability_text(probability: Column) -> Column:
    """100 * p to one decimal, then ' %', e.g. '15.0 %'."""
    return F.format_string("%.1f %%", F.round(probability * F.lit(100.0), 1))


def verdict_text(decision: Column) -> Column:
    """The verdict line of the report."""
    return F.when(decision == "Low Risk", "LOW RISK ✓").otherwise("HIGH RISK ✗")
