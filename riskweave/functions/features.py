"""Engineered borrower features and the proxy features of an applicant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_late(late_30_59: Column, late_60_89: Column, late_90: Column) -> Column:
    """All late payments: 30-59 + 60-89 + 90+ days."""
    return late_30_59 + late_60_89 + late_90


def delinquency_score(late_30_59: Column, late_60_89: Column, late_90: Column) -> Column:
    """Late payments weighted by severity: 1, 2 and 3."""
    return late_30_59 + F.lit(2) * late_60_89 + F.lit(3) * late_90


def debt_to_income(debt_ratio: Column, monthly_income: Column) -> Column:
    """debt_ratio / (monthly_income + 1); missing when either input is."""
    return F.try_divide(debt_ratio, monthly_income + F.lit(1.0))


def income_per_dependent(monthly_income: Column, dependents: Column) -> Column:
    """monthly_income / (dependents + 1); missing when either input is."""
    return F.try_divide(monthly_income, dependents.cast("double") + F.lit(1.0))


def derived_borrower_features() -> dict[str, Column]:
    """The four engineered features, as expressions over a borrower row."""
    l1, l2, l3 = F.col("late_30_59"), F.col("late_60_89"), F.col("late_90")
    return {
        "total_late": total_late(l1, l2, l3),
        "delinquency_score": delinquency_score(l1, l2, l3),
        "debt_to_income": debt_to_income(F.col("debt_ratio"), F.col("monthly_income")),
        "income_per_dependent": income_per_dependent(F.col("monthly_income"), F.col("dependents")),
    }


def applicant_proxy_features(
    age: Column,
    monthly_income: Column,
    required_loan: Column,
    missed_payment: Column,
    existing_loan: Column,
) -> dict[str, Column]:
    """The 14 borrower features the stored model sees for one applicant.

    A form has no credit history, so the history features are stood in for
    by the answers. These deliberately differ from the borrower formulas:
    repeated misses count once in total_late and twice in delinquency_score.
    A business applicant is described by its owner's age and income.
    """
    income = monthly_income.cast("double")
    loan = required_loan.cast("double")
    late = F.when(missed_payment == "No", F.lit(0.0)).otherwise(F.lit(1.0))
    severe = F.when(missed_payment == "Yes, multiple times", F.lit(1.0)).otherwise(F.lit(0.0))
    debt_ratio = loan / (income * F.lit(12.0) + F.lit(1.0))
    return {
        "utilization": F.least(income / (income + F.lit(1.0)) * F.lit(0.3), F.lit(1.0)),
        "age": age.cast("double"),
        "late_30_59": late,
        "debt_ratio": debt_ratio,
        "monthly_income": income,
        "open_lines": F.when(existing_loan == "No", F.lit(0.0)).otherwise(F.lit(1.0)),
        "late_90": severe,
        "real_estate_loans": F.lit(0.0),
        "late_60_89": F.lit(0.0),
        "dependents": F.lit(0.0),
        "total_late": late,
        "delinquency_score": late + severe,
        "debt_to_income": debt_ratio / (income + F.lit(1.0)),
        "income_per_dependent": income,
    }
