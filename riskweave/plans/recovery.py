"""Jobs that win back applicants: smaller loans for those refused, corrections for mistyped PANs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.text import clean_pan, pan_is_valid, same_name_key
from riskweave.operators import applications as ops
from riskweave.operators.pan_corrections import suggest_corrections
from riskweave.operators.validation import with_validation
from riskweave.plans.applications import load_feed


def counter_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest loan that each applicant judged high risk could have as low risk, all other answers unchanged.

    Both offer columns are null where even a loan of 0 is high risk.
    """
    accepted = with_validation(load_feed(spark, data_dir)).where("accepted")
    refused = accepted.where(ops.scorecard_probability() >= 0.5)
    offered = refused.withColumn("largest_loan", ops.largest_low_risk_loan())
    at_offer = ops.scorecard_probability(F.col("largest_loan").cast("double"))
    return offered.select(
        "application_id", "required_loan", "largest_loan",
        F.when(F.col("largest_loan").isNotNull(), at_offer).alias("offer_probability"),
    )


def suggest_pan_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The PAN that an applicant rejected for a mistyped one probably meant, from applications under the same name."""
    feed = load_feed(spark, data_dir).select(
        "application_id", same_name_key(F.col("name")).alias("name_key"), clean_pan(F.col("pan")).alias("typed_pan"),
        pan_is_valid(F.col("pan")).alias("valid"),
    )
    known = feed.where("valid").select("name_key", F.col("typed_pan").alias("pan"))
    return suggest_corrections(feed.where("NOT valid"), known)
