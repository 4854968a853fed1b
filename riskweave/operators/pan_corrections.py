"""Right PANs for mistyped ones, found among the PANs typed under the same name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAN_LENGTH = 10
SALTS = 16


def intact_halves(text: Column) -> Column:
    """The first and the last five characters, marked as such.

    Of a valid PAN with one character replaced, missing or added, one of both is intact.
    """
    half = PAN_LENGTH // 2
    return F.array(F.concat(F.lit("<"), F.left(text, F.lit(half))), F.concat(F.lit(">"), F.right(text, F.lit(half))))


def suggest_corrections(mistyped: DataFrame, known: DataFrame) -> DataFrame:
    """(application_id, typed_pan, n_candidates, suggested_pan) for every row of ``mistyped``.

    ``mistyped`` has the columns application_id, name_key and typed_pan,
    ``known`` has name_key and pan (valid). A candidate bears the same name
    and differs by one character. It is suggested if it is the only one. Rows
    without a name or a typed PAN have no candidates.

    Both sides meet on the name and an intact half of the PAN, so a name that
    very many people bear is not compared pair by pair.
    """
    name = F.unhex(F.sha2("name_key", 256)).alias("name")  # names may be thousands of characters long
    near = F.length("typed_pan").between(PAN_LENGTH - 1, PAN_LENGTH + 1)
    typed = mistyped.where(F.col("name_key").isNotNull() & near).select(name, "typed_pan").distinct()
    pans = known.where("name_key IS NOT NULL").select(name, "pan").distinct()
    pairs = typed.withColumn("half", F.explode(intact_halves(F.col("typed_pan")))).join(
        pans.withColumn("half", F.explode(intact_halves(F.col("pan")))), ["name", "half"]
    ).where(F.levenshtein("typed_pan", "pan") == 1)
    found = pairs.groupBy("name", "typed_pan").agg(F.count_distinct("pan").alias("n"), F.min("pan").alias("pan"))
    # Applications that repeat one name and typing error are spread over several tasks.
    salted = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = mistyped.select("application_id", "typed_pan", name, F.pmod(F.hash("application_id"), F.lit(SALTS)).alias("salt"))
    return rows.join(salted, ["name", "typed_pan", "salt"], "left").select(
        "application_id", "typed_pan", F.coalesce("n", F.lit(0)).cast("long").alias("n_candidates"),
        F.when(F.col("n") == 1, F.col("pan")).alias("suggested_pan"),
    )
