"""Readers that bind columns by name and cast them to declared types.

Nothing is inferred: each reader selects the declared columns by name, casts
them, and turns NaN in floating-point columns into SQL NULL, so "missing"
means one thing everywhere downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.schema import APPLICATION_SCHEMA, BORROWER_SCHEMA, MODEL_TREES_SCHEMA
from riskweave.sources.snapshots import file_system


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(col: Column) -> Column:
    """NULL where the value is NaN, the value otherwise."""
    return F.when(~F.isnan(col), col)


def _typed(df: DataFrame, schema: T.StructType, *, required: bool = True) -> DataFrame:
    cols = []
    for field in schema.fields:
        if field.name not in df.columns:
            if required:
                raise ValueError(f"column {field.name!r} is missing from the input")
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_borrowers(spark: SparkSession, path: str, *, labelled: bool = True) -> DataFrame:
    """Borrower records from Parquet, typed by name, NaN read as missing.

    An unlabelled batch may lack the label column or carry it as a null
    placeholder; either way ``label`` is present and null.
    """
    raw = spark.read.parquet(path)
    if not labelled:
        raw = raw.withColumn("label", F.lit(None).cast("int"))
    return _typed(raw, BORROWER_SCHEMA)


# Header names of the public borrower CSV layout and the names used here.
BORROWER_CSV_HEADER = {
    "SeriousDlqin2yrs": "label",
    "RevolvingUtilizationOfUnsecuredLines": "utilization",
    "age": "age",
    "NumberOfTime30-59DaysPastDueNotWorse": "late_30_59",
    "DebtRatio": "debt_ratio",
    "MonthlyIncome": "monthly_income",
    "NumberOfOpenCreditLinesAndLoans": "open_lines",
    "NumberOfTimes90DaysLate": "late_90",
    "NumberRealEstateLoansOrLines": "real_estate_loans",
    "NumberOfTime60-89DaysPastDueNotWorse": "late_60_89",
    "NumberOfDependents": "dependents",
}


def read_borrowers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Borrower records from a CSV with a header whose first column is the id.

    All columns are read as strings (``NA`` is missing) and then cast by
    name, so a column of ``NA`` values never turns a number into a string.
    """
    raw = spark.read.csv(path, header=True, nullValue="NA", inferSchema=False)
    first = raw.columns[0]
    renamed = raw.withColumnRenamed(first, "id")
    for header, name in BORROWER_CSV_HEADER.items():
        if header in renamed.columns:
            renamed = renamed.withColumnRenamed(header, name)
    if "label" not in renamed.columns:
        renamed = renamed.withColumn("label", F.lit(None).cast("int"))
    # A column of whole numbers with gaps is often written as 2.0.
    whole = [f.name for f in BORROWER_SCHEMA.fields if isinstance(f.dataType, T.IntegerType)]
    renamed = renamed.withColumns({c: F.col(c).cast("double") for c in whole if c in renamed.columns})
    return _typed(renamed, BORROWER_SCHEMA)


def import_borrower_files(spark: SparkSession, labelled_path: str, unlabelled_path: str) -> DataFrame:
    """Labelled and unlabelled borrower CSV files as one typed table; ``dataset`` is 'train' or 'batch'."""
    train = read_borrowers_csv(spark, labelled_path)
    batch = read_borrowers_csv(spark, unlabelled_path).withColumn("label", F.lit(None).cast("int"))
    return train.select(F.lit("train").alias("dataset"), "*").unionByName(
        batch.select(F.lit("batch").alias("dataset"), "*")
    )


def read_applications(spark: SparkSession, path: str) -> DataFrame:
    """The application feed with its declared schema."""
    return _typed(spark.read.schema(APPLICATION_SCHEMA).parquet(path), APPLICATION_SCHEMA)


def read_model_trees(spark: SparkSession, path: str) -> DataFrame:
    """A boosted ensemble stored as one row per tree node.

    Repeated deliveries of a node are copies, so one row per (tree, node) is kept.
    """
    trees = _typed(spark.read.parquet(path), MODEL_TREES_SCHEMA)
    return trees.dropDuplicates(["tree", "node"])


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty one of ``schema`` if nothing has been written there."""
    fs, folder = file_system(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(folder) else spark.createDataFrame([], schema)
