"""Credit-risk analytics on Spark DataFrames.

The package cleans borrower histories, derives model features, scores borrowers
with a stored boosted tree ensemble, explains those scores with exact tree
Shapley values, measures classifiers, and validates and scores loan
applications with two hand-written scorecards.

Layout:
    sources    typed readers and writers for borrower, application and model tables
    functions  Column -> Column expressions (text checks, scorecards, features)
    operators  DataFrame -> DataFrame building blocks (quantiles, trees, SHAP, kNN, ...)
    plans      end-to-end jobs, each a function of (spark, data_dir)
    streaming  Structured Streaming versions of the application jobs
"""

__version__ = "0.1.0"
