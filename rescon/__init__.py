"""Residue-contact classification on Spark.

The package turns raw landed text (an ARFF-style header file, a wide headerless
CSV of residue-pair descriptors and a narrow labelled CSV) into typed tables,
balances and splits them, tunes MLlib classifiers and reports metrics as
DataFrames.  Every step is a DataFrame-in, DataFrame-out function so that jobs
compose and Catalyst sees whole plans.

Sub-packages:

* ``sources``   – reading and judging the raw text tables, CSV sinks.
* ``functions`` – column expressions shared by the jobs (text parsing, hashing).
* ``operators`` – sampling, pair merging, features, models and metrics.
* ``plans``     – end-to-end jobs over a folder of input tables.
* ``streaming`` – continuous versions of the extraction and daily counts.
"""

__all__ = ["names"]
