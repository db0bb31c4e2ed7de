"""clinrisk: clinical sepsis-risk analytics on Spark.

Builds labelled cohorts and admission-level feature tables from hospital
records, derives clinical scores, trains and evaluates classifiers, explains
predictions, analyses clinical notes and chat messages, and turns streams of
measurements and predictions into alerts and dashboard counts.

Every job is expressed with DataFrames, Spark SQL functions, Spark ML and
Structured Streaming so that Catalyst plans it and it runs unchanged from a
laptop to a large cluster.
"""

__version__ = "0.1.0"
