"""Jobs for the shale study, built from the operators, sources and estimators.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write tables
or reports also take an `out_dir`. Many have an independent SQL reference implementation in `sql/`,
and the tests check that both produce the same result.
"""
