"""Operators for preparing large language-model training corpora on Spark.

Each module holds one operator as functions from DataFrames to a DataFrame,
and the job that applies it to a folder of tables.  Nothing outside this
subpackage depends on it.
"""
