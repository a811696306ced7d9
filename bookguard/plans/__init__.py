"""Stages and reports of the fraud workload, composed from the operators.

Each stage is a function of DataFrames; each ``*_job(spark, source_dir)``
function reads the raw sources of one folder and returns the stage's result.
"""
