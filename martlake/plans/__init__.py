"""Reports and load jobs.

Each report has two faces: a function of DataFrames and parameters (the
composable API) and a ``*_job(spark, root)`` function that reads the raw
tables under ``root`` and runs the report with its default parameters.
"""
