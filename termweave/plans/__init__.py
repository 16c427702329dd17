"""The jobs and reports, as functions from DataFrames to DataFrames.

Each module also offers entry points taking ``(spark, data_dir)``: they read the tables stored as
Parquet under ``data_dir`` and return the job's result as a lazy DataFrame.
"""
