"""Whole jobs over a data folder: each takes ``(spark, data_dir)``, writes what
the job owns below the session's warehouse folder and returns its result as a
DataFrame."""
