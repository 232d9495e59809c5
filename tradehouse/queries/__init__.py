"""Job entry points. Each takes a Spark session and a landing folder and returns a DataFrame.

Jobs that write data use their own scratch warehouse under ``spark.checkpoint.dir``. To share a
warehouse across jobs, call :mod:`tradehouse.plans` or use the CLI.
"""
