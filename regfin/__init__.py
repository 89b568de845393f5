"""regfin: company-register and annual-filing analytics on Spark.

Every operator takes and returns DataFrames and runs over whole tables; the
``plans`` package wires operators into named jobs that read a folder of
Parquet tables.
"""

__version__ = "0.1.0"
