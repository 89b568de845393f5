"""Named jobs over a folder of tables: each plan takes ``(spark, root)`` and
returns a DataFrame; write jobs also leave their tables in the work folder."""
