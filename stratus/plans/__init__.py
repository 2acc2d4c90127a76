"""Runnable jobs: each reads the stored tables under a folder and runs one question.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Where a
question can be stated in plain SQL, the module also carries that SQL as a
constant named after what it computes; the tests run it in DuckDB over the
same tables and compare.
"""
