"""Jobs: each reads raw tables from a folder and returns a report DataFrame.

Every job has the signature ``job(spark, base) -> DataFrame`` where ``base``
is the folder holding one Parquet table per name.  Where a report can be
stated in plain SQL, the module also carries that SQL as a constant; the
test-suite runs it in DuckDB over the same files and compares.
"""
