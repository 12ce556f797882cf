"""Pipelines and the jobs that run them over stored tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
table per name (``results.parquet``, ``season_rows.parquet``, ...), and returns
a lazy DataFrame.  Nothing is collected to the driver.
"""
