"""End-to-end jobs.  Each ``*_job(spark, tables_dir, ...)`` reads the input
tables below ``tables_dir`` and returns its result as a DataFrame; given an
``out_dir`` it also writes its datasets and reports there."""
