"""End-to-end jobs. Each job is a function of DataFrames and parameters; each
``run_*`` function runs it on a data folder ``(spark, data_dir)`` and returns
the resulting DataFrame."""
