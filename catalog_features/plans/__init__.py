"""End-to-end jobs.  Each job is ``job(spark, data_dir)`` and returns a
DataFrame; jobs that save a named result return a reader of what they wrote.
Reference SQL (DuckDB dialect, tables as views under their names) sits next
to the job it describes, wherever the result can be stated in SQL."""
