"""The jobs.  Each module holds DataFrame-level functions and thin job
functions of ``(spark, folder)`` that read the tables stored in ``folder``
as ``{name}.parquet`` and return the job's result as a DataFrame."""
