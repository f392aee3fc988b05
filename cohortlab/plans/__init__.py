"""Named study jobs.  Each takes ``(spark, data_dir)``, reads the study tables
stored under ``data_dir`` and returns the result DataFrame lazily."""
