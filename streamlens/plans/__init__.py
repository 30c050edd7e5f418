"""Assembled jobs.  Each public function takes ``(spark, folder)`` where
``folder`` holds the landed tables as ``<name>.parquet`` and returns the
job's result DataFrame (lazy; nothing is collected to the driver)."""
