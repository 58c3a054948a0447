"""End-to-end jobs over the raw tables.  Each takes ``(spark, root)``, where
``root`` is the folder holding the raw Parquet tables, and returns a lazy
DataFrame."""
