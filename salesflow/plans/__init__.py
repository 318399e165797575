"""End-to-end jobs.  Each public job takes ``(spark, base)`` where ``base`` is
the folder holding the raw tables, and returns a lazy DataFrame."""
