"""Jobs: each takes ``(spark, source)`` plus settings and returns a DataFrame."""
