"""End-to-end jobs and reports. Each public query is ``fn(spark, data_dir, ...) -> DataFrame``."""
