"""Jobs and queries over a folder of tables: each takes ``(spark, root)``."""
