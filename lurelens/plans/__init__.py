"""End-to-end jobs ``job(spark, tables_dir) -> DataFrame`` and their expected-result SQL."""
