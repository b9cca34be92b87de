"""Named jobs over a folder of metering tables: each is ``f(spark, tables_dir) -> DataFrame``."""
