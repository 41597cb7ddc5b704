"""Ready-made jobs over the shop's tables; each is ``job(spark, data_dir) -> DataFrame``."""
