"""Entry points: each job reads the stored tables under a root folder and returns
its result DataFrame. Signature: ``job(spark, root) -> DataFrame``."""
