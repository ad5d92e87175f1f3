"""yardstick: Spark-native measurement jobs for products, experiments and models.

Every public operator takes and returns a pyspark DataFrame.  The jobs in
``yardstick.plans`` read the raw tables from a folder of Parquet files and
compose the operators into the reports a data team publishes: product KPIs,
experiment read-outs, credit-risk features and models, model monitoring,
TV attribution and device telemetry.
"""

__all__ = ["session"]
