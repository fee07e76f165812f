"""Jobs: each reads a dataset folder's tables and returns its result as a DataFrame.

Every job function takes ``(spark, tables_dir)``.  Jobs that also write files
(stores, CSV exports, quarantines) write under the shared folder named by
``spark.checkpoint.dir``.
"""
