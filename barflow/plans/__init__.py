"""Jobs: each reads the input tables from a folder and returns its result DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters, where
``tables_dir`` holds one ``<table>.parquet`` per input table.  Jobs that write
tables put them under the folder named by ``spark.checkpoint.dir``.
"""
