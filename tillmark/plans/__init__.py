"""Jobs and reports: functions that take a SparkSession and an input directory and return a result.

The input directory holds one Parquet file or directory per table, named ``<table>.parquet``. Pass
``sources.readers.Sources`` instead to read from catalog tables, queries or a database. Jobs also
take an ``output_dir`` to write to and a table name ``prefix``; without ``output_dir`` their tables
last only for the lifetime of the application. When given ``quarters``, a job reads only those
quarters' transaction lines and overwrites only their partitions. Reports write no output tables.

``sql/`` has a plain SQL equivalent of every exactly defined result, which serves as both a readable
specification and a test.
"""
