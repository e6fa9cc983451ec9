"""Jobs exposed as functions of ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet`` per table.

``data_dir`` is read-only. A job that writes tables gets a new warehouse in the shared scratch folder. Each module has
a companion ``<module>_sql`` with the equivalent DuckDB SQL, and the tests compare their results.
"""
