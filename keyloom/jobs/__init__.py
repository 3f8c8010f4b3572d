"""Jobs and reports for a shuttle travel business, built on the rest of the library.

There are two kinds of public function. An *entry point* is a schedulable job that takes a ``Workspace`` as its first
argument and writes its outputs there. A *report* takes ``(spark, data_dir)`` and returns a DataFrame. A report on a
job runs that job end to end in a scratch workspace and returns results read back from its outputs.

Each module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL queries, and the tests compare their results.
"""
