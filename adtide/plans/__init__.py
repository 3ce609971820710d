"""Ready-made jobs over a folder of Parquet tables, one function per job.

Each job takes ``(spark, tables_dir)`` and returns its result DataFrame; jobs
that deliver results elsewhere (a database table, a text file, a store) take
the destination as an optional argument and write it when given. Some jobs
keep beside them a DuckDB SQL statement of what they compute, over the same
tables registered as views by name, used to check them.
"""
