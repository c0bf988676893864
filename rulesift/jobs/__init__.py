"""Built-in voter register jobs. Each job is a function that takes ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables described in :mod:`rulesift.jobs.register`. Jobs that
write data accept a new ``output`` directory as a third argument, and by default create one in
the shared scratch directory. The ``*_sql`` modules provide equivalent DuckDB queries for tests.
"""
