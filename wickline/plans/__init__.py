"""The jobs: each reads tables from a data folder, composes operators and returns its result.

Every job takes the session and ``data_dir``. A job that stores tables also takes ``output_dir``; without one, they
go to scratch space that lasts as long as the application. Beside each module, a ``*_sql`` module states the same
results in plain DuckDB SQL, which the tests compare with.
"""
