"""Runnable batch jobs.

Every job takes a session and a ``source`` (see :data:`almoner.sources.tables.Source`) and returns its
result as a DataFrame. Jobs that write tables also take an ``output`` folder; without one they write
to a new folder under ``spark.checkpoint.dir``. The ``sql`` folder holds reference implementations of
the exact results in plain DuckDB SQL, which the tests compare the jobs against.
"""
