"""Batch reports and jobs, one module per subject area.

Each module contains up to four kinds of member:

* reports, which take DataFrames and return a DataFrame;
* jobs, such as ``write_*``, ``load_*`` and ``apply_*``, which write their result to storage;
* ``query_*`` functions, which run a report or job on a data directory and return the result;
* ``*_SQL`` constants, the equivalent DuckDB queries that tests use as a reference.
"""
