"""Analytical queries.  Each function maps input DataFrames to a result DataFrame.

Modules group queries by subject: ``graph`` (friend lists), ``pairs``
(requested member pairs), ``profiles`` (member ages and addresses),
``ratings`` (movie ratings), ``ingest`` (raw landed lines and merges),
``iterative`` (graph algorithms run to convergence), ``approx`` (sketches)
and ``learn`` (models).  ``*_SQL`` constants beside a query state the same
result in DuckDB SQL over the stored tables and serve as its test oracle.
"""
