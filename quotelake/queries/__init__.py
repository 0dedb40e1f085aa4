"""All jobs and analyses, exposed as functions of a SparkSession and an input table directory.

Queries that write output use a fresh lake in scratch space, so they can run on real inputs
without modifying a real lake. Where a result can be expressed in plain SQL, a ``_SQL`` constant
next to the query provides a DuckDB reference implementation, written for clarity rather than
speed. The tests compare each query against its reference SQL.
"""
