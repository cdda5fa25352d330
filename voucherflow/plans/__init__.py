"""Batch entry points.

A report is called as ``report(spark, source)`` and is read-only. A job is called as
``job(spark, source, output, settings)``, publishes one version of the warehouse at ``output``
and returns its results. Without ``output`` it does a dry run into a new scratch directory.

Each ``*_sql`` module is a DuckDB SQL reference implementation of its sibling module, and the tests
compare their results.
"""
