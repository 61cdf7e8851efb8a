"""Structured Streaming jobs that consume the payment and solicitation feeds.

A feed is a Parquet table to which files are appended. Rows can arrive more than a year late and none
may be dropped, so no watermarks are used. Every job writes one labelled batch per micro-batch to its
output tables, so it can restart without losing or duplicating rows. The ``sql`` directory defines each
final result in plain DuckDB SQL, which the tests use as a reference implementation.
"""
