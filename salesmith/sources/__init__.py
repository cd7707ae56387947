"""Readers for the source tables, the rate feed, the flat export and JDBC."""
