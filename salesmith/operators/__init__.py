"""DataFrame-to-DataFrame operators: joins, deduplication, quality checks and reports."""
