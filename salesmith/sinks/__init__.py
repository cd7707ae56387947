"""Writers: staged Parquet, the published snapshot, CSV and JDBC."""
