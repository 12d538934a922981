"""Writers: Parquet tables with atomic commits, keyed loads and JDBC."""
